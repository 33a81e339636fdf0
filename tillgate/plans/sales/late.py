"""Catch-up loads of late-arriving documents for days the daily load has already processed.

These come from retried requests for failed days and from POS terminals that report late.
Set ``landed_since`` to avoid rescanning older replies.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tillgate.functions.dates import truncate_to_date
from tillgate.operators import documents
from tillgate.operators.resume import get_sales_resume_points
from tillgate.plans.feeds.landing import read_all_replies, build_feed_load_label
from tillgate.plans.sales.daily import filter_new_documents
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders


def late_sales_catch_up(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    landed_since: date | None = None,
) -> DataFrame:
    """Append late-arriving sales without modifying those already stored.

    Returns the appended bills with their feed date and the number of days they were late.
    """
    store = Store(spark, data_dir, store_dir)

    def build_changes() -> list[Change]:
        late_sales = _find_late_documents(store, "sales", run_date, landed_since)
        delay_columns = {
            "feed_day": col("day"),
            "days_late": datediff(truncate_to_date("fetched_at"), "day"),
        }
        rows_by_table = documents.build_sale_tables(late_sales) | {
            "late_sales": late_sales.withColumns(delay_columns)
        }
        return [Change(name, df) for name, df in rows_by_table.items()]

    label = build_feed_load_label(
        store, f"late-sales-{landed_since or 'ever'}", run_date
    )
    store.load(label, build_changes)
    return store.added_by(label, "late_sales")


def late_refunds_catch_up(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    landed_since: date | None = None,
) -> DataFrame:
    """Append and return the lines of late-arriving refunds."""
    store = Store(spark, data_dir, store_dir)

    def build_changes() -> list[Change]:
        late_refunds = _find_late_documents(store, "refunds", run_date, landed_since)
        return [Change("refunds", documents.extract_refund_lines(late_refunds))]

    label = build_feed_load_label(
        store, f"late-refunds-{landed_since or 'ever'}", run_date
    )
    store.load(label, build_changes)
    return store.added_by(label, "refunds")


def _find_late_documents(
    store: Store, feed: str, run_date: date, landed_since: date | None
) -> DataFrame:
    resume_points = get_sales_resume_points(
        store.last_days("payments"), store.read("clubs")
    )
    replies = read_all_replies(store, feed, run_date, landed_since).join(
        resume_points, "club_id"
    )
    loaded_day_replies = replies.filter(col("day") <= col("loaded_through"))
    latest_docs = materialize(
        documents.get_latest_versions(documents.decode_documents(loaded_day_replies))
    )
    return materialize(filter_new_documents(store, latest_docs, [feed]))
