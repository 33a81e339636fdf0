"""Streaming jobs that read API replies from the landing zone.

Like the batch loads, an ``availableNow`` stream processes the days before ``run_date``. A
long-running stream cannot use a fixed cutoff, so it accepts days up to and including each reply's
fetch date.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit, max_by, when

from tillgate.functions.dates import truncate_to_date
from tillgate.functions.money import zero_if_null
from tillgate.operators import cleaning, documents
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.replies import REQUEST_KEY, decode_visits, inspect_replies
from tillgate.schemas import RAW_VISIT_COLUMNS, SALE_KEY
from tillgate.settings import RUN_DATE
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders
from tillgate.streaming.runner import (
    TriggerConfig,
    deduplicate_stream,
    upsert_stream,
    run_stream,
)


def stream_feed_health(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``feed_health``: reply, failure and record counts per feed, club and day."""
    store = Store(spark, data_dir, store_dir)
    health = (
        inspect_replies(store.stream("api_replies", pace.files_per_batch))
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("replies"),
            count_if(col("trouble") == "failed").alias("failed"),
            count_if(col("trouble") == "malformed").alias("malformed"),
            zero_if_null(F.sum("records")).alias("records"),
            max_by("status", "reply_id").alias("last_status"),
        )
    )
    return upsert_stream(store, "api_replies", "feed_health", health, REQUEST_KEY, pace)


def stream_visit_ingest(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate raw visits, apply row-level cleaning rules and append to ``live_visits``.

    Rejected records go to ``live_visit_rejects`` and failed or malformed replies to
    ``unreadable_replies``.
    """
    store = Store(spark, data_dir, store_dir)
    decoded = decode_visits(_read_reply_stream(store, "visits", run_date, pace))
    has_error = col("trouble").isNotNull()
    # Unreadable replies have no visit fields, so deduplication needs the reply ID to tell them apart.
    keyed = decoded.withColumn("troubled_reply", when(has_error, col("reply_id")))
    records_and_errors = keyed.filter(col("is_record") | has_error)

    def build_changes(batch: DataFrame) -> list[Change]:
        cleaned = cleaning.apply_row_level_rules(
            batch.filter("is_record"), store.read("clubs")
        )
        visits = cleaning.reject_future_visits(cleaned, col("today"))
        unreadable = batch.filter(has_error).withColumnRenamed("trouble", "reason")
        return [
            Change(
                "live_visits",
                cleaning.to_warehouse_schema(cleaning.filter_valid_visits(visits)),
            ),
            Change("live_visit_rejects", cleaning.rejected(visits)),
            Change("unreadable_replies", unreadable),
        ]

    deduplicated = deduplicate_stream(
        records_and_errors, *RAW_VISIT_COLUMNS, "troubled_reply"
    )
    targets = ["live_visits", "live_visit_rejects", "unreadable_replies"]
    run_stream(store, ["api_replies"], targets, deduplicated, build_changes, pace)
    return store.read_or_empty("live_visits")


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest sale versions into ``live_bills``, ``live_bill_lines`` and ``live_payments``.

    Each bill stores its source reply ID, so an older version that arrives late is ignored
    and the stream stays stateless. Returns the bills with their stored line and payment counts.
    """
    store = Store(spark, data_dir, store_dir)
    decoded = documents.decode_documents(
        _read_reply_stream(store, "sales", run_date, pace)
    )
    targets = ["live_bills", "live_bill_lines", "live_payments"]
    run_stream(
        store,
        ["api_replies"],
        targets,
        decoded,
        partial(_build_sale_upserts, store),
        pace,
    )
    return _read_bills_with_counts(store)


def _build_sale_upserts(store: Store, batch: DataFrame) -> list[Change]:
    stored_bills = store.matching("live_bills", batch.select(*SALE_KEY))
    stored_versions = stored_bills.select(
        *SALE_KEY, col("reply_id").alias("stored_version")
    )
    is_stored = col("stored_version").isNotNull()
    joined = skew_aware_join(
        documents.get_latest_versions(batch), stored_versions, SALE_KEY
    )
    is_newer = ~is_stored | (col("reply_id") > col("stored_version"))
    upserts = store.hold("newer-sales", joined.filter(is_newer))
    superseded_keys = upserts.filter(is_stored).select(*SALE_KEY)
    return [
        Change("live_bills", upserts, superseded_keys),
        Change(
            "live_bill_lines", documents.extract_sale_lines(upserts), superseded_keys
        ),
        Change("live_payments", documents.payments(upserts), superseded_keys),
    ]


def _read_bills_with_counts(store: Store) -> DataFrame:
    bills = store.read_or_empty("live_bills")
    lines_and_payments = [
        store.read_or_empty("live_bill_lines").select(
            *SALE_KEY, lit(True).alias("is_line")
        ),
        store.read_or_empty("live_payments").select(
            *SALE_KEY, lit(False).alias("is_line")
        ),
    ]
    counts = (
        union_all(lines_and_payments)
        .groupBy(*SALE_KEY)
        .agg(
            count_if("is_line").alias("lines"),
            count_if(~col("is_line")).alias("payments"),
        )
    )
    return skew_aware_join(bills, counts, SALE_KEY).select(
        *bills.columns,
        zero_if_null("lines").alias("line_count"),
        zero_if_null("payments").alias("payment_count"),
    )


def _read_reply_stream(
    store: Store, feed: str, run_date: date, pace: TriggerConfig
) -> DataFrame:
    """Stream a feed's replies for days on or after the club's opening and before ``today``."""
    cutoff_date = (
        date_add(truncate_to_date("fetched_at"), 1) if pace.interval else lit(run_date)
    )
    return (
        store.stream("api_replies", pace.files_per_batch)
        .filter(col("feed") == feed)
        .join(store.read("clubs").select("club_id", "dt_open"), "club_id")
        .withColumn("today", cutoff_date)
        .filter((col("day") >= col("dt_open")) & (col("day") < col("today")))
    )
