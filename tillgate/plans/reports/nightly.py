"""Nightly pipeline that loads the feeds and publishes the reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillgate.plans.feeds.landing import build_feed_load_label
from tillgate.plans.reports.revenue import (
    publish_own_revenue,
    publish_tenant_revenue,
    report_share_conflicts,
)
from tillgate.plans.reports.summaries import current_attendance, current_ledger
from tillgate.plans.reports.weekly import publish_scorecard
from tillgate.plans.sales.daily import sales_changes
from tillgate.plans.visits.daily import visit_changes
from tillgate.session import run_concurrently
from tillgate.settings import RUN_DATE
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders


def nightly_run(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the landed visits, clients and sales, then publish all three reports.

    All tables are written in a single load. An interrupted run is safe to retry: the load is
    started, resumed or skipped as needed. Revenue and attendance are recomputed only for the
    months that have changed. Returns the scorecard.
    """
    store = Store(spark, data_dir, store_dir)

    def build_changes() -> list[Change]:
        visits, sales = run_concurrently(
            spark,
            [
                partial(builder, store, run_date)
                for builder in (visit_changes, sales_changes)
            ],
        )
        return visits + sales

    store.load(build_feed_load_label(store, "night", run_date), build_changes)
    ledger, attendance = run_concurrently(
        spark, [partial(current_ledger, store), partial(current_attendance, store)]
    )
    report_tasks = [
        partial(publish_scorecard, store, ledger, attendance),
        partial(publish_own_revenue, store, ledger),
        partial(publish_tenant_revenue, store, ledger),
        partial(report_share_conflicts, store),
    ]
    return run_concurrently(spark, report_tasks)[0]
