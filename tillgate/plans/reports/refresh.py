"""Incremental refresh of the own revenue report."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from tillgate.functions.dates import month_label
from tillgate.operators import revenue
from tillgate.operators.keys import skew_aware_join, spread
from tillgate.plans.reports.summaries import current_ledger
from tillgate.plans.sales.daily import sales_daily_load
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store, overwrite_partitions
from tillgate.sources.tables import Folder, Folders

REPORT_TABLE = "own_revenue_by_month"

_PARTITION_COLUMNS = ["month", "club"]


def revenue_incremental_refresh(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily sales load, refresh the stored own revenue report and return the changes.

    The report, ``own_revenue_by_month``, is partitioned by month and club, and only changed
    partitions are overwritten. It is built from the stored ledger, which reflects new sales,
    product division changes, rule edits and table rebuilds.
    """
    store = Store(spark, data_dir, store_dir)
    if not store.notes.read(REPORT_TABLE):
        _write_report_partitions(store, _build_report(current_ledger(store)))
        store.notes.write(REPORT_TABLE, "stored")
    sales_daily_load(spark, data_dir, store_dir=store.root, run_date=run_date)

    new_report = materialize(_build_report(current_ledger(store)))
    stored_report = spark.read.schema(new_report.schema).parquet(
        store.path(REPORT_TABLE)
    )
    changes = materialize(_diff_reports(stored_report, new_report))

    changed_partitions = changes.select(*_PARTITION_COLUMNS).distinct()
    empty_partitions = changed_partitions.subtract(
        new_report.select(*_PARTITION_COLUMNS)
    ).collect()
    _write_report_partitions(
        store,
        skew_aware_join(new_report, changed_partitions, _PARTITION_COLUMNS, "semi"),
        empty_partitions,
    )
    return changes.drop(*_PARTITION_COLUMNS)


def _diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    join_keys = [*revenue.REPORT_KEY, *_PARTITION_COLUMNS]
    metrics = struct(*(name for name in new_report.columns if name not in join_keys))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        old_report.select(*join_keys, metrics.alias("old"))
        .join(new_report.select(*join_keys, metrics.alias("new")), join_keys, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *join_keys,
            action.alias("action"),
            col("old.with_refunds").alias("old_net"),
            col("new.with_refunds").alias("new_net"),
            col("old.month_with_refunds").alias("old_month_net"),
            col("new.month_with_refunds").alias("new_month_net"),
        )
    )


def _build_report(ledger: DataFrame) -> DataFrame:
    """Build the own revenue report with ``month`` and ``club`` partition columns."""
    club_id = col("club_id")
    encoded_id = concat(lit("x_"), F.hex(club_id))
    path_safe_id = when(club_id.rlike(r"^[0-9A-Za-z-]+\z"), club_id).otherwise(
        encoded_id
    )
    report = revenue.build_own_report(revenue.with_month_totals(ledger))
    return report.withColumns({"month": month_label("date"), "club": path_safe_id})


def _write_report_partitions(
    store: Store, report: DataFrame, empty_partitions: Iterable[Row] = ()
) -> None:
    obsolete_dirs = [f"month={row.month}/club={row.club}" for row in empty_partitions]
    overwrite_partitions(
        spread(report, *_PARTITION_COLUMNS),
        store.path(REPORT_TABLE),
        _PARTITION_COLUMNS,
        obsolete_dirs,
    )
