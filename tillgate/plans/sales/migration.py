"""Migration of a CSV store to typed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillgate.functions.dates import month_label
from tillgate.functions.money import total
from tillgate.operators.keys import union_all
from tillgate.schemas import SALES_TABLES, TABLES
from tillgate.session import run_concurrently
from tillgate.sources import files
from tillgate.sources.csv_files import read_csv_permissive
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

# The column summed as a control total to reconcile each migrated table with accounting records.
_CONTROL_AMOUNTS = {
    "bills": "total_payment_amount",
    "bill_lines": "total_piece",
    "payments": "payment_amount",
    "refunds": "total_piece",
}


def sales_store_migration(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    mixed_line_ends: bool = False,
) -> DataFrame:
    """Migrate the five sales CSV files in ``data_dir`` to store tables partitioned by month.

    Rows appended twice by restarted loads are deduplicated, and records that do not match the
    schema go to ``unreadable_records``. Source files are not modified, so an interrupted run is
    safe to retry. Use ``mixed_line_ends`` for LF files that were later appended to with CRLF.
    Returns row counts and a control total for each table and month.
    """
    store = Store(spark, data_dir, store_dir)
    table_results = run_concurrently(
        spark,
        [
            partial(_migrate_table, store, name, mixed_line_ends)
            for name in SALES_TABLES
        ],
    )
    records = union_all(table_results)
    is_valid = col("unreadable").isNull()
    store.publish(
        "unreadable_records",
        records.filter(~is_valid).select("table_name", "unreadable", "copies"),
    )
    return (
        records.filter(is_valid)
        .groupBy("table_name", "month")
        .agg(
            F.sum("copies").alias("rows_read"),
            count("*").alias("rows_written"),
            total("amount").alias("amount"),
        )
    )


def control_amount(name: str) -> Column:
    return col(_CONTROL_AMOUNTS[name]) if name in _CONTROL_AMOUNTS else lit(0)


def _migrate_table(store: Store, name: str, mixed_line_ends: bool) -> DataFrame:
    """Migrate one table and return a row for each distinct record in its source file."""
    path = store.require(name, ["csv"])
    records = read_csv_permissive(store.spark, path, TABLES[name], mixed_line_ends)
    # Duplicates are rare, so partial aggregation before the shuffle would buffer a task's whole input.
    repartitioned_df = records.repartition(
        files.tasks_to_hold(store.spark, path), *records.columns
    )
    deduplicated_df = materialize(
        repartitioned_df.groupBy(*records.columns).agg(count("*").alias("copies"))
    )
    store.rebuild(name, deduplicated_df.filter(col("unreadable").isNull()))
    return deduplicated_df.select(
        lit(name).alias("table_name"),
        month_label(TABLES[name].time_column).alias("month"),
        control_amount(name).alias("amount"),
        "copies",
        "unreadable",
    )
