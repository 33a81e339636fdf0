"""Store maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillgate.operators.keys import union_all
from tillgate.schemas import TABLES
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders


def store_compaction(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder
) -> DataFrame:
    """Compact the small partitions written by nightly loads and micro-batches, month by month.

    Rows are unchanged and the job is safe to interrupt. Returns the number of ``loads`` merged per
    table and month; for a table bucketed by key, ``month`` holds the bucket number.
    """
    store = Store(spark, data_dir, store_dir)
    partitioned_tables = [
        name for name, table in TABLES.items() if table.split_by and store.holds(name)
    ]
    if not partitioned_tables:
        raise FileNotFoundError(f"{store.root} holds no table that loads write to")
    compaction_stats = (
        store.compact(name).select(lit(name), "section", "loads")
        for name in partitioned_tables
    )
    return union_all(df.toDF("table_name", "month", "loads") for df in compaction_stats)
