"""Streaming jobs that read the stored visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    window,
)

from tillgate.functions.tickets import is_season_pass
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders
from tillgate.streaming.runner import TriggerConfig, upsert_stream


def stream_entry_windows(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain ``entry_windows``: entries per club in one-hour windows sliding every 15 minutes."""
    store = Store(spark, data_dir, store_dir)
    windows = (
        store.stream("total_visits", pace.files_per_batch)
        .select("id_club", "dt_entry", is_season_pass().alias("on_pass"))
        .groupBy("id_club", window("dt_entry", "60 minutes", "15 minutes"))
        .agg(count("*").alias("entries"), count_if("on_pass").alias("pass_entries"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    key = ["id_club", "window_start"]
    return upsert_stream(store, "total_visits", "entry_windows", windows, key, pace)


def stream_client_activity(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain ``client_profiles``: each client's visits, minutes, clubs and first and last entry.

    State per client is a few scalar aggregates and a set of club IDs, regardless of visit count.
    """
    store = Store(spark, data_dir, store_dir)
    profiles = (
        store.stream("total_visits", pace.files_per_batch)
        .filter(col("id_client").isNotNull())
        .groupBy("id_client")
        .agg(
            count("*").alias("visits"),
            F.sum("duration").alias("minutes"),
            size(collect_set("id_club")).alias("club_count"),
            F.min("dt_entry").alias("first_entry"),
            F.max("dt_entry").alias("last_entry"),
            F.max(struct("dt_entry", "id_club"))["id_club"].alias("last_club"),
        )
    )
    return upsert_stream(
        store, "total_visits", "client_profiles", profiles, ["id_client"], pace
    )
