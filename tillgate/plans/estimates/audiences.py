"""Approximate distinct client counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tillgate.functions.dates import truncate_to_date, start_of_day, truncate_to_week
from tillgate.functions.money import zero_if_null
from tillgate.plans.guests.journeys import read_identified_visits
from tillgate.settings import ALL
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables

# Sketches keep 2^14 entries, for a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def approx_weekly_clients(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate weekly distinct clients per club and across all clubs ('*')."""
    visits = read_identified_visits(Tables(spark, data_dir))
    return (
        _build_audience_sketches(visits, truncate_to_week("dt_entry").alias("week"))
        .withColumn("id_club", explode(array("id_club", lit(ALL))))
        .groupBy("id_club", "week")
        .agg(*_sketch_union_aggregates())
    )


def approx_rolling_clients(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    since: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Estimate active clients per club and day over a rolling window of ``days`` days.

    Estimates come from ``daily_audiences``, which stores one sketch per club and day. If ``since``
    is set, the table is updated incrementally from visits on or after that date.
    """
    store = Store(spark, data_dir, store_dir)
    visits = read_identified_visits(store)
    recent = visits.filter(col("dt_entry") >= start_of_day(since)) if since else visits
    store.upsert(
        "daily_audiences",
        _build_audience_sketches(recent, truncate_to_date("dt_entry").alias("date")),
        ["id_club", "date"],
    )

    # Explode each sketch to every date whose rolling window includes it. Pad any remaining gap
    # before the club's next sketch with nulls, so those dates still appear in the output.
    window = Window.partitionBy("id_club")
    active_end = least(date_add("date", days - 1), F.max("date").over(window))
    fill_end = greatest(
        active_end, date_sub(lead("date").over(window.orderBy("date")), 1)
    )
    return (
        store.read("daily_audiences")
        .withColumn("until", fill_end)
        .select(
            "id_club",
            "visits",
            "audience",
            posexplode(sequence("date", "until")).alias("age", "date"),
        )
        .withColumns(
            {
                name: when(col("age") < days, col(name))
                for name in ("visits", "audience")
            }
        )
        .groupBy("id_club", "date")
        .agg(*_sketch_union_aggregates())
    )


def approx_club_overlap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the size of the union and intersection of clients for each pair of clubs.

    Visits are aggregated into one Theta sketch per club, so only sketches are joined.
    """
    sketches = materialize(
        read_identified_visits(Tables(spark, data_dir))
        .groupBy("id_club")
        .agg(
            theta_sketch_agg(xxhash64("id_client"), _HLL_LG_CONFIG_K).alias("audience")
        )
    )
    remaining_clubs = F.slice("clubs", col("place") + 2, size("clubs"))
    pairs = (
        sketches.agg(sort_array(collect_list("id_club")).alias("clubs"))
        .select("clubs", posexplode("clubs").alias("place", "club_a"))
        .select("club_a", explode(remaining_clubs).alias("club_b"))
        .join(sketches.toDF("club_a", "a"), "club_a")
        .join(sketches.toDF("club_b", "b"), "club_b")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _HLL_LG_CONFIG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "club_a",
        "club_b",
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("shared_estimate"),
    )


def _build_audience_sketches(visits: DataFrame, period: Column) -> DataFrame:
    return visits.groupBy("id_club", period).agg(
        count("*").alias("visits"),
        hll_sketch_agg(xxhash64("id_client"), _HLL_LG_CONFIG_K).alias("audience"),
    )


def _sketch_union_aggregates() -> list[Column]:
    return [
        zero_if_null(F.sum("visits")).alias("visits"),
        hll_sketch_estimate(hll_union_agg("audience", True)).alias("client_estimate"),
    ]
