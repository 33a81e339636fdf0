"""Club occupancy over time. A guest is present from entry (inclusive) to exit (exclusive)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tillgate.functions.dates import HOUR, MICROSECOND, elapsed_units, truncate_to_hour
from tillgate.operators.intervals import split_at_midnight
from tillgate.sources.tables import Folders, Tables


def hourly_occupancy(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute guests present, entries and mean occupancy per club and clock hour.

    Visits are pre-aggregated by first and last hour before being exploded into hours, so the
    explode scales with the date range rather than visit volume.
    """
    first_hour = truncate_to_hour("dt_entry")
    last_hour = truncate_to_hour(col("dt_exit") - lit(MICROSECOND))
    spans = (
        _read_stays(spark, data_dir)
        .groupBy(
            "id_club", first_hour.alias("first_hour"), last_hour.alias("last_hour")
        )
        .agg(
            count("*").alias("guests"),
            F.sum(elapsed_units(first_hour, "dt_entry", MICROSECOND)).alias(
                "before_entry"
            ),
            F.sum(elapsed_units("dt_exit", last_hour + lit(HOUR), MICROSECOND)).alias(
                "after_exit"
            ),
        )
    )

    def value_at_hour(hour_column: str, value_column: str) -> Column:
        return when(col("hour_start") == col(hour_column), col(value_column)).otherwise(
            0
        )

    micros_per_hour = HOUR // MICROSECOND
    micros_present = (
        col("guests") * micros_per_hour
        - value_at_hour("first_hour", "before_entry")
        - value_at_hour("last_hour", "after_exit")
    )
    return (
        spans.withColumn(
            "hour_start", explode(sequence("first_hour", "last_hour", lit(HOUR)))
        )
        .groupBy("id_club", "hour_start")
        .agg(
            F.sum("guests").alias("present"),
            F.sum(value_at_hour("first_hour", "guests")).alias("entries"),
            (F.sum(micros_present) / micros_per_hour).alias("mean_occupancy"),
        )
    )


def daily_peak_occupancy(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute peak concurrent occupancy per club and day, and the time it was first reached.

    Overnight visits are split at midnight, so each day can be computed independently.
    """
    intervals = split_at_midnight(_read_stays(spark, data_dir), "dt_entry", "dt_exit")
    deltas = (
        intervals.filter(col("since") < col("until"))
        .select(
            "id_club",
            "date",
            stack(lit(2), "since", lit(1), "until", lit(-1)).alias("at", "step"),
        )
        .groupBy("id_club", "date", "at")
        .agg(F.sum("step").alias("step"))
    )
    occupancy = F.sum("step").over(Window.partitionBy("id_club", "date").orderBy("at"))
    return (
        deltas.withColumn("inside", occupancy)
        .groupBy("id_club", "date")
        .agg(
            F.max("inside").alias("peak"),
            min_by("at", struct(-col("inside"), "at")).alias("peak_at"),
        )
    )


def _read_stays(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("total_visits")
        .filter(col("dt_exit") > col("dt_entry"))
    )
