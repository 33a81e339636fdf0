"""Time series of daily visit counts, with one row per club and day regardless of visit volume."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    size,
    sort_array,
    weekday,
    when,
)

from tillgate.functions.dates import truncate_to_date
from tillgate.operators.sequences import fill_missing_dates
from tillgate.sources.tables import Folders, Tables

_DAYS_PER_WEEK = 7


def count_daily_visits(visits: DataFrame) -> DataFrame:
    """Count ``visits`` per ``date`` from each club's first entry to its last, zero-filling gaps."""
    counts = visits.groupBy("id_club", truncate_to_date("dt_entry").alias("date")).agg(
        count("*").alias("visits")
    )
    return fill_missing_dates(counts, "id_club", "visits")


def visit_volume_anomalies(
    spark: SparkSession, data_dir: Folders, *, weeks: int = 8, min_difference: int = 5
) -> DataFrame:
    """Flag days with under half or over twice the baseline visits (partial or duplicate loads).

    The baseline, ``usual``, is the median for the same weekday over the preceding ``weeks``.
    """
    daily = count_daily_visits(Tables(spark, data_dir).read("total_visits"))
    lookback_window = (
        Window.partitionBy("id_club", weekday("date"))
        .orderBy("date")
        .rowsBetween(-weeks, -1)
    )
    history = col("history")
    visits = col("visits")
    baseline = col("usual")
    flag = (
        when(F.abs(visits - baseline) < min_difference, "normal")
        .when(visits < baseline / 2, "low")
        .when(visits > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        daily.withColumn(
            "history", sort_array(collect_list("visits").over(lookback_window))
        )
        .where(size(history) == weeks)
        .withColumn("usual", (history[(weeks - 1) // 2] + history[weeks // 2]) / 2)
        .select("id_club", "date", "visits", "usual", flag.alias("flag"))
    )


def smoothed_daily_visits(
    spark: SparkSession,
    data_dir: Folders,
    *,
    level_gain: float = 0.2,
    weekday_gain: float = 0.1
) -> DataFrame:
    """Estimate each club's attendance level by exponential smoothing with weekly seasonality.

    The first week initialises the level and the weekday effects. Both are then updated daily by
    the forecast error (actual minus ``expected``) multiplied by their respective gain.
    """

    def smooth(club_pdf: pd.DataFrame) -> pd.DataFrame:
        club_pdf = club_pdf.sort_values("date")
        counts = club_pdf["visits"].to_numpy(dtype=float)
        level = counts[:_DAYS_PER_WEEK].mean()
        weekday_effects = counts[:_DAYS_PER_WEEK] - level
        expected, levels = [], []
        for day in range(_DAYS_PER_WEEK, len(counts)):
            expected.append(level + weekday_effects[day % _DAYS_PER_WEEK])
            error = counts[day] - expected[-1]
            level += level_gain * error
            weekday_effects[day % _DAYS_PER_WEEK] += weekday_gain * error
            levels.append(level)
        return club_pdf.iloc[_DAYS_PER_WEEK:].assign(expected=expected, level=levels)

    daily = count_daily_visits(Tables(spark, data_dir).read("total_visits"))
    schema = "id_club string, date date, visits bigint, expected double, level double"
    return daily.groupBy("id_club").applyInPandas(smooth, schema)
