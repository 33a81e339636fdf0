"""Interval merging and point-in-interval joins, processing at most one day per key at a time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tillgate.functions.dates import (
    DAY,
    HOUR,
    MICROSECOND,
    truncate_to_date,
    elapsed_units,
    truncate_to_hour,
    start_of_day,
)
from tillgate.operators.keys import skew_aware_join, union_all

# A (key, date) group with more rows than this is further partitioned by hour.
_DAILY_SKEW_THRESHOLD = 1_000


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    All other columns are summed. The first pass merges intervals that start in the same hour.
    This bounds the input of the second pass by the time range and ``max_gap``, regardless of how
    skewed the key is.
    """
    measures = [name for name in df.columns if name not in (*keys, start, end)]

    def merge(intervals: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_group = prev_max_end.isNull() | (
            col(start) > prev_max_end + lit(max_gap)
        )
        return (
            intervals.withColumn("_opening", when(starts_group, col(start)))
            .withColumn("_opening", F.max("_opening").over(window))
            .groupBy(*partition_cols, col("_opening").alias(start))
            .agg(F.max(end).alias(end), *(F.sum(name).alias(name) for name in measures))
        )

    by_hour = merge(df.withColumn("_hour", truncate_to_hour(start)), [*keys, "_hour"])
    return merge(by_hour, keys)


def split_at_midnight(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per ``date`` it overlaps, endpoints inclusive.

    ``since`` and ``until`` bound the segment on that date; ``until`` may be the next midnight.
    """
    dates = explode(sequence(truncate_to_date(start), truncate_to_date(end)))
    return (
        df.filter(col(start) <= col(end))
        .withColumn("date", dates)
        .withColumn("since", greatest(start, start_of_day("date")))
        .withColumn("until", least(end, start_of_day("date") + lit(DAY)))
    )


def join_latest_covering_interval(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each event to its key's covering interval with the latest start, then the latest end.

    Both endpoints are inclusive, and events with no covering interval are dropped. The rows of
    ``events`` must be distinct.

    A range join would pair each event with every interval open at that time, which is quadratic
    for a shared card. Instead, each interval is assigned to a grid whose bins are no wider than
    the interval. It therefore reaches the left or right edge of every bin it overlaps, so one
    running maximum from each side resolves all events in the bin. Bin widths are powers of 16
    microseconds, and an event probes only the range of grids in use for its key and day.

    Rows are exploded into bins after the shuffle to avoid shuffling one copy per bin. Duplicate
    intervals are allowed.
    """

    def day_offset(time_col: str) -> Column:
        return elapsed_units(start_of_day("date"), coalesce(time_col, ts), MICROSECOND)

    def bin_index(offset: Column) -> Column:
        return call_function("shiftright", offset, col("_grid") * 4)

    # Offsets from midnight in microseconds, clamped to the day. Events have zero length.
    start_offset = greatest(day_offset("_start"), lit(0))
    end_offset = least(day_offset("_end"), lit(DAY // MICROSECOND))
    interval_grid = when(isnull(ts), length(F.hex(end_offset - start_offset + 1)) - 1)

    daily_keys = [*keys, "date"]
    daily_intervals = split_at_midnight(intervals, start, end).select(
        *daily_keys, col(start).alias("_start"), col(end).alias("_end")
    )
    combined = union_all(
        [daily_intervals, events.withColumn("date", truncate_to_date(ts))]
    )
    daily_stats = (
        combined.groupBy(*daily_keys)
        .agg(
            F.min(interval_grid).alias("_finest"),
            F.max(interval_grid).alias("_widest"),
            (count(ts) > 0).alias("_is_asked"),
            (count("*") > _DAILY_SKEW_THRESHOLD).alias("_is_crowded"),
        )
        .filter(col("_is_asked") & isnotnull("_finest"))
        .drop("_is_asked")
    )

    hour_us = HOUR // MICROSECOND
    hours = when(
        col("_is_crowded"),
        sequence(floor(start_offset / hour_us), floor(end_offset / hour_us)),
    )
    # Rows are exploded after the shuffle, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        skew_aware_join(combined, daily_stats, daily_keys, "inner")
        .distinct()
        .withColumn("_hour", explode_outer(hours))
        .repartition(num_partitions, *daily_keys, "_hour")
    )

    grids = sequence(
        coalesce(interval_grid, "_finest"), coalesce(interval_grid, "_widest")
    )
    lower_bound = greatest("_from", col("_hour") * hour_us)
    upper_bound = least("_to", (col("_hour") + 1) * hour_us - 1)
    # An interval is scanned from the left in its first bin and from the right in all others.
    is_first_bin = bin_index(col("_from")) == col("_cell")
    directions = when(isnull(ts), array(is_first_bin)).otherwise(lit([True, False]))
    binned = (
        partitioned.withColumns({"_from": start_offset, "_to": end_offset})
        .withColumn("_grid", explode(grids))
        .withColumn(
            "_cell", explode(sequence(bin_index(lower_bound), bin_index(upper_bound)))
        )
        .withColumn("_from_left", explode(directions))
    )

    scan_window = Window.partitionBy(
        *daily_keys, "_hour", "_grid", "_cell", "_from_left"
    ).orderBy(when(col("_from_left"), col("_from")).otherwise(-col("_to")))
    bounds = when(
        isnull(ts), struct(col("_start").alias(start), col("_end").alias(end))
    )
    return (
        binned.withColumn("_best", F.max(bounds).over(scan_window))
        .filter(isnotnull(ts) & isnotnull("_best"))
        .groupBy(*events.columns, "date", "_hour")
        .agg(F.max("_best").alias("_best"))
        .select(*events.columns, "_best.*")
    )
