"""Skew-resistant window calculations that avoid processing a key's full history in one task.

The caller supplies ``chunk``, a non-null expression that is non-decreasing in the sort order, such
as the date of a timestamp. Windows run within each chunk, and only one or two rows per chunk enter
the cross-chunk window. The largest partition is thus one chunk of a key, or two rows per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tillgate.operators.keys import union_all


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``carry`` columns (null on a key's first row).

    ``order_by`` must be unique within each key.
    """
    carry_struct = struct(*carry)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    lagged = df.withColumn("_chunk", chunk).withColumns(
        {
            "previous": lag(carry_struct).over(chunk_window),
            "_next": lead("_chunk").over(chunk_window),
        }
    )
    # The first and last rows of a key's chunks share a partition; interior rows stay in their chunk.
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_chunk"))
    ).orderBy(*order_by)
    previous = coalesce("previous", lag(carry_struct).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_chunk", "_next")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    aggregate: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``running``, the cumulative ``aggregate`` of ``value`` per key through the current row.

    Rows that tie on ``order_by`` share the same result. The aggregate must be able to merge its
    own partial results: ``sum``, ``min`` or ``max``.
    """
    df = df.withColumns({"_chunk": chunk, "running": value, "_is_row": lit(True)})
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*keys, "_chunk")
        .agg(aggregate("running").alias("running"))
        .withColumns(
            {
                "running": aggregate("running").over(prior_chunks_window),
                "_is_row": lit(False),
            }
        )
        .filter(col("running").isNotNull())
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_is_row", *order_by)
    return (
        union_all([df, prefix_aggregates])
        .withColumn("running", aggregate("running").over(chunk_window))
        .filter("_is_row")
        .drop("_chunk", "_is_row")
    )


def fill_missing_dates(daily: DataFrame, key: str, measure: str) -> DataFrame:
    """Fill gaps between each key's first and last ``date`` with rows whose ``measure`` is 0."""
    next_date = lead("date").over(Window.partitionBy(key).orderBy("date"))
    spans = daily.withColumn("_until", coalesce(date_sub(next_date, 1), "date"))
    days = spans.select(
        key, measure, posexplode(sequence("date", "_until")).alias("_n", "date")
    )
    value = when(col("_n") == 0, col(measure)).otherwise(0)
    return days.select(key, "date", value.alias(measure))
