"""Join and deduplication helpers for potentially skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

_COPIES_PER_BLOCK = 10_000


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys`` in a way that lets Spark split a skewed key across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A side that was just grouped by the join key does not, as Spark reuses its partitioning. Adding
    a hash of the keys to the join key prevents that reuse without changing the result. There is no
    broadcast hint: Spark broadcasts a side only if it estimates it to be small enough.

    The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    hashed_right = right.withColumn("_key_hash", key_hash)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(hashed_right, ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``: whether the row has a match in ``keys`` on all columns of ``keys``."""
    joined = skew_aware_join(
        df, keys.distinct().withColumn(flag_col, lit(True)), keys.columns
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def find_existing_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct batch keys that are already in the much larger ``existing`` table.

    The batch is on the side that Spark can broadcast, so the table is usually just scanned.
    """
    return skew_aware_join(
        existing.select(*keys), batch.select(*keys).distinct(), keys, "semi"
    ).distinct()


def filter_new_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in a much larger table. Null keys always count as new."""
    return skew_aware_join(
        batch, find_existing_keys(batch, existing, keys), keys, "anti"
    ).select(*batch.columns)


def filter_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return batch rows not in a much larger table, using null-safe equality on all columns."""
    row = struct(*batch.columns).alias("row")
    return filter_new_keys(batch.select(row), existing.select(row), ["row"]).select(
        "row.*"
    )


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``. Nulls sort lowest.

    Uses an aggregation rather than a window, so rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if set(value_cols) == set(order_by):
        max_row = F.max(struct(*order_by))
    else:
        max_row = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("_best"))
        .select(*keys, "_best.*")
        .select(*df.columns)
    )


def repeat_rows(df: DataFrame, count_col: str, may_be_huge: bool = False) -> DataFrame:
    """Repeat each row the number of times in ``count_col``, adding a zero-based ``copy_no``.

    Copies are generated in blocks to stay within the array size limit. Set ``may_be_huge`` for
    very large counts to repartition the blocks before exploding them.
    """
    last_index = col(count_col) - 1
    blocks = df.withColumn(
        "_start", explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
    )
    if may_be_huge:
        blocks = blocks.repartition(*blocks.columns)
    indices = sequence(
        "_start", least(col("_start") + _COPIES_PER_BLOCK - 1, last_index)
    )
    return blocks.withColumn("copy_no", explode(indices)).drop(count_col, "_start")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with a fixed count to prevent AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, xxhash64(*(keys or df.columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
