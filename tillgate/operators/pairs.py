"""Salted many-to-many joins for keys with a large fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillgate.operators.keys import skew_aware_join
from tillgate.sources.scratch import materialize

_ROWS_PER_SALT_BUCKET = 64


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_key: Column
) -> DataFrame:
    """Inner join with salting, distributing the output of many-to-many keys across tasks.

    Spark detects join skew from input size, so it misses keys whose *output* is very large.
    Each key's left rows are hashed into salt buckets and its right rows replicated to every bucket.
    ``rows_per_key`` estimates the key's left row count and must be computable on both sides.
    """
    num_buckets = ceil(rows_per_key / _ROWS_PER_SALT_BUCKET)
    salted = left.withColumn("_slice", pmod(xxhash64(*left.columns), num_buckets))
    replicated = right.withColumn("_slice", explode(sequence(lit(0), num_buckets - 1)))
    # Force a sort-merge join: a broadcast join would leave a key's left rows in a single task.
    return skew_aware_join(
        salted, replicated.hint("merge"), [*keys, "_slice"], "inner"
    ).drop("_slice")


def crowded_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that detects and salts hot keys automatically.

    A hot key's ``partners`` are hashed into salt buckets and its ``rows`` replicated to each. This
    limits each row to roughly 64 matches per task, so task output stays proportional to input.
    """
    bucket_counts = partners.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_SALT_BUCKET).alias("_slices")
    )
    hot_keys = materialize(bucket_counts.filter("_slices > 1"))
    num_buckets = coalesce("_slices", lit(1))
    helper_columns = {
        "_slice": pmod(xxhash64(*partners.columns), num_buckets),
        "_found": lit(True),
    }
    salted = (
        skew_aware_join(partners, hot_keys, keys)
        .withColumns(helper_columns)
        .drop("_slices")
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated = skew_aware_join(rows, hot_keys, keys).withColumn("_slice", all_salts)
    joined = skew_aware_join(replicated, salted.hint("merge"), [*keys, "_slice"], how)
    # A hot key always has matches, but a bucket may be empty by chance; drop those unmatched rows.
    return joined.filter(col("_found") | isnull("_slices")).drop(
        "_slices", *helper_columns
    )
