"""Fuzzy matching of strings within an edit distance of two, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    flatten,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tillgate.operators.keys import skew_aware_join, spread, union_all
from tillgate.operators.pairs import crowded_join
from tillgate.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Comparing a string with this many others is cheaper than shuffling its roughly 100 signatures.
_ALL_PAIRS_THRESHOLD = 256

# Strings up to this length use deletion signatures, whose count is quadratic in the length.
_SHORT_TEXT_LENGTH = 24


def find_fuzzy_matches(
    df: DataFrame, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Return similar string pairs per key (``text_a < text_b``) with their distance in ``edits``.

    Small groups use an all-pairs comparison. Hot keys use signature-based blocking, so the cost
    scales with the number of similar pairs even when one key holds most of the rows.
    """
    texts = materialize(df.select(*keys, text_column))
    hot_keys = materialize(
        texts.groupBy(*keys)
        .count()
        .filter(col("count") > _ALL_PAIRS_THRESHOLD)
        .select(*keys)
    )
    small_groups, large_groups = (
        skew_aware_join(texts, hot_keys, keys, how) for how in ("anti", "semi")
    )

    left, right = _self_join_sides(small_groups, text_column)
    candidates = crowded_join(
        *_self_join_sides(_with_signatures(large_groups, text_column), text_column),
        [*keys, "signature"],
    )
    return (
        union_all([left.join(right, list(keys)), candidates.drop("signature")])
        .filter(col("text_a") < col("text_b"))
        .select(
            *keys,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("edits"),
        )
        .filter(col("edits") >= 0)
        .distinct()
    )


def _self_join_sides(df: DataFrame, text_column: str) -> list[DataFrame]:
    return [df.withColumnRenamed(text_column, f"text_{side}") for side in "ab"]


def _with_signatures(texts: DataFrame, text_column: str) -> DataFrame:
    """Return one row per string and ``signature``. Any two matching strings share at least one."""
    text = col(text_column)
    length = F.length(text_column)
    empty_array = array().cast("array<string>")
    signatures = array_union(
        when(
            length <= _SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE, _deletion_signatures(text)
        ).otherwise(empty_array),
        when(length > _SHORT_TEXT_LENGTH, _segment_signatures(text)).otherwise(
            empty_array
        ),
    )
    return (
        spread(texts)
        .withColumn("signature", explode(signatures))
        .withColumn("signature", xxhash64("signature"))
    )


def _deletion_signatures(text: Column) -> Column:
    """Return all variants with up to two characters deleted. Matching strings share a variant."""

    def delete_char(value: Column, position: Column) -> Column:
        return overlay(value, lit(""), position, lit(1))

    def build_variants(right_pos: Column) -> Column:
        shortened = delete_char(text, right_pos)
        return transform(
            sequence(lit(1), right_pos),
            lambda left_pos: delete_char(shortened, left_pos),
        )

    # Deleting past the end is a no-op, so this also yields variants with zero or one deletion.
    return flatten(transform(sequence(lit(1), F.length(text) + 1), build_variants))


def _segment_signatures(text: Column) -> Column:
    """Return the substrings that could be one of the three segments of a matching string.

    Two edits leave at least one segment unchanged and shift it by at most two positions.
    """
    offsets = sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE))

    def extract_segments(width: Column, shift: Column) -> Column:
        starts = (greatest(1 + index * width + shift, lit(1)) for index in range(3))
        return array(*(substring(text, start, width) for start in starts))

    def build_candidate_segments(length_delta: Column) -> Column:
        width = floor((F.length(text) + length_delta) / 3).cast("int")
        return flatten(transform(offsets, lambda shift: extract_segments(width, shift)))

    return flatten(transform(offsets, build_candidate_segments))
