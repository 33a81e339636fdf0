"""Deterministic, id-based holdout folds and size-limited training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, crc32, lit, pmod, xxhash64

from tillgate.operators.keys import skew_aware_join

_SAMPLE_KEY_RANGE = 1 << 53


def assign_fold(num_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def draw(seed: int = 0) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``doc_id`` and ``seed``."""
    return pmod(xxhash64("doc_id", lit(seed)), _SAMPLE_KEY_RANGE) / _SAMPLE_KEY_RANGE


def sample_ids(ids: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows, or all if there are fewer. ``doc_id`` must be unique.

    Rows are prefiltered within each partition to reduce the input to the global sort and limit.
    """
    fraction = 2 * (max_rows + 100) / max(ids.count(), 1)
    return (
        ids.filter(draw(seed) < fraction).orderBy(draw(seed), "doc_id").limit(max_rows)
    )


def sample_per_group(
    ids: DataFrame, group_col: str, target_size: int, seed: int = 0
) -> DataFrame:
    """Sample about ``target_size`` rows per group, keeping smaller groups in full."""
    fractions = ids.groupBy(group_col).agg((target_size / count("*")).alias("_share"))
    sampled = skew_aware_join(ids, fractions, [group_col], "inner").filter(
        draw(seed) < col("_share")
    )
    return sampled.drop("_share")


def sample_labels(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ``doc_id``s from ``documents``, each with its 0/1 ``label``.

    Other label values are ignored, as are ids with conflicting labels.
    """
    binary_labels = labels.select("doc_id", col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    mean_labels = binary_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    return sample_ids(valid_labels, max_rows)
