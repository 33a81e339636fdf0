"""Detect benchmark contamination in training documents, allowing for word substitutions.

A document overlaps a benchmark item if it contains 13 consecutive words of the item with at most 2
substitutions. Case and punctuation are ignored. A *spaced seed* hashes the words at the 1 positions
of a mask and skips those at the 0 positions. For any two substitutions within 13 words, at least
one mask can be aligned to avoid both, so every overlap shares a seed with its item.

Documents and items are joined on seed, and each candidate is verified by comparing the surrounding
words. A Bloom filter of the items' seeds drops nearly all corpus seeds before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillgate.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    mix64,
    list_parent_indices,
)
from tillgate.llm.texts import (
    ALPHANUMERIC,
    CACHED_ELEMENTS,
    Texts,
    split_batches_by_bytes,
    sanitize_utf8,
)
from tillgate.operators.keys import skew_aware_join
from tillgate.sources.scratch import Workspace
from tillgate.sources.shipping import ship_package

_SEED_SCHEMA = (
    "id long, text_hash long, n_words long, word long, seed long, around binary"
)

_FILTER_BITS_PER_SEED = 2048
_MAX_FILTER_BITS = 1 << 28

# Padding values for both ends of a text. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 1, 2


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. Masks that could miss an overlap raise ``ValueError``.

    An item with fewer than ``window - substitutions`` words must match in full. An item shorter
    than the shortest mask is too common a phrase to indicate contamination and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1100101111", "11101100101")

    def __post_init__(self):
        alignments = [
            {start + offset for offset in self.ones(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in alignments):
                raise ValueError(
                    f"The masks miss an overlap with the words {replaced} replaced"
                )

    @staticmethod
    def ones(mask: str) -> list[int]:
        return [offset for offset, digit in enumerate(mask) if digit == "1"]

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``text_hash`` (distinguishes texts that share an ID), ``item_id``,
    ``first_word`` and ``last_word`` (zero-based bounds of the overlap in the document), and
    ``matching_words`` (the maximum number of matches in any window). Duplicate rows in either
    input count once, null IDs are preserved, and null or empty texts never match.
    """
    spark = documents.sparkSession
    ship_package(spark)
    result_workspace = Workspace(spark)
    with Workspace(spark) as temp_workspace:
        item_seeds_df = _build_seeds_df(
            benchmark, "item_id", partial(_find_seeds, seeds, _BEYOND_ITEM, None)
        )
        items = temp_workspace.table(
            item_seeds_df.select(
                "seed",
                col("id").alias("item_id"),
                "n_words",
                col("around").alias("expected"),
            ).distinct()
        )
        bloom_filter = spark.sparkContext.broadcast(_SeedBloomFilter(items))
        doc_seeds_df = _build_seeds_df(
            documents,
            "doc_id",
            partial(_find_seeds, seeds, _BEYOND_DOCUMENT, bloom_filter),
        )
        candidates_df = skew_aware_join(
            doc_seeds_df.drop("n_words"), items, ["seed"], "inner"
        ).drop("seed")
        verified_df = candidates_df.mapInArrow(
            partial(_verify_candidates, seeds),
            "doc_id long, text_hash long, item_id long, first long, last long, matching long",
        )
        return result_workspace.table(
            verified_df.groupBy("doc_id", "text_hash", "item_id").agg(
                F.min("first").alias("first_word"),
                F.max("last").alias("last_word"),
                F.max("matching").alias("matching_words"),
            )
        )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``first_item_id`` using ``find_benchmark_overlaps``."""
    overlaps_df = find_benchmark_overlaps(documents, benchmark, seeds)
    # Store the join key in a column that the output overwrites, to avoid name collisions.
    join_key = struct(col("doc_id").cast("long"), _text_hash().alias("text_hash"))
    keyed_df = documents.drop("n_items", "first_item_id").withColumn(
        "contaminated", join_key
    )
    matches_df = overlaps_df.groupBy(
        struct("doc_id", "text_hash").alias("contaminated")
    ).agg(count("*").alias("n_items"), F.min("item_id").alias("first_item_id"))
    joined_df = keyed_df.join(
        matches_df, keyed_df["contaminated"] == matches_df["contaminated"], "left"
    )
    return joined_df.drop(matches_df["contaminated"]).withColumns(
        {"contaminated": isnotnull("n_items"), "n_items": coalesce("n_items", lit(0))}
    )


def _text_hash() -> Column:
    return xxhash64("text")


class _SeedBloomFilter:
    """A Bloom filter capped at 32 MB. If it saturates, more false positives reach the join."""

    def __init__(self, items: DataFrame):
        target_bits = max(items.count() * _FILTER_BITS_PER_SEED, 64)
        self._bits = min(1 << (target_bits - 1).bit_length(), _MAX_FILTER_BITS)
        hash_halves = array("seed", shiftrightunsigned("seed", 32))
        hashes_df = items.select(explode(hash_halves).alias("half"))
        bit_index = col("half").bitwiseAND(self._bits - 1)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        nonzero_words = (
            hashes_df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
        )
        bitset = np.zeros(self._bits // 64, "<i8")
        bitset[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in a benchmark item."""
        indices = np.flatnonzero(self._is_set(seeds))
        return indices[self._is_set(seeds[indices] >> 32)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (self._bits - 1)
        return (self._bytes[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)


def _build_seeds_df(df: DataFrame, id_column: str, seed_fn: partial) -> DataFrame:
    texts_df = df.select(
        col(id_column).cast("long").alias("id"),
        _text_hash().alias("text_hash"),
        sanitize_utf8("text").alias("text"),
    )
    return texts_df.mapInArrow(seed_fn, _SEED_SCHEMA)


def _find_seeds(
    seeds: SpacedSeeds,
    beyond: int,
    wanted: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield seeds that pass the optional Bloom filter, with context word hashes in ``around``."""
    padding = seeds.window
    context_width = seeds.lead + seeds.window
    for batch in split_batches_by_bytes(batches):
        words = Texts.folded(batch["text"]).words(ALPHANUMERIC)
        text_offsets = list_offsets(words.counts + padding) + padding
        padded = np.full(
            len(words.hashes) + padding * (len(text_offsets) + 2), beyond, np.uint64
        )
        padded[
            np.arange(len(words.hashes))
            + padding * (list_parent_indices(words.counts) + 1)
        ] = words.hashes
        # 32 bits per hash are enough to compare context words once the full 64-bit seed has matched.
        contexts = sliding_window_view(padded.astype(np.uint32), context_width)

        for mask_index, mask in enumerate(seeds.masks):
            hashes = np.full(len(padded) - padding, mask_index, np.uint64)
            for offset in seeds.ones(mask):
                hashes *= GOLDEN_RATIO_64
                hashes += padded[offset : offset + len(hashes)]
            hashes = mix64(hashes)
            positions = (
                wanted.value.passing(hashes) if wanted else np.arange(len(hashes))
            )
            for chunk in np.array_split(
                positions, len(positions) // CACHED_ELEMENTS + 1
            ):
                row_indices = np.maximum(
                    np.searchsorted(text_offsets, chunk, "right") - 1, 0
                )
                word_indices = chunk - text_offsets[row_indices]
                in_bounds = (word_indices >= 0) & (
                    word_indices + len(mask) <= words.counts[row_indices]
                )
                starts = chunk[in_bounds]
                row_indices = row_indices[in_bounds]
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "text_hash": batch["text_hash"].take(row_indices),
                        "n_words": words.counts[row_indices],
                        "word": word_indices[in_bounds],
                        "seed": hashes[starts].view(np.int64),
                        "around": _as_binary(contexts[starts - seeds.lead]),
                    }
                )


def _as_binary(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _verify_candidates(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep candidates with enough matching words in at least one window around the seed."""
    context_width = seeds.lead + seeds.window
    for batch in batches:
        doc_contexts, item_contexts = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint32).reshape(
                -1, context_width
            )
            for name in ("around", "expected")
        )
        is_match = doc_contexts == item_contexts
        max_matches = (
            sliding_window_view(is_match, seeds.window, axis=1).sum(axis=2).max(axis=1)
        )
        required_matches = np.minimum(
            batch["n_words"].to_numpy(), seeds.window - seeds.substitutions
        )
        context_starts = batch["word"].to_numpy() - seeds.lead
        columns = {
            "doc_id": batch["id"],
            "text_hash": batch["text_hash"],
            "item_id": batch["item_id"],
            "first": context_starts + is_match.argmax(axis=1),
            "last": context_starts
            + context_width
            - 1
            - is_match[:, ::-1].argmax(axis=1),
            "matching": max_matches,
        }
        yield pa.record_batch(columns).filter(max_matches >= required_matches)
