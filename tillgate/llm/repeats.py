"""Exact substring deduplication across documents, using suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. It is removed if the suffix's longest
previous factor (its longest match in a document with a smaller id) covers the whole window.

A suffix array over the full corpus is too large to build, so it is sharded in a way that preserves
every match. A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings.
Identical windows have the same anchor, so suffixes only need sorting within an anchor, and anchors
unique to one document can be skipped. Adjacent windows usually share an anchor and are shuffled
together as one *excerpt*.

1. Compute the document frequency of each anchor.
2. Deduplicate excerpts with a shared anchor within each block and partition them by anchor. To
   avoid skew, windows with a very frequent anchor are partitioned by their own hash instead.
3. In each shard, sort the suffixes and return the ranges covered by longest previous factors.
4. In each block, remove those byte ranges from the texts.

Anchors only co-locate suffixes, which are then compared byte by byte. Duplicate excerpts within a
block are detected by a 64-bit hash.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillgate.llm.arrays import (
    chain,
    list_offsets,
    list_sums,
    mix64,
    ragged_indices,
    find_runs,
    slice_by_size,
)
from tillgate.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    Incidence,
    CombinedRequests,
    LookupSpec,
    make_records,
)
from tillgate.llm.suffixes import longest_previous_factors, suffix_array
from tillgate.llm.texts import CACHED_ELEMENTS, Texts, to_list_array
from tillgate.sources.scratch import Workspace

_SPAN_ARRAY_TYPE = "array<struct<start: long, stop: long>>"

_EXCERPT_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("start", "i8"), ("windows", "i8")]
)
# Half-open range enclosing an excerpt's repeated windows. The window length exceeds the number of
# windows per excerpt, so the first and last overlap and every byte between them is repeated too.
_REPEATED_RANGE_DTYPE = np.dtype([("first", "u1"), ("stop", "u1")])
_MAX_WINDOWS = 200
_NO_WINDOW = 255


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = 5_000,
) -> DataFrame:
    """Remove each ``min_bytes``-long substring of ``text`` also found under a smaller ``doc_id``.

    Texts are compared as their original UTF-8 bytes, so a passage is kept only in its first
    document. The added ``removed`` column lists the maximal removed spans as ``start`` and ``stop``
    byte offsets into the input text. With ``whole_characters``, a character is removed only if all
    its bytes are; otherwise ``text`` is returned as binary.

    Repeats within a document are kept, and rows with the same id are not deduplicated against each
    other. Null ids sort last, and null texts become empty. ``crowded_anchor`` is the document
    frequency at which an anchor is treated as a hot key and its windows are spread over all shards.
    Neither it nor ``block_bytes`` affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = documents.sparkSession
    shape = _WindowParams(min_bytes)
    input_df = documents.withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "text": coalesce(col("text").cast("binary"), lit(b"")),
            "removed": lit(None).cast(_SPAN_ARRAY_TYPE),
        }
    )

    def extract_anchors(block: Block) -> Incidence:
        return _find_excerpts(block, Texts(block.texts), shape)[1]

    def build_requests(block: Block, frequencies: np.ndarray) -> np.ndarray:
        return _ExcerptLookup(block, frequencies, shape, crowded_anchor).questions()

    def deduplicate_block(
        block: Block, frequencies: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        lookup = _ExcerptLookup(block, frequencies, shape, crowded_anchor)
        spans = lookup.repeated_spans(responses)
        if whole_characters:
            spans = _align_to_utf8_boundaries(lookup.texts, *spans)
        return _remove_spans(block.documents, lookup.texts, *spans)

    workspace = Workspace(spark)
    blocks = Blocks(input_df, workspace, block_bytes)
    doc_freqs = blocks.document_frequencies(workspace, extract_anchors)
    spec = LookupSpec(
        shape.question,
        _REPEATED_RANGE_DTYPE,
        partial(_find_repeated_windows, shape),
        _deduplicate_excerpts,
    )
    lookup_results = blocks.ask(workspace, spec, build_requests, doc_freqs)
    result = blocks.map(deduplicate_block, input_df.schema, doc_freqs, lookup_results)
    return (
        result.withColumn("text", col("text").cast("string"))
        if whole_characters
        else result
    )


@dataclass(frozen=True)
class _WindowParams:
    """Sizes derived from the window length."""

    window: int

    @property
    def reach(self) -> int:
        """Number of candidate anchor substrings per window, and the maximum windows per excerpt.

        Longer substrings match less often by chance; shorter ones produce fewer excerpts.
        """
        return min(self.window * 46 // 100, self.window - 7, _MAX_WINDOWS)

    @property
    def substring(self) -> int:
        return self.window - self.reach + 1

    @property
    def excerpt(self) -> int:
        return self.window + self.reach - 1

    @property
    def question(self) -> np.dtype:
        fields = [
            ("key", "u8"),
            ("doc_id", "i8"),
            ("windows", "u1"),
            ("text", "u1", self.excerpt),
        ]
        return np.dtype(fields)


def _find_excerpts(
    block: Block, texts: Texts, shape: _WindowParams
) -> tuple[np.ndarray, Incidence]:
    """Return excerpts covering each window of the block once, in text order, and their anchors."""
    num_positions = len(texts.octets) - shape.window
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    # Also start a new excerpt at each text's first window and just past its last window.
    boundaries = np.sort(np.concatenate([texts.starts, texts.stops - shape.window + 1]))
    for low in range(0, num_positions, CACHED_ELEMENTS):
        high = min(low + CACHED_ELEMENTS, num_positions)
        minimizers = _compute_minimizers(texts, low, high, shape)
        is_start = np.insert(minimizers[1:] != minimizers[:-1], 0, True)
        is_start[boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low] = (
            True
        )
        start_idx = np.flatnonzero(is_start)
        starts.append(start_idx + low)
        anchors.append(minimizers[start_idx])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    run_lengths = np.diff(start, append=num_positions)
    text_idx = texts.text_at(start)
    run_lengths[start + shape.window > texts.stops[text_idx]] = 0

    run_idx, chunk_idx = ragged_indices(-(-run_lengths // shape.reach))
    offset = chunk_idx * shape.reach
    text_idx = text_idx[run_idx]
    # Anchor collisions only cause extra work, so six bytes of the hash are enough.
    key = mix64(anchor[run_idx]) >> 16 << 16
    doc_id = pc.fill_null(block.documents["doc_id"], np.iinfo(np.int64).max).to_numpy()[
        text_idx
    ]
    num_windows = np.minimum(run_lengths[run_idx] - offset, shape.reach)
    return make_records(
        _EXCERPT_DTYPE, key, doc_id, start[run_idx] + offset, num_windows
    ), Incidence(text_idx, key)


def _compute_minimizers(
    texts: Texts, start: int, stop: int, shape: _WindowParams
) -> np.ndarray:
    """Return the anchor of each window that begins in ``[start, stop)``."""
    count = stop - start + shape.reach - 1
    octets = texts.octets[start : start + count + shape.substring - 8].copy()
    hashes = mix64(octets[-count:])
    for offset in range(0, shape.substring - 8, 8):
        hashes = chain(hashes, octets[offset : offset + count])
    covered = 1
    while step := min(covered, shape.reach - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


class _DeduplicatedExcerpts:
    """Excerpts deduplicated by hash, keeping the occurrence with the smallest ``doc_id``."""

    def __init__(self, excerpts: np.ndarray, hashes: np.ndarray):
        by_id = np.argsort(excerpts["doc_id"], kind="stable")
        self.hashes, first, group = np.unique(
            hashes[by_id], return_index=True, return_inverse=True
        )
        self.distinct = excerpts[by_id[first]]
        self._group = np.empty_like(group)
        self._group[by_id] = group
        self.given = excerpts

    def repeated(self, distinct_ranges: np.ndarray) -> np.ndarray:
        """Map the repeated ranges of the distinct excerpts back to all input excerpts.

        A duplicate in a later document is repeated in full; one in the same document inherits the
        range of its representative.
        """
        ranges = distinct_ranges[self._group]
        is_later = self.given["doc_id"] > self.distinct["doc_id"][self._group]
        ranges["first"][is_later], ranges["stop"][is_later] = (
            0,
            self.given["windows"][is_later],
        )
        return ranges


class _ExcerptLookup:
    """Builds a block's requests for excerpts with shared anchors and decodes the responses."""

    def __init__(
        self,
        block: Block,
        frequencies: np.ndarray,
        shape: _WindowParams,
        crowded_anchor: int,
    ):
        self.texts = Texts(block.texts)
        self._shape = shape
        excerpts, anchors = _find_excerpts(block, self.texts, shape)
        self._excerpts = self._copies(excerpts[frequencies[anchors.column_of] > 1])

        distinct = self._excerpts.distinct
        hot_keys = anchors.keys[frequencies >= crowded_anchor]
        is_split = np.isin(distinct["key"], hot_keys)
        self._piece_counts = np.where(is_split, distinct["windows"], 1)
        parent_idx, self._shifts = ragged_indices(self._piece_counts)
        pieces = distinct[parent_idx]
        pieces["start"] += self._shifts
        pieces["windows"][is_split[parent_idx]] = 1
        self._pieces = self._copies(pieces)

        anchor = self._pieces.distinct["key"]
        self._keys = np.where(np.isin(anchor, hot_keys), self._pieces.hashes, anchor)
        self._order = np.argsort(self._keys, kind="stable")

    def questions(self) -> np.ndarray:
        shape = self._shape
        pieces = self._pieces.distinct[self._order]
        padded = np.pad(self.texts.data, (0, shape.excerpt))
        text = sliding_window_view(padded, shape.excerpt)[pieces["start"]]
        text *= np.arange(shape.excerpt) < self._lengths(pieces)[:, None]
        keys = self._keys[self._order]
        return make_records(
            shape.question, keys, pieces["doc_id"], pieces["windows"], text
        )

    def repeated_spans(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of the merged byte spans to remove."""
        distinct_ranges = np.empty_like(responses)
        distinct_ranges[self._order] = responses
        piece_ranges = self._pieces.repeated(distinct_ranges)
        is_repeated = piece_ranges["stop"] > 0
        first, stop = (
            piece_ranges[name] + self._shifts for name in _REPEATED_RANGE_DTYPE.names
        )
        ranges = self._excerpts.repeated(
            _bounding_ranges(is_repeated, first, stop, self._piece_counts)
        )

        is_repeated = ranges["stop"] > 0
        excerpt_starts = self._excerpts.given["start"][is_repeated]
        starts = excerpt_starts + ranges["first"][is_repeated]
        stops = excerpt_starts + ranges["stop"][is_repeated] + (self._shape.window - 1)
        gaps = np.flatnonzero(starts[1:] > stops[:-1])
        return np.append(starts[:1], starts[gaps + 1]), np.append(
            stops[gaps], stops[-1:]
        )

    def _copies(self, excerpts: np.ndarray) -> _DeduplicatedExcerpts:
        return _DeduplicatedExcerpts(
            excerpts, self.texts.hashes(excerpts["start"], self._lengths(excerpts))
        )

    def _lengths(self, excerpts: np.ndarray) -> np.ndarray:
        return excerpts["windows"] + (self._shape.window - 1)


def _deduplicate_excerpts(excerpts: np.ndarray) -> CombinedRequests:
    """Deduplicate excerpts across blocks so only the earliest document's copy is shuffled."""
    # Use big-endian keys so that bytewise order matches numeric key order.
    keys = excerpts["key"].astype(">u8").view(np.uint8).reshape(-1, 8)
    content = np.column_stack([keys, excerpts["windows"], excerpts["text"]])
    deduplicated = _DeduplicatedExcerpts(
        excerpts, content.view(f"S{content.shape[1]}").ravel()
    )
    return CombinedRequests(deduplicated.distinct, deduplicated.repeated)


def _find_repeated_windows(shape: _WindowParams, excerpts: np.ndarray) -> np.ndarray:
    """Find each excerpt's windows that also occur in an earlier document, batching by anchor."""
    ranges = np.empty(len(excerpts), _REPEATED_RANGE_DTYPE)
    by_key = np.argsort(excerpts["key"])
    group_starts, group_sizes = find_runs(excerpts["key"][by_key])
    bounds = np.append(group_starts, len(excerpts))
    for groups in slice_by_size(group_sizes * shape.reach, CACHED_ELEMENTS // 2):
        batch_idx = by_key[bounds[groups.start] : bounds[groups.stop]]
        batch = excerpts[batch_idx]
        counts = batch["windows"].astype(np.int64)
        excerpt_idx, offset = ragged_indices(counts)
        suffixes = sliding_window_view(batch["text"], shape.window, axis=1)[
            excerpt_idx, offset
        ]
        order, lcp = suffix_array(suffixes)
        lpf = np.empty_like(lcp)
        lpf[order] = longest_previous_factors(
            batch["doc_id"][excerpt_idx[order]], lcp, shape.window
        )
        ranges[batch_idx] = _bounding_ranges(
            lpf >= shape.window, offset, offset + 1, counts
        )
    return ranges


def _bounding_ranges(
    mask: np.ndarray, first: np.ndarray, stop: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the smallest range enclosing the window ranges selected by ``mask`` in each list."""
    offsets = list_offsets(sizes)
    starts = np.minimum.reduceat(np.where(mask, first, _NO_WINDOW), offsets)
    return make_records(
        _REPEATED_RANGE_DTYPE,
        starts,
        np.maximum.reduceat(np.where(mask, stop, 0), offsets),
    )


def _align_to_utf8_boundaries(
    texts: Texts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink the spans so that they start and stop on UTF-8 character boundaries."""
    for _ in range(3):
        starts = starts + (texts.data[starts] >> 6 == 0b10)
        stops = stops - (texts.data[stops] >> 6 == 0b10)
    return starts, stops


def _remove_spans(
    documents: pa.Table, texts: Texts, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    counts = texts.count_by_text(starts)
    text_starts = texts.starts[texts.text_at(starts)]
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    remaining = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ].tobytes()
    sizes = texts.sizes - list_sums(stops - starts, counts)
    cleaned = [
        remaining[pos : pos + size] for pos, size in zip(list_offsets(sizes + 1), sizes)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    updates = {
        "text": pa.array(cleaned, pa.binary()),
        "removed": to_list_array(spans, counts),
    }
    columns = zip(documents.column_names, documents.columns)
    return pa.table(
        [updates.get(name, column) for name, column in columns], documents.column_names
    )
