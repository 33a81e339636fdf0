"""Exact token counting that uses cached counts to avoid encoding most of the text.

No token spans a word and its trailing spaces, so a text can be split there into *pre-tokens* whose
token counts are additive. Each pre-token is looked up map-side, in two tiers:

1. a fixed-size broadcast hash table with the counts of frequent pre-tokens;
2. a cache in each Python worker, which falls back to the tokenizer on a miss.

Pre-tokens are never shuffled. A few tasks identify the frequent ones from a bounded sample of
texts; the sample affects only performance, never the counts.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillgate.llm.arrays import list_sums
from tillgate.llm.texts import (
    Columns,
    Texts,
    split_batches_by_bytes,
    sanitize_utf8,
    with_computed_columns,
)
from tillgate.llm.vocabularies import load_vocabulary
from tillgate.sources import files
from tillgate.sources.shipping import ship_package

_CACHE_BITS = 22
_SAMPLE_TASKS = 8
_ENTRY_SCHEMA = "hash long, tokens long, seen long"


def with_token_counts(
    documents: DataFrame,
    model_path: str | os.PathLike,
    table_bits: int = 20,
    sampled_documents: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text``, excluding BOS and EOS tokens.

    Null or empty text counts as 0, and no truncation or padding is applied. The model is a
    SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on any file system Spark can read.
    Models whose tokens can span words are rejected. The broadcast table has 2 ** ``table_bits``
    slots of nine bytes each and is populated from about ``sampled_documents`` texts.
    """
    spark = documents.sparkSession
    model = files.read_bytes(spark, os.fspath(model_path))
    load_vocabulary(model).check()
    ship_package(spark)

    texts = documents.select(sanitize_utf8("text").alias("text"))
    sample = texts.sample(min(sampled_documents / max(texts.count(), 1), 1.0), seed=0)
    broadcast = spark.sparkContext.broadcast(
        (model, _build_frequent_pretoken_table(sample, model, table_bits))
    )

    def count_tokens(batch: pa.Array) -> Columns:
        model, lookup_table = broadcast.value
        encoder = _get_worker_encoder(model)
        pre_tokens = encoder.pre_tokens(batch)
        token_counts = lookup_table.get(pre_tokens.hashes)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = encoder.count(pre_tokens, misses)
        return {
            "n_tokens": list_sums(
                token_counts, pre_tokens.texts.count_by_text(pre_tokens.starts)
            )
        }

    return with_computed_columns(
        documents, count_tokens, "n_tokens long", sanitize_utf8("text")
    )


class _TokenCountTable:
    """Direct-mapped table of token counts keyed by 64-bit pre-token hash. A miss returns 0."""

    def __init__(self, bits: int):
        self._hashes = np.zeros(1 << bits, np.uint64)
        self._tokens = np.zeros(1 << bits, np.uint8)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots(hashes)
        return np.where(self._hashes[slots] == hashes, self._tokens[slots], np.int64(0))

    def put(self, hashes: np.ndarray, token_counts: np.ndarray) -> None:
        """Store the counts that fit in a byte. If inputs collide on a slot, keep the first."""
        storable = np.flatnonzero(token_counts <= 0xFF)
        slots, first_idx = np.unique(self._slots(hashes[storable]), return_index=True)
        self._hashes[slots], self._tokens[slots] = (
            hashes[storable[first_idx]],
            token_counts[storable[first_idx]],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._hashes) - 1)


@dataclass(frozen=True)
class _PreTokens:
    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray


class _CachingEncoder:
    """Tokenizer wrapper that caches the token counts of the pre-tokens it encodes."""

    def __init__(self, model: bytes):
        self._vocabulary = load_vocabulary(model)
        self._cache = _TokenCountTable(_CACHE_BITS)

    def pre_tokens(self, batch: pa.Array) -> _PreTokens:
        texts = Texts(self._vocabulary.prepared(batch))
        data = texts.data[: texts.stops[-1] + 1]
        is_start = data == ord(" ")
        is_start[1:] &= ~self._vocabulary.may_end_space(data)[:-1]
        is_start[texts.starts] = texts.sizes > 0
        starts = np.flatnonzero(is_start)
        text_stops = np.repeat(texts.stops, texts.count_by_text(starts))
        stops = np.minimum(np.append(starts[1:], text_stops[-1:]), text_stops)
        return _PreTokens(texts, starts, stops, texts.hashes(starts, stops - starts))

    def count(self, pre_tokens: _PreTokens, indices: np.ndarray) -> np.ndarray:
        """Return token counts for the pre-tokens at ``indices``, encoding only cache misses."""
        token_counts = self._cache.get(pre_tokens.hashes[indices])
        misses = np.flatnonzero(token_counts == 0)
        hashes, first_idx, inverse = np.unique(
            pre_tokens.hashes[indices[misses]], return_index=True, return_inverse=True
        )
        to_encode = indices[misses[first_idx]]
        spans = zip(
            pre_tokens.starts[to_encode].tolist(), pre_tokens.stops[to_encode].tolist()
        )
        strings = [pre_tokens.texts.raw[start:stop].decode() for start, stop in spans]
        new_counts = np.array(self._vocabulary.lengths(strings), np.int64)
        self._cache.put(hashes, new_counts)
        token_counts[misses] = new_counts[inverse]
        return token_counts


@lru_cache(maxsize=1)
def _get_worker_encoder(model: bytes) -> _CachingEncoder:
    """Return this Python worker's encoder. Workers are reused, so its cache spans tasks."""
    return _CachingEncoder(model)


def _build_frequent_pretoken_table(
    sample: DataFrame, model: bytes, table_bits: int
) -> _TokenCountTable:
    """Build the table from each task's top pre-tokens, capped in total at the table's capacity."""
    count_partition = partial(
        _count_top_pretokens, model, (1 << table_bits) // _SAMPLE_TASKS
    )
    entries = (
        sample.repartition(_SAMPLE_TASKS)
        .mapInArrow(count_partition, _ENTRY_SCHEMA)
        .toArrow()
    )
    hashes, token_counts, _ = _merge_and_sort_by_frequency(
        np.stack([col.to_numpy() for col in entries.columns])
    )
    table = _TokenCountTable(table_bits)
    table.put(hashes.view(np.uint64), token_counts)
    return table


def _count_top_pretokens(
    model: bytes, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_worker_encoder(model)
    entries = np.empty((3, 0), np.int64)
    for batch in split_batches_by_bytes(batches, 4 << 20):
        pre_tokens = encoder.pre_tokens(batch["text"])
        hashes, first_idx, frequencies = np.unique(
            pre_tokens.hashes, return_index=True, return_counts=True
        )
        batch_entries = np.stack(
            [hashes.view(np.int64), encoder.count(pre_tokens, first_idx), frequencies]
        )
        entries = _merge_and_sort_by_frequency(np.hstack([entries, batch_entries]))[
            :, :most
        ]
    yield pa.record_batch(list(entries), ["hash", "tokens", "seen"])


def _merge_and_sort_by_frequency(entries: np.ndarray) -> np.ndarray:
    """Merge a 3 x N array of (hash, token count, frequency) by hash, most frequent first."""
    hashes, first_idx, inverse = np.unique(
        entries[0], return_index=True, return_inverse=True
    )
    frequencies = np.bincount(inverse, entries[2]).astype(np.int64)
    return np.stack([hashes, entries[1, first_idx], frequencies]).take(
        np.argsort(-frequencies), axis=1
    )
