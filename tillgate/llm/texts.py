"""Vectorized text processing over a batch of texts stored in one contiguous byte buffer."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    mix64,
    ragged_indices,
    slice_by_size,
)
from tillgate.sources.shipping import ship_package

Columns = Mapping[str, np.ndarray | pa.Array]

# Lookup tables for ``bytes.translate``. The last two map word bytes to 1 and delimiters to 0.
_ASCII_LOWER = bytes(range(256)).lower()
NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Target batch size within a task. Each row counts as its text size plus a fixed overhead.
BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
# Arrays of this many elements fit in the CPU cache.
CACHED_ELEMENTS = 1 << 15


@dataclass(frozen=True)
class Words:
    """Byte offsets and hashes of the words in a batch, and the word count of each text."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class Texts:
    """Newline-terminated texts concatenated into one byte buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, ascii_lower: bool = False):
        encoded = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        self.sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = list_offsets(self.sizes + 1)
        self.stops = self.starts + self.sizes
        # Pad with spaces so that an 8-byte read at any text offset stays in bounds.
        raw = b"\n".join([*encoded, b" " * 8])
        self.raw = raw.translate(_ASCII_LOWER) if ascii_lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)
        self.octets = np.ndarray(len(raw) - 7, "<u8", self.raw, strides=1)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Texts":
        """Lowercase the texts and replace non-ASCII punctuation and symbols with spaces."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
            )
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def marked(self, table: bytes) -> np.ndarray:
        """Map each byte through a translation table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def count_by_text(self, sorted_positions: np.ndarray) -> np.ndarray:
        first_idx = np.searchsorted(sorted_positions, self.starts)
        return np.diff(first_idx, append=len(sorted_positions))

    def words(self, alphabet: bytes) -> Words:
        """Split the texts into words: maximal runs of bytes that ``alphabet`` maps to 1."""
        boundaries = np.flatnonzero(
            np.diff(self.marked(alphabet).view(bool), prepend=False)
        )
        starts, stops = boundaries[0::2], boundaries[1::2]
        return Words(
            starts,
            stops,
            self.hashes(starts, stops - starts),
            self.count_by_text(starts),
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans must be non-empty."""
        hashes = np.empty(len(starts), np.uint64)
        block_counts = (lengths + 7) >> 3
        for chunk in slice_by_size(block_counts, CACHED_ELEMENTS):
            span_idx, block_idx = ragged_indices(block_counts[chunk])
            remaining = lengths[chunk][span_idx] - 8 * block_idx
            values = self.first_bytes(
                starts[chunk][span_idx] + 8 * block_idx, remaining
            )
            values ^= remaining.view(np.uint64) * GOLDEN_RATIO_64
            hashes[chunk] = np.add.reduceat(
                mix64(values), list_offsets(block_counts[chunk])
            )
        return hashes

    def first_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight leading bytes of each span as a little-endian uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def sanitize_utf8(text: Column | str) -> Column:
    """Coerce the text to valid UTF-8 and replace nulls with the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's Arrow batches, which are sized by row count, by the byte size of ``text``."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(estimate_row_bytes(batch["text"]), batch_bytes)
        )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.insert(np.cumsum(sizes), 0, 0).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), sizes


def with_computed_columns(
    documents: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to input batches in an Arrow UDF.

    The first input must be the text. Only the inputs are sent to Python, and there is no shuffle.
    """
    ship_package(documents.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_columns(*columns):
        batches = (
            pa.record_batch(
                compute(*(column[chunk] for column in columns)), schema=arrow_schema
            )
            for chunk in slice_by_size(estimate_row_bytes(columns[0]), BATCH_BYTES)
        )
        return pa.concat_batches(list(batches)).to_struct_array()

    result = arrow_udf(compute_columns, output_schema)(*inputs)
    return documents.withColumns({name: result[name] for name in output_schema.names})
