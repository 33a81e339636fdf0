"""Two disjoint feature views of a document: text content, and page metadata and layout."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, xxhash64

from tillgate.llm.arrays import chain, list_offsets, list_parent_indices, unique_counts
from tillgate.llm.texts import NOT_SPACE, Texts, sanitize_utf8

# One feature per character class. All other bytes, mostly non-ASCII, share a single feature.
_CHARACTER_KINDS = [
    *string.ascii_lowercase,
    *string.punctuation,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
]
_KIND_OF_BYTE = bytes(
    next(
        (
            n
            for n, char_class in enumerate(_CHARACTER_KINDS, 1)
            if chr(code) in char_class
        ),
        0,
    )
    for code in range(256)
)
_SHORT_WORD_LENGTH = 3
_SOURCE_SLOTS, _LANGUAGE_SLOTS = 48, 16

VIEW_WIDTHS = {
    "content": len(_CHARACTER_KINDS) + 7,
    "page": _SOURCE_SLOTS + _LANGUAGE_SLOTS + 6,
}


def view_inputs(documents: DataFrame) -> list[Column]:
    """Return the inputs to ``extract_view_features``, treating missing metadata columns as null."""

    def col_or_null(name: str) -> Column:
        return col(name) if name in documents.columns else lit(None)

    reported_length = col_or_null("n_chars").try_cast("long")
    return [
        sanitize_utf8("text"),
        pmod(xxhash64(col_or_null("source").cast("string")), _SOURCE_SLOTS),
        pmod(xxhash64(col_or_null("lang").cast("string")), _LANGUAGE_SLOTS),
        greatest(coalesce(reported_length, F.length("text")), lit(0)),
    ]


def extract_view_features(
    text: pa.Array, *metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and page feature matrices for a batch, with one row per document."""
    texts = Texts(text)
    views = _extract_content_features(texts), _extract_page_features(
        texts, *(column.to_numpy() for column in metadata)
    )
    return tuple(view.astype(np.float32) for view in views)


def _extract_content_features(texts: Texts) -> np.ndarray:
    """Compute character class frequencies, word and trigram repetition, and word statistics."""
    n_docs = len(texts)
    n_classes = len(_CHARACTER_KINDS) + 1
    byte_classes = texts.marked(_KIND_OF_BYTE)
    class_counts = np.array(
        [
            np.bincount(byte_classes[a:b], minlength=n_classes)
            for a, b in zip(texts.starts, texts.stops)
        ]
    )

    words = texts.words(NOT_SPACE)
    doc_idx = list_parent_indices(words.counts)
    n_words = np.maximum(words.counts, 1)

    def compute_duplicate_ratios(
        hashes: np.ndarray, ngram_doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's duplicates per word, overall and for its most frequent n-gram."""
        keys, counts = unique_counts(
            ngram_doc_idx << 32 | (hashes >> 32).astype(np.int64)
        )
        max_duplicates = np.zeros(n_docs, np.int64)
        np.maximum.at(max_duplicates, keys >> 32, counts - 1)
        return (
            np.bincount(keys >> 32, counts - 1, n_docs) / n_words,
            max_duplicates / n_words,
        )

    trigrams = chain(chain(words.hashes[:-2], words.hashes[1:-1]), words.hashes[2:])
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(texts.sizes, 1)[:, None]),
            *compute_duplicate_ratios(words.hashes, doc_idx),
            *compute_duplicate_ratios(trigrams[in_same_doc], doc_idx[2:][in_same_doc]),
            np.bincount(
                doc_idx, words.stops - words.starts <= _SHORT_WORD_LENGTH, n_docs
            )
            / n_words,
            1 / np.sqrt(n_words),
        ]
    )


def _extract_page_features(
    texts: Texts, source: np.ndarray, language: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Encode source, language, reported length and layout (line count, line widths, spacing)."""
    line_ends = np.flatnonzero(texts.data == ord("\n"))
    n_lines = texts.count_by_text(line_ends)
    line_widths = np.diff(line_ends, prepend=-1)
    n_separators = (
        texts.count_by_text(np.flatnonzero(texts.data[: texts.stops[-1]] == ord(" ")))
        + n_lines
    )
    spacing = np.log1p(texts.sizes / n_separators)
    return np.column_stack(
        [
            np.eye(_SOURCE_SLOTS)[source],
            np.eye(_LANGUAGE_SLOTS)[language],
            np.log1p(length),
            np.log(n_lines),
            np.log(np.maximum.reduceat(line_widths, list_offsets(n_lines))),
            np.log(np.minimum.reduceat(line_widths, list_offsets(n_lines))),
            spacing,
            spacing**2,
        ]
    )
