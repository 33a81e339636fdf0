"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of the byte n-grams of its lower-cased
words. Each language has several centroids, fitted with spherical k-means, so that different styles
and scripts are not averaged together. A text is assigned the language of the centroid with the
highest cosine similarity, and is marked as rejected if that similarity is much lower than expected
for a text of that language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from tillgate.llm.arrays import list_offsets, list_parent_indices, unique_counts
from tillgate.llm.sampling import sample_per_group
from tillgate.llm.texts import (
    Columns,
    Texts,
    to_list_array,
    flatten_list_array,
    split_batches_by_bytes,
    sanitize_utf8,
    with_computed_columns,
)
from tillgate.sources.shipping import ship_package

UNDETERMINED = "und"
# Bounds the size of the broadcast centroid matrix.
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_OR_BLANK = bytes(
    c if c > 127 or bytes([c]).isalpha() else ord(" ") for c in range(256)
)
_MAX_BATCH_ELEMENTS = 1 << 21
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted centroids, one per column, with the language and expected similarity of each.

    The expected squared cosine similarity of a text with n distinct n-grams is 1 / (a + b / n),
    because sampling noise inflates its vector norm. ``spread`` holds a and b for each centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spread: np.ndarray

    def predict(
        self, documents: DataFrame, min_similarity_ratio: float = 0.5
    ) -> DataFrame:
        """Add ``lang_pred`` (nearest language), ``score`` (cosine similarity) and ``rejected``.

        A text is rejected if its similarity is below ``min_similarity_ratio`` times the expected
        value, which suggests a language not seen in training. Null texts and texts without letters
        are labelled ``und``, score 0 and are rejected, as are all texts if the model is empty.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.Array) -> Columns:
            return broadcast_model.value._judge(batch, min_similarity_ratio)

        output_schema = "lang_pred string, score double, rejected boolean"
        return with_computed_columns(
            documents, predict_batch, output_schema, sanitize_utf8("text")
        )

    def _judge(self, batch: pa.Array, min_similarity_ratio: float) -> Columns:
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        nearest = np.full(len(batch), len(self.languages))
        score = np.zeros(len(batch))
        rejected = np.ones(len(batch), bool)
        valid_rows = np.flatnonzero(pc.match_substring_regex(batch, r"\pL"))
        if self.languages and len(valid_rows):
            vectors = _count_ngrams(batch.take(valid_rows)).weighted(self.idf)
            cosines = vectors.times(self.centroids)
            nearest[valid_rows], score[valid_rows] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1)
            baseline, noise = self.spread[nearest[valid_rows]].T
            expected_score = (baseline + noise / np.maximum(vectors.sizes, 1)) ** -0.5
            rejected[valid_rows] = (
                score[valid_rows] < min_similarity_ratio * expected_score
            )
        return {
            "lang_pred": labels.take(nearest),
            "score": score.clip(0, 1),
            "rejected": rejected,
        }


def fit_languages(
    documents: DataFrame,
    learn_from: Column | None = None,
    centroids_per_language: int = 4,
    samples_per_language: int = 1_500,
) -> LanguageCentroids:
    """Fit centroids on ``text`` and ``lang`` of the rows matching ``learn_from`` (default: all).

    Document frequencies are computed over all training rows. Each language is clustered on about
    ``samples_per_language`` rows, sampled by ``doc_id`` and deduplicated by id and language. Rows
    with a null language or without letters are ignored.
    """
    ship_package(documents.sparkSession)
    train_df = documents if learn_from is None else documents.filter(learn_from)
    examples = train_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        xxhash64("doc_id").alias("doc_id"),
        col("lang").cast("string"),
        sanitize_utf8("text").alias("text"),
    )
    language_counts = examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _inverse_document_frequencies(
        examples, sum(count for _, count in language_counts)
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(centroids_per_language, group)

    sampled_ids = sample_per_group(
        examples.select("lang", "doc_id").distinct(), "lang", samples_per_language
    )
    sample = examples.join(broadcast(sampled_ids), ["lang", "doc_id"]).groupBy(
        "lang", "doc_id"
    )
    vectors = _with_tfidf_vectors(sample.agg(F.max("text").alias("text")), idf).drop(
        "text"
    )
    clusters = vectors.groupBy("lang").applyInArrow(
        fit_centroids,
        "lang string, number long, centroid array<float>, spread array<double>",
    )
    cluster_table = clusters.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        flatten_list_array(cluster_table["centroid"])[0]
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    spread = flatten_list_array(cluster_table["spread"])[0].reshape(-1, 2)
    return LanguageCentroids(idf, centroids, cluster_table["lang"].to_pylist(), spread)


class _Vectors(NamedTuple):
    """Sparse row vectors in a CSR-like layout, with row sizes instead of offsets."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalised TF-IDF vectors with sublinear term frequencies."""
        row_indices = list_parent_indices(self.sizes)
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(row_indices, values**2)).astype(np.float32)
        return self._replace(values=values / norms[row_indices])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = np.empty((len(self.sizes), matrix.shape[1]), np.float32)
        for row, (start, size) in enumerate(zip(list_offsets(self.sizes), self.sizes)):
            row_slice = slice(start, start + size)
            products[row] = self.values[row_slice] @ matrix.take(
                self.features[row_slice], axis=0
            )
        return products


def _count_ngrams(batch: pa.Array) -> _Vectors:
    """Count the hashed n-grams in each text, treating non-letters as spaces."""
    texts = Texts.folded(pc.binary_join_element_wise(" ", batch, "   ", ""))
    letters = texts.raw.translate(_LETTER_OR_BLANK)
    fourgrams = np.ndarray(len(letters) - 3, "<u4", letters, strides=1)
    # A batch has fewer texts than there are features, so row and feature pack into one 32-bit key.
    # N-grams that start in a text's trailing padding go to a final sentinel row, which is dropped.
    rows = np.column_stack([np.arange(len(texts)), np.full(len(texts), len(texts))])
    run_lengths = np.column_stack([texts.sizes - 3, np.full(len(texts), 4)])
    row_indices = np.repeat(rows.ravel().astype(np.uint16), run_lengths.ravel())

    chunk_cells, chunk_counts = [], []
    for start in range(0, len(row_indices), _MAX_BATCH_ELEMENTS):
        row_bits = (
            row_indices[start : start + _MAX_BATCH_ELEMENTS].astype(np.uint32)
            << _FEATURE_BITS
        )
        chunk = fourgrams[start : start + len(row_bits)].copy()
        hashes = (
            (chunk & np.uint32(256**size - 1)) * _HASH_MULTIPLIER
            for size in _NGRAM_BYTES
        )
        counted = unique_counts(
            np.concatenate([row_bits | h >> 32 - _FEATURE_BITS for h in hashes])
        )
        chunk_cells.append(counted[0])
        chunk_counts.append(counted[1])
    cells, counts = _sum_counts_by_cell(chunk_cells, chunk_counts)
    sizes = np.diff(
        np.searchsorted(
            cells, np.arange(len(texts) + 1, dtype=np.uint32) * _NUM_FEATURES
        )
    )
    return _Vectors(
        (cells & _NUM_FEATURES - 1)[: sizes.sum()], counts[: sizes.sum()], sizes
    )


def _sum_counts_by_cell(
    cells: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    if len(cells) == 1:
        return cells[0], counts[0]
    unique_cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    return unique_cells, np.bincount(inverse, np.concatenate(counts))


def _inverse_document_frequencies(examples: DataFrame, num_docs: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(_NUM_FEATURES, np.int64)
        for batch in split_batches_by_bytes(batches):
            doc_freq += np.bincount(
                _count_ngrams(batch["text"]).features, minlength=_NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "seen": doc_freq[doc_freq > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_documents, "feature long, seen long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("seen").alias("seen")).toArrow()
    )
    doc_freq = np.zeros(_NUM_FEATURES)
    doc_freq[total_counts["feature"].to_numpy()] = total_counts["seen"].to_numpy()
    # Scale smoothing with corpus size so that a rare name or code cannot dominate a text's vector.
    smoothing = 1 + num_docs / 100
    return (1 + np.log((num_docs + smoothing) / (doc_freq + smoothing))).astype(
        np.float32
    )


def _with_tfidf_vectors(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorize_batch(batch: pa.Array) -> Columns:
        features, values, sizes = _count_ngrams(batch).weighted(idf)
        return {
            "features": to_list_array(features.astype(np.int32), sizes),
            "values": to_list_array(values, sizes),
        }

    output_schema = "features array<int>, values array<float>"
    return with_computed_columns(documents, vectorize_batch, output_schema, col("text"))


def _fit_spherical_kmeans(max_clusters: int, sample: pa.Table) -> pa.Table:
    """Fit spherical k-means on one language's sample, starting from a round-robin assignment."""
    sample = sample.sort_by("doc_id")
    vectors = _Vectors(
        flatten_list_array(sample["features"])[0], *flatten_list_array(sample["values"])
    )
    assignments = np.arange(sample.num_rows) % max_clusters
    for _ in range(_KMEANS_ITERATIONS):
        clusters, assignments = np.unique(assignments, return_inverse=True)
        cells = np.repeat(assignments * _NUM_FEATURES, vectors.sizes) + vectors.features
        sums = np.bincount(
            cells, vectors.values, len(clusters) * _NUM_FEATURES
        ).reshape(len(clusters), -1)
        norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        centroids = (sums / norms).astype(np.float32)
        cosines = vectors.times(centroids.T.copy())
        assignments = cosines.argmax(axis=1)

    inverse_sq_cosines = np.maximum(cosines.max(axis=1), 0.01).astype(np.float64) ** -2
    baseline = np.quantile(inverse_sq_cosines, 0.1)
    spread = [
        baseline,
        np.median(np.maximum(inverse_sq_cosines - baseline, 0) * vectors.sizes),
    ]
    return pa.table(
        {
            "lang": sample["lang"][:1].to_pylist() * len(centroids),
            "number": np.arange(len(centroids)),
            "centroid": to_list_array(
                centroids.ravel(), np.full(len(centroids), _NUM_FEATURES)
            ),
            "spread": [spread] * len(centroids),
        }
    )
