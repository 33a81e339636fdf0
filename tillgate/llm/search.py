"""Exact top-k inner product search using histogram selection.

Sorting every score for a query would require a full shuffle. Instead, the vectors stay in their
partitions and are scored against a block of queries over several passes. In each pass, tasks build
histograms over the range containing the k-th highest score, and the bin of the merged histogram
that contains it becomes the next range. Once the range narrows to a single value, a final pass
keeps the scores at or above it.

Scores are integers, so the result does not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tillgate.llm.arrays import ragged_indices
from tillgate.llm.texts import flatten_list_array
from tillgate.sources.scratch import Workspace
from tillgate.sources.shipping import ship_package

_BIN_BITS = 8
_NUM_BINS = 1 << _BIN_BITS
_MAX_BATCH_SCORES = 1 << 19

_EXACT_DOUBLE_LIMIT = 2**52
_MAX_LONG = 2**63 - 1


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    floor(``scale`` * x), and the score is the inner product, with the shorter vector zero-padded.
    A query never matches rows with its own id. The output columns are ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``; ties are broken by ascending id.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Values that
    overflow a long are clamped. Duplicate candidates get consecutive ranks. Queries are
    deduplicated by id, keeping the lexicographically greatest vector, and are broadcast in blocks
    of about ``block_values`` values, counting their histograms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    output = Workspace(spark)
    with Workspace(spark) as scratch:
        candidates = scratch.table(_quantize_vectors(vectors, scale))
        max_vector = F.max(struct("vector", "norm")).alias("query")
        query_df = _quantize_vectors(queries, scale).groupBy("vec_id").agg(max_vector)
        query_df = scratch.table(query_df.select("vec_id", "query.*"))
        max_norm = candidates.agg(F.max("norm")).first()[0] or 0.0
        num_queries, max_dim = query_df.agg(count("*"), F.max(size("vector"))).first()
        num_blocks = max(
            math.ceil(num_queries * ((max_dim or 0) + _NUM_BINS) / block_values), 1
        )
        block_id = pmod(xxhash64("vec_id"), num_blocks)
        blocks = (
            _Queries.of(query_df.filter(block_id == i), max_norm)
            for i in range(num_blocks)
        )
        return output.table_of_parts(_search_blocks(candidates, blocks, k))


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and return ``vec_id``, a quantized ``vector`` of longs and its ``norm``."""
    values = col("embedding").cast("array<double>")
    valid_df = df.filter(
        isnotnull("vec_id") & forall(values, lambda x: F.abs(x) < math.inf)
    )
    vector = transform(values, lambda x: floor(x * scale)).alias("vector")
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    return valid_df.select(col("vec_id").cast("long"), vector).withColumn("norm", norm)


@dataclass(frozen=True)
class _Queries:
    """A block of queries, each with an upper bound on the magnitude of its scores."""

    ids: np.ndarray
    matrix: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_candidate_norm: float) -> "_Queries":
        table = df.toArrow()
        dim = int(flatten_list_array(table["vector"])[1].max(initial=0))
        # Add a 1% margin to the product of the norms to allow for rounding error.
        raw_bounds = np.ceil(table["norm"].to_numpy() * max_candidate_norm * 1.01)
        bounds = np.array(
            [min(int(bound), _MAX_LONG) for bound in raw_bounds], np.int64
        )
        dtype = np.float64 if bounds.max(initial=0) < _EXACT_DOUBLE_LIMIT else np.int64
        return cls(
            table["vec_id"].to_numpy(), _as_matrix(table["vector"], dim, dtype), bounds
        )

    def scores_from(
        self, min_scores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query index, ``vec_id`` and score for pairs scoring at least ``min_scores``."""
        chunk_size = max(_MAX_BATCH_SCORES // max(*self.matrix.shape, 1), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch[start : start + chunk_size]
                ids = chunk["vec_id"].to_numpy()
                vectors = _as_matrix(
                    chunk["vector"], self.matrix.shape[1], self.matrix.dtype
                )
                scores = _inner_products(self.matrix, vectors)
                query_idx, row_idx = np.nonzero(
                    (scores >= min_scores[:, None]) & (self.ids[:, None] != ids)
                )
                yield query_idx, ids[row_idx], scores[query_idx, row_idx]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    scores = (queries @ vectors.T).astype(np.int64)
    if queries.dtype == np.int64:
        approx_scores = queries.astype(np.float64) @ vectors.T
        scores[approx_scores >= _MAX_LONG] = _MAX_LONG
        scores[approx_scores <= -_MAX_LONG] = -_MAX_LONG
    return scores


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, kind: type) -> np.ndarray:
    values, sizes = flatten_list_array(vectors)
    row, column = ragged_indices(sizes)
    matrix = np.zeros((len(sizes), dim), kind)
    in_bounds = column < dim
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _search_blocks(
    candidates: DataFrame, blocks: Iterable[_Queries], k: int
) -> Iterator[DataFrame]:
    """Yield the search result for each query block.

    Materialize each result before requesting the next, since only one broadcast is kept at a time.
    """
    for queries in blocks:
        broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)
        yield _search_block(candidates, broadcast_queries, k)
        broadcast_queries.destroy()


def _search_block(candidates: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    filter_top_k = partial(
        _filter_top_k_candidates, shared, _kth_scores(candidates, shared, k), k
    )
    top_k = candidates.mapInArrow(
        filter_top_k, "query_id long, vec_id long, score long"
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = top_k.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _kth_scores(candidates: DataFrame, shared: Broadcast, k: int) -> np.ndarray:
    """Return each query's k-th highest score, or its lower bound if it has fewer than k scores."""
    # Each query's search range starts at ``low``, with bins of width 2 ** ``shift``. The target is
    # the ``wanted``-th highest score in that range; the other k - ``wanted`` lie above the range.
    bounds = shared.value.bounds
    low, wanted = -bounds, np.full(len(bounds), k)
    num_bits = int(bounds.max(initial=0)).bit_length() + 1
    for shift in reversed(range(0, num_bits, _BIN_BITS)):
        build_histograms = partial(_build_score_histograms, shared, low, shift, wanted)
        partial_counts = candidates.mapInArrow(
            build_histograms, "cell long, scores long"
        )
        totals = (
            partial_counts.groupBy("cell")
            .agg(F.sum("scores").alias("scores"))
            .toArrow()
        )
        counts = np.zeros((len(low), _NUM_BINS), np.int64)
        counts.flat[totals["cell"].to_numpy()] = totals["scores"].to_numpy()
        above = _counts_above(counts)
        kth_bin = (above >= wanted[:, None]).sum(axis=1)
        low, wanted = (
            low + (kth_bin << shift),
            wanted - above[np.arange(len(low)), kth_bin],
        )
    return low


def _counts_above(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)


def _build_score_histograms(
    shared: Broadcast,
    low: np.ndarray,
    shift: int,
    wanted: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's score histograms, pruning bins ruled out by its own higher scores."""
    counts = np.zeros(len(low) * _NUM_BINS, np.int64)
    for query_idx, _, score in shared.value.scores_from(low, batches):
        bins = (score - low[query_idx]).view(np.uint64) >> shift
        cells = (query_idx * _NUM_BINS + bins.view(np.int64))[bins < _NUM_BINS]
        counts += np.bincount(cells, minlength=len(counts))
    is_candidate_bin = _counts_above(counts.reshape(-1, _NUM_BINS)) < wanted[:, None]
    cells = np.flatnonzero(is_candidate_bin.ravel() & (counts > 0))
    yield pa.record_batch({"cell": cells, "scores": counts[cells]})


def _filter_top_k_candidates(
    shared: Broadcast, kth_scores: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's matches reaching ``kth_scores``, at most k per query even with ties."""
    top_k = np.empty((3, 0), np.int64)
    for matches in shared.value.scores_from(kth_scores, batches):
        query_idx, vec_id, score = top_k = np.hstack([top_k, matches])
        _, rank = ragged_indices(np.bincount(query_idx))
        top_k = top_k[:, np.lexsort((vec_id, -score, query_idx))[rank < k]]
    query_idx, vec_id, score = top_k
    yield pa.record_batch(
        {"query_id": shared.value.ids[query_idx], "vec_id": vec_id, "score": score}
    )
