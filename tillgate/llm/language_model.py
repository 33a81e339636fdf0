"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. Frequent contexts give more reliable estimates, so the weights depend on a
*bucket*: the length of the longest observed context and the binary exponent of its count. The
weights are fitted by expectation-maximisation on a held-out ("deleted") split of the training
documents, which is excluded from the counts during fitting. Scoring uses the full training counts.

Every n-gram is counted, keyed by its 64-bit hash. The model stays distributed: each block of
documents looks up the counts of its own n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillgate.llm.arrays import (
    chain,
    list_offsets,
    list_sums,
    list_parent_indices,
    ragged_indices,
    find_runs,
    unique_counts,
)
from tillgate.llm.blocks import (
    BLOCK_BYTES,
    LookupResponses,
    Block,
    Blocks,
    CombinedRequests,
    LookupSpec,
    sum_counts_by_key,
    make_records,
)
from tillgate.llm.sampling import draw
from tillgate.llm.texts import NOT_SPACE, Texts
from tillgate.sources.scratch import Workspace

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

_SCORED_ONLY, _RETAINED, _DELETED = range(3)
_BEGIN, _END = np.uint64(1), np.uint64(2)

_NGRAM_REQUEST_DTYPE = np.dtype([("key", "u8"), ("retained", "u4"), ("deleted", "u4")])
# ``deleted`` is the held-out part of an n-gram's ``total``, sent only to blocks whose held-out
# documents contain it. For corpus totals, ``first`` flags one block: one of those, if any exist.
_NGRAM_RESPONSE_DTYPE = np.dtype([("total", "i8"), ("deleted", "i8"), ("first", "?")])

_PSEUDO_COUNT = 0.1
_BUCKETS_PER_ORDER = 64
_MAX_ORDER = 5
# Held-out tokens are grouped by their estimates, quantized to this many levels per power of two.
_STEPS_PER_OCTAVE = 4
_EM_MAX_ITERATIONS = 200
_EM_TOLERANCE = 1e-5


def score_language_model(
    documents: DataFrame,
    learn_from: Column | None = None,
    order: int = 3,
    deleted_share: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``learn_from`` is true (default: all) and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text has only the end token. Duplicate rows are counted each time. Added columns:

    - ``n_tokens`` and ``n_known``: the token count, and how many occur in the training documents;
    - ``train_tokens``: N, the total number of training tokens, of which V are distinct;
    - ``base_score``: a unigram baseline, the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) over tokens;
    - ``score``: the model's log10 probability of the text; out-of-vocabulary words share one token.

    Both scores are 0 if there are no training documents. The held-out split is sampled by ``doc_id``.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    train_role = when(draw() < deleted_share, _DELETED).otherwise(_RETAINED)
    role = (
        train_role
        if learn_from is None
        else when(learn_from, train_role).otherwise(_SCORED_ONLY)
    )
    # Store the role in a column that the output overwrites, to avoid name collisions.
    input_df = documents.withColumns({"text": col("text"), "score": role})
    input_df = input_df.drop(*score_schema.names[:-1])
    output_schema = StructType(
        input_df.drop("score").schema.fields + score_schema.fields
    )

    workspace = Workspace(documents.sparkSession)
    blocks = Blocks(input_df, workspace, block_bytes)
    spec = LookupSpec(
        _NGRAM_REQUEST_DTYPE, _NGRAM_RESPONSE_DTYPE, _aggregate_ngram_counts, _merge
    )
    lengths = range(1, order + 1)
    counts = [
        blocks.ask(workspace, spec, partial(_count_block_ngrams, length))
        for length in lengths
    ]
    totals = _TrainingTotals(
        **counts[0].sums(_TrainingTotals.of, "retained", "deleted", "vocabulary")
    )
    fitted_weights = dict(
        workspace.table(_fit_interpolation_weights(blocks, counts, totals)).collect()
    )
    weights = (
        _fill_bucket_weights(fitted_weights, order)
        if totals.vocabulary
        else np.eye(1, order + 1)
    )
    return blocks.map(partial(_score_block, totals, weights), output_schema, *counts)


@dataclass(frozen=True)
class _TrainingTotals:
    """Token counts of the retained and held-out splits, and their combined vocabulary size."""

    retained: int
    deleted: int
    vocabulary: int

    @staticmethod
    def of(unigrams: np.ndarray) -> dict[str, int]:
        total, held_out = (
            unigrams[name][unigrams["first"]] for name in ("total", "deleted")
        )
        return {
            "retained": int(total.sum() - held_out.sum()),
            "deleted": int(held_out.sum()),
            "vocabulary": int(np.count_nonzero(total)),
        }


class _BlockTokens:
    """A block's tokens, each tagged with the role of its document."""

    def __init__(self, block: Block):
        words = Texts(block.texts, ascii_lower=True).words(NOT_SPACE)
        self.sizes = words.counts + 1
        self.firsts = list_offsets(self.sizes)
        self.hashes = np.insert(words.hashes, np.cumsum(words.counts), _END)
        self.roles = np.repeat(
            block.documents["score"].to_numpy().astype(np.int8), self.sizes
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        hashes = self.hashes
        while True:
            yield hashes
            hashes = chain(self.before(hashes, _BEGIN), self.hashes)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def counts(self, counts_by_order: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Expand the counts of the block's distinct n-grams to per-token counts for each order."""
        return [
            counts[np.unique(hashes, return_inverse=True)[1]]
            for counts, hashes in zip(counts_by_order, self.ngrams())
        ]

    def estimates(
        self, counts: list[np.ndarray], total: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its maximum-likelihood estimates, one row per order.

        A context is the (n-1)-gram ending at the previous token. The start-of-document context has
        the same count as the end token, which is always the last token in a block.
        """
        context_counts = [np.full(len(self.hashes), total)]
        context_counts += [
            self.before(lower_order, counts[0][-1]) for lower_order in counts[:-1]
        ]
        buckets = np.zeros(len(self.hashes), np.int64)
        for length, context_count in enumerate(context_counts[1:], 1):
            bucket = length * _BUCKETS_PER_ORDER + np.frexp(context_count)[1]
            buckets = np.where(context_count > 0, bucket, buckets)
        ratios = [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]
        return buckets, np.stack(ratios)


def _count_block_ngrams(length: int, block: Block) -> np.ndarray:
    tokens = _BlockTokens(block)
    hashes = next(islice(tokens.ngrams(), length - 1, None))
    keys, occurrences = unique_counts(hashes)

    def count_for_role(role: int) -> np.ndarray:
        role_keys, role_counts = unique_counts(hashes[tokens.roles == role])
        counts = np.zeros_like(occurrences)
        counts[np.searchsorted(keys, role_keys)] = role_counts
        return counts

    held_out = count_for_role(_DELETED)
    return make_records(
        _NGRAM_REQUEST_DTYPE,
        keys,
        occurrences - held_out - count_for_role(_SCORED_ONLY),
        held_out,
    )


def _aggregate_ngram_counts(sightings: np.ndarray) -> np.ndarray:
    key_indices = _dense_rank_keys(sightings["key"])
    sums = (
        np.bincount(key_indices, sightings[name]) for name in ("retained", "deleted")
    )
    counts = make_records(_NGRAM_RESPONSE_DTYPE, *sums, True)
    counts["total"] += counts["deleted"]
    return _build_count_responses(sightings["deleted"] > 0, key_indices, counts)


def _dense_rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key.

    Each block's keys are already sorted, so a stable sort only has to merge the runs.
    """
    sort_indices = np.argsort(keys, kind="stable")
    ranks = np.empty_like(sort_indices)
    ranks[sort_indices] = list_parent_indices(find_runs(keys[sort_indices])[1])
    return ranks


def _merge(sightings: np.ndarray) -> CombinedRequests:
    sums, group_sizes = sum_counts_by_key(sightings)
    group_indices, _ = ragged_indices(group_sizes)
    return CombinedRequests(
        sums, partial(_build_count_responses, sightings["deleted"] > 0, group_indices)
    )


def _build_count_responses(
    has_deleted: np.ndarray, key: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build one response per request; ``key`` is the index of each request's n-gram in ``counts``."""
    request_indices = np.empty(len(counts), np.int64)
    request_indices[key] = np.arange(len(key))
    request_indices[key[has_deleted]] = np.flatnonzero(has_deleted)
    responses = counts.take(key)
    responses["deleted"] *= has_deleted
    responses["first"] = False
    responses["first"][request_indices] = counts["first"]
    return responses


def _fit_interpolation_weights(
    blocks: Blocks, counts: list[LookupResponses], totals: _TrainingTotals
) -> DataFrame:
    """Fit the ``weights`` of the uniform distribution and each order, per observed ``bucket``."""
    events_df = blocks.map(
        partial(_deleted_events, totals),
        "bucket long, levels long, tokens long",
        *counts,
    )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        bucket = histogram["bucket"][0].as_py()
        sorted_bins = histogram.sort_by("levels")
        levels = (
            sorted_bins["levels"].to_numpy()
            >> 8 * np.arange(_bucket_order(bucket))[:, None]
            & 0xFF
        )
        estimates = np.where(levels > 0, np.exp2((1 - levels) / _STEPS_PER_OCTAVE), 0)
        uniform = np.full(sorted_bins.num_rows, 1 / (totals.vocabulary + 1))
        weights = fit_mixture_weights(
            np.vstack([uniform, estimates]), sorted_bins["tokens"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histogram_df = events_df.groupBy("bucket", "levels").agg(
        F.sum("tokens").alias("tokens")
    )
    return histogram_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )


def _fill_bucket_weights(
    fitted_weights: dict[int, list[float]], order: int
) -> np.ndarray:
    """Fill each bucket from the nearest fitted bucket of the same order, or with uniform weights."""
    weights = np.zeros((order * _BUCKETS_PER_ORDER, order + 1))
    for bucket in range(len(weights)):
        num_components = _bucket_order(bucket) + 1
        candidates = sorted(
            other
            for other in fitted_weights
            if _bucket_order(other) + 1 == num_components
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        weights[bucket, :num_components] = fitted_weights.get(
            nearest, 1 / num_components
        )
    return weights


def _bucket_order(bucket: int) -> int:
    return bucket // _BUCKETS_PER_ORDER + 1


def _deleted_events(
    totals: _TrainingTotals, block: Block, *answers: np.ndarray
) -> pa.Table:
    """Count held-out tokens by bucket and quantized estimates, using only the retained counts."""
    held_out_docs = block.documents.filter(
        block.documents["score"].to_numpy() == _DELETED
    )
    if not held_out_docs.num_rows:
        return pa.table({"bucket": [], "levels": [], "tokens": []})
    tokens = _BlockTokens(Block(block.number, held_out_docs))
    held_out_responses = (response[response["deleted"] > 0] for response in answers)
    counts = tokens.counts(
        [response["total"] - response["deleted"] for response in held_out_responses]
    )
    buckets, estimates = tokens.estimates(counts, totals.retained)
    bin_keys = buckets << 8 * _MAX_ORDER
    for order_index, estimate in enumerate(estimates):
        is_observed = estimate > 0
        levels = 1 - np.rint(np.log2(estimate[is_observed]) * _STEPS_PER_OCTAVE).astype(
            np.int64
        )
        bin_keys[is_observed] |= levels << 8 * order_index
    bin_keys, token_counts = unique_counts(bin_keys)
    bucket, levels = np.divmod(bin_keys, 1 << 8 * _MAX_ORDER)
    return pa.table({"bucket": bucket, "levels": levels, "tokens": token_counts})


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a weight per row of ``estimates`` by EM, maximising the likelihood of the counted events.

    Each row gets a pseudo-count of one so that no weight is zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_block(
    totals: _TrainingTotals, weights: np.ndarray, block: Block, *answers: np.ndarray
) -> pa.Table:
    tokens = _BlockTokens(block)
    total = totals.retained + totals.deleted
    counts = tokens.counts(
        [np.ascontiguousarray(response["total"]) for response in answers]
    )
    buckets, estimates = tokens.estimates(counts, total)
    interpolated_probs = weights[buckets, 0] / (totals.vocabulary + 1)
    for weight, estimate in zip(weights.T[1:], estimates):
        interpolated_probs += weight[buckets] * estimate
    baseline_probs = (counts[0] + _PSEUDO_COUNT) / (
        total + _PSEUDO_COUNT * (totals.vocabulary + 1)
    )

    doc_indices = list_parent_indices(tokens.sizes)
    result = block.documents.drop_columns("score")
    for name, values in {
        "n_tokens": tokens.sizes,
        "n_known": list_sums(counts[0] > 0, tokens.sizes),
        "train_tokens": np.full(result.num_rows, total),
        "base_score": np.bincount(doc_indices, np.log10(baseline_probs)),
        "score": np.bincount(doc_indices, np.log10(interpolated_probs)),
    }.items():
        result = result.append_column(name, [values])
    return result
