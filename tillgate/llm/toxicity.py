"""Sentence-level toxicity scoring from document labels, using multiple-instance learning.

A sentence's toxicity probability is a logistic function of the weights of its *cues*: hashed word
and word-prefix features, where prefixes generalize across word forms. A document is toxic if any
of its sentences is (noisy-OR). The weights are fitted on document labels only. Since one toxic
sentence explains a document's label and an L1 penalty enforces sparsity, weight concentrates on
the offensive cues, and the sentence scores locate them.

Sentences in short texts get higher prior odds, as each contributes more to the document's label.
Beyond a few dozen sentences the prior is constant, so long texts do not dilute a toxic sentence.
Duplicate sentences within a text add no evidence and are counted once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tillgate.llm.arrays import (
    chain,
    list_sums,
    mix64,
    list_parent_indices,
    find_runs,
    unique_counts,
)
from tillgate.llm.blocks import Incidence
from tillgate.llm.logistic import sigmoid
from tillgate.llm.sampling import sample_labels
from tillgate.llm.texts import (
    ALPHANUMERIC,
    Columns,
    Texts,
    to_list_array,
    flatten_list_array,
    split_batches_by_bytes,
    sanitize_utf8,
    with_computed_columns,
)
from tillgate.sources.scratch import Workspace
from tillgate.sources.shipping import ship_package

_SENTENCE_TERMINATORS = bytes(code in b".!?" for code in range(256))
_STEM_BYTES = range(4, 9)
_FILTER_SLOTS = 1 << 20

# Maximum log odds of a short text with no cues. A low bias forces the cues to explain each label.
_MAX_BIAS = -8.6
_SHORT_TEXT_SENTENCES = 30
_TRAINING_STEPS = 500
_LEARNING_RATE = 0.3
# Fraction of the sentences in toxic documents dropped at each step. Without dropout, the first cue
# that explains a document would prevent its other cues from being learned.
_DROPOUT_RATE = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted cue hashes, their weights, and the bias (log odds with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and the ``offending`` sentences.

        ``offending`` lists the sentences whose own ``score`` is at least the threshold, with their
        ``start`` and ``stop`` byte offsets. A sentence ends at a newline, or at a space after
        . ! or ?. Text that is null or has no words scores 0.
        """
        finder = _CueFinder(self.cues)

        def score_batch(batch: pa.Array) -> Columns:
            sentences = _Sentences(batch)
            sentence_idx, cue_idx = finder.find(sentences)
            priors = _prior_log_odds(self.bias, sentences.counts)[sentences.text]
            logits = priors + np.bincount(
                sentence_idx, self.weights[cue_idx], len(priors)
            )
            sentence_hazards = np.logaddexp(0, logits) * sentences.is_new
            hazards = np.bincount(sentences.text, sentence_hazards, len(batch))
            probabilities = sigmoid(logits)
            flagged = np.flatnonzero(probabilities >= sentence_threshold)
            spans = pa.StructArray.from_arrays(
                [*sentences.spans(flagged), probabilities[flagged]],
                ["start", "stop", "score"],
            )
            counts = np.bincount(sentences.text[flagged], minlength=len(batch))
            return {
                "score": 1 - np.exp(-hazards),
                "offending": to_list_array(spans, counts),
            }

        schema = "score double, offending array<struct<start: long, stop: long, score: double>>"
        return with_computed_columns(
            documents, score_batch, schema, sanitize_utf8("text")
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    penalty: float = 0.25,
) -> ToxicityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and ``label`` (1 if toxic, otherwise 0).

    At most ``max_examples`` documents are used, without truncation. Spark counts all their cues,
    and every cue associated with the toxic label is fitted. ``penalty`` is the L1 regularization
    strength. Null labels are ignored, and one row is used per id. Duplicate texts add no evidence,
    so examples are deduplicated by text and label. With no toxic examples, every score is close
    to 0.
    """
    ship_package(documents.sparkSession)
    with Workspace(documents.sparkSession) as workspace:
        sampled_labels = broadcast(sample_labels(documents, labels, max_examples))
        texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        deduped = texts.groupBy("doc_id", "label").agg(
            F.max(sanitize_utf8("text")).alias("text")
        )
        examples = workspace.table(
            deduped.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        cues = _select_predictive_cues(examples)
        bags = examples.mapInArrow(
            partial(_build_sentence_bags, _CueFinder(cues)),
            "doc_id long, label double, sentences long, cued array<array<int>>",
        )
        weights, bias = _fit_noisy_or(
            bags.toArrow().sort_by("doc_id"), len(cues), penalty
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def _prior_log_odds(bias: float, sentence_counts: np.ndarray) -> np.ndarray:
    """Return the log odds of a sentence with no cues, given each text's sentence count."""
    return bias - np.log(np.clip(sentence_counts, 1, _SHORT_TEXT_SENTENCES))


class _Sentences:
    """The sentences in a batch that contain at least one word, and their cues.

    ``text`` is the index of each sentence's text, ``is_new`` flags its first occurrence in that
    text, and ``counts`` is the number of distinct sentences per text.
    """

    def __init__(self, batch: pa.Array):
        self._given = Texts(batch)
        ends = self._sentence_ends()
        offsets = np.insert(ends + 1, 0, 0)
        # Normalization changes byte offsets, so split into sentences first, then normalize each.
        buffers = pa.py_buffer(offsets), pa.py_buffer(self._given.raw)
        self._folded = Texts.folded(
            pa.LargeStringArray.from_buffers(len(ends), *buffers)
        )
        self._words = self._folded.words(ALPHANUMERIC)
        non_empty = np.flatnonzero(self._words.counts)
        self._sentence_of_word = list_parent_indices(self._words.counts[non_empty])
        self._starts = offsets[non_empty]
        self._ends = ends[non_empty]
        self.text = self._given.text_at(self._starts)

        sentence_hashes = list_sums(self._words.hashes, self._words.counts[non_empty])
        _, first_idx = np.unique(
            chain(sentence_hashes, self.text.astype(np.uint64)), return_index=True
        )
        self.is_new = np.bincount(first_idx, minlength=len(non_empty)) > 0
        self.counts = np.bincount(self.text[first_idx], minlength=len(batch))

    def _sentence_ends(self) -> np.ndarray:
        data = self._given.data
        is_end = data == ord("\n")
        is_end[1:] |= (data[1:] == ord(" ")) & self._given.marked(
            _SENTENCE_TERMINATORS
        ).view(bool)[:-1]
        return np.flatnonzero(is_end)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_starts = self._given.starts[self.text[indices]]
        return self._starts[indices] - text_starts, self._ends[indices] - text_starts

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, cue hashes) for whole words, then for each prefix length."""
        words = self._words
        yield self._sentence_of_word, words.hashes
        for size in _STEM_BYTES:
            long_enough = np.flatnonzero(words.stops - words.starts >= size)
            stems = self._folded.first_bytes(words.starts[long_enough], size)
            yield self._sentence_of_word[long_enough], mix64(stems)


@dataclass
class _CueFinder:
    cues: np.ndarray

    @cached_property
    def _taken_slots(self) -> np.ndarray:
        occupied = np.zeros(_FILTER_SLOTS, bool)
        occupied[self.cues % _FILTER_SLOTS] = True
        return occupied

    def find(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
        pairs = []
        for sentence_idx, hashes in sentences.cues():
            candidates = np.flatnonzero(
                self._taken_slots[hashes.view(np.int64) & (_FILTER_SLOTS - 1)]
            )
            cue_idx = np.searchsorted(self.cues, hashes[candidates], "right") - 1
            pairs.append(
                (sentence_idx[candidates] << 32 | cue_idx)[
                    self.cues[cue_idx] == hashes[candidates]
                ]
            )
        unique_pairs, _ = unique_counts(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        sentences = _Sentences(batch["text"])
        for sentence_idx, hashes in sentences.cues():
            incidence = Incidence(sentences.text[sentence_idx], hashes)
            yield pa.record_batch(
                {
                    "cue": incidence.keys.view(np.int64),
                    "seen": np.bincount(incidence.columns),
                    "toxic": np.bincount(
                        incidence.columns[
                            batch["label"].to_numpy()[incidence.rows] == 1
                        ],
                        minlength=len(incidence.keys),
                    ),
                }
            )


def _select_predictive_cues(examples: DataFrame) -> np.ndarray:
    """Select cues in at least two toxic documents whose toxic rate is well above the base rate."""
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    partial_counts = examples.mapInArrow(_count_cues, "cue long, seen long, toxic long")
    counts = partial_counts.groupBy("cue").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = col("seen"), col("toxic")
    predictive = counts.filter(
        (n_toxic >= 2) & (n_toxic >= n_docs * min(2 * base_rate, (1 + base_rate) / 2))
    )
    return np.sort(predictive.select("cue").toArrow()["cue"].to_numpy().view(np.uint64))


def _build_sentence_bags(
    finder: _CueFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as its sentence count and the cue indices of each sentence with cues."""
    for batch in split_batches_by_bytes(batches):
        sentences = _Sentences(batch["text"])
        sentence_idx, cue_idx = finder.find(sentences)
        sentence_idx, cue_idx = (
            sentence_idx[sentences.is_new[sentence_idx]],
            cue_idx[sentences.is_new[sentence_idx]],
        )
        run_starts, sizes = find_runs(sentence_idx)
        n_matched = np.bincount(
            sentences.text[sentence_idx[run_starts]], minlength=batch.num_rows
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "sentences": sentences.counts,
                "cued": to_list_array(
                    to_list_array(cue_idx.astype(np.int32), sizes), n_matched
                ),
            }
        )


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimize the L1-regularized document log loss with Adam, keeping weights non-negative.

    A document's *hazard* is the sum of the softplus of its sentence logits, which equals the
    negative log probability that it is not toxic.
    """
    is_toxic = bags["label"].to_numpy() == 1
    n_matched = pc.list_value_length(bags["cued"]).to_numpy()
    cue_idx, sizes = flatten_list_array(pc.list_flatten(bags["cued"]))
    sentence_idx = list_parent_indices(sizes)
    doc_idx = list_parent_indices(n_matched)
    n_unmatched = bags["sentences"].to_numpy() - n_matched
    rng = np.random.default_rng(0)
    in_toxic_doc = is_toxic[doc_idx]

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        priors = _prior_log_odds(bias, n_unmatched + n_matched)
        logits = priors[doc_idx] + np.bincount(
            sentence_idx, weights[cue_idx], len(sizes)
        )
        logits[in_toxic_doc & (rng.random(len(sizes)) < _DROPOUT_RATE)] = -np.inf
        hazards = n_unmatched * np.logaddexp(0, priors)
        hazards = hazards + np.bincount(
            doc_idx, np.logaddexp(0, logits), len(n_unmatched)
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1)
        logit_grad = hazard_grad[doc_idx] * sigmoid(logits)
        weight_grad = np.bincount(cue_idx, logit_grad[sentence_idx], n_cues) + penalty
        return np.append(
            weight_grad,
            logit_grad.sum() + hazard_grad @ (n_unmatched * sigmoid(priors)),
        )

    params = np.append(np.zeros(n_cues), _MAX_BIAS)
    moment1 = np.zeros(n_cues + 1)
    moment2 = np.zeros(n_cues + 1)
    for step in range(_TRAINING_STEPS):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * moment1
            / (np.sqrt(moment2) + 1e-8)
        )
        params[:-1], params[-1] = np.maximum(params[:-1], 0), min(params[-1], _MAX_BIAS)
    return params[:-1], float(params[-1])
