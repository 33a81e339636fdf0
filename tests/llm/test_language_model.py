"""Test that the n-gram model matches a reference implementation and its probabilities sum to one."""

import math
import zlib
from collections import Counter, defaultdict
from functools import partial
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample
from tillgate.llm import language_model
from tillgate.llm.blocks import Blocks
from tillgate.llm.language_model import fit_mixture_weights, score_language_model
from tillgate.llm.queries import language_model_scores, read_table
from tillgate.llm.sampling import draw

pytestmark = pytest.mark.side_by_side


def token_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["begin", "begin", *split_words(text), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None]):
        ngrams = [
            ngram for text in texts for event in token_ngrams(text) for ngram in event
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, event: list[tuple]) -> tuple[tuple, list[float]]:
        ngrams = [ngram for ngram in event if self.contexts[ngram[:-1]]]
        bucket = len(ngrams), self.contexts[ngrams[-1][:-1]].bit_length()
        return bucket, [
            self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams
        ]

    def yardstick(self, text: str | None) -> tuple:
        counts = [self.grams[event[0]] for event in token_ngrams(text)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (self.vocabulary + 1)))
            for c in counts
        )
        return len(counts), sum(c > 0 for c in counts), total, base_score


def generate_markov_texts(rng: Random, count: int) -> list[str]:
    """Generate texts from a noisy second-order Markov chain."""
    texts = []
    for _ in range(count):
        words = [0, rng.randrange(12)]
        for _ in range(rng.randint(5, 40)):
            likely_word = (words[-1] + 3 * words[-2] + 1) % 12
            words.append(likely_word if rng.random() < 0.8 else rng.randrange(40))
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def test_scores_match_reference_implementation(spark):
    docs = documents(
        spark,
        [
            *generate_markov_texts(Random(1), 400),
            *EDGE_CASE_TEXTS,
            (3, "w1 w2"),
            (None, "w1"),
        ],
    )
    docs = docs.withColumn("deleted", draw() < 0.3)
    rows = score_language_model(
        docs, col("doc_id") % 5 > 0, 3, 0.3, block_bytes=9000
    ).collect()

    train_rows = [row for row in rows if (row.doc_id or 0) % 5]
    full_model = ReferenceNgramModel([row.text for row in train_rows])
    retained_model = ReferenceNgramModel(
        [row.text for row in train_rows if not row.deleted]
    )
    uniform_prob = 1 / (full_model.vocabulary + 1)
    by_bucket = defaultdict(list)
    for event in (
        event for row in train_rows if row.deleted for event in token_ngrams(row.text)
    ):
        bucket, estimates = retained_model.estimates(event)
        by_bucket[bucket].append([uniform_prob, *estimates])
    weights = {
        b: fit_mixture_weights(np.array(e).T, np.ones(len(e)))
        for b, e in by_bucket.items()
    }

    def interpolate_probability(event: list[tuple]) -> float:
        (order, count_bits), estimates = full_model.estimates(event)
        nearest_bucket = min(
            (abs(s - count_bits), (n, s)) for n, s in weights if n == order
        )[1]
        return weights[nearest_bucket] @ [uniform_prob, *estimates]

    for row in rows:
        metrics = row.n_tokens, row.n_known, row.train_tokens, row.base_score
        assert metrics == pytest.approx(full_model.yardstick(row.text), rel=1e-12)
        # Allow some error: the model fits weights on rounded estimates, the reference on exact ones.
        expected = sum(
            math.log10(interpolate_probability(event))
            for event in token_ngrams(row.text)
        )
        assert row.score == pytest.approx(expected, rel=0.01)
    test_rows = [row for row in rows if row not in train_rows]
    assert sum(row.score for row in test_rows) > 0.75 * sum(
        row.base_score for row in test_rows
    )


def test_relay_aggregation_does_not_change_scores(spark, monkeypatch):
    docs = documents(spark, [*generate_markov_texts(Random(4), 100), *EDGE_CASE_TEXTS])
    score = partial(
        score_language_model, docs, col("doc_id") % 5 > 0, 2, block_bytes=1200
    )
    expected = collect_sorted_rows(score())
    monkeypatch.setattr(
        "tillgate.llm.language_model.Blocks", partial(Blocks, fan_out=4)
    )
    assert_same_rows(collect_sorted_rows(score()), expected)


def test_weight_fitting_tokenizes_only_deleted_split(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)

    # Runs on a worker, where the module is unpatched, so this calls the original function.
    def spy_deleted_events(*args):
        with patch.object(
            language_model, "Texts", wraps=language_model.Texts
        ) as texts_spy:
            result = language_model._deleted_events(*args)
        tokenized_count.add(sum(len(call.args[0]) for call in texts_spy.call_args_list))
        return result

    monkeypatch.setattr(language_model, "_deleted_events", spy_deleted_events)
    docs = documents(spark, generate_markov_texts(Random(5), 200))
    score_language_model(docs, order=2, deleted_share=0.1, block_bytes=9000)
    assert 0 < tokenized_count.value == docs.filter(draw() < 0.1).count()


@pytest.mark.parametrize("deleted_share", [0, 0.5, 1])
def test_counts_edge_case_and_duplicate_rows_in_any_split(spark, deleted_share):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x y"), (None, None), (3, "y x y")] * 2
    reference = ReferenceNgramModel([text for doc_id, text in rows if doc_id != 4])
    train_filter = ~col("doc_id").eqNullSafe(4)
    scored_df = score_language_model(
        documents(spark, rows), train_filter, 2, deleted_share
    )
    assert_same_rows(
        collect_sorted_rows(
            scored_df,
            "doc_id",
            "text",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
        ),
        [(doc_id, text, *reference.yardstick(text)) for doc_id, text in rows],
    )


def test_text_probabilities_sum_to_one(spark):
    rng = Random(2)
    train_texts = [" ".join("a" * rng.choice([0, 0, 0, 1, 2])) for _ in range(300)]
    # Enumerate all texts of up to 11 words; "b" represents every out-of-vocabulary word.
    texts = [
        " ".join(f"{n:b}"[1:]).replace("0", "a").replace("1", "b")
        for n in range(1, 4096)
    ]
    scored_df = score_language_model(
        documents(spark, train_texts + texts), col("doc_id") < 300
    )
    total = (
        scored_df.filter("doc_id >= 300").agg(F.sum(F.pow(10.0, "score"))).first()[0]
    )
    assert 0.999 < total <= 1


def test_recovers_known_mixture_weights():
    estimates = np.array([[0.9, 0.1, 0.0], [0.1, 0.1, 0.8]])
    counts = np.array([0.3, 0.7]) @ estimates * 1e6
    assert fit_mixture_weights(estimates, counts) == pytest.approx([0.3, 0.7], abs=1e-3)


def test_handles_long_text_and_conflicting_columns(spark):
    text = generate_text(Random(3), 200_000)
    docs = with_conflicting_columns(
        documents(spark, [text]), "score", "n_known", "block"
    )
    (row,) = score_language_model(docs, order=2).drop("text").collect()
    assert (row.n_tokens, row.n_known, row.block) == (200_001, 200_001, "mine")
    assert row.base_score < row.score < 0


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_data(spark, texts):
    scored_df = score_language_model(documents(spark, texts), lit(False))
    assert collect_sorted_rows(scored_df, "train_tokens", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)


def test_outperforms_unigram_baseline_on_sample_corpus(spark):
    sf_dir = sample("sf0.001")
    rows = collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if not held_out[doc_id]]
    )
    scored_rows = collect_sorted_rows(language_model_scores(spark, sf_dir))
    expected = [
        (doc_id, held_out[doc_id], *reference.yardstick(text)) for doc_id, text in rows
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert sum(row[-1] - row[-2] for row in scored_rows if row[1]) > 0
