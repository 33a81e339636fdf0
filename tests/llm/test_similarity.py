"""The Jaccard similarity join matches a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows, sample
from tillgate.llm import similarity
from tillgate.llm.queries import near_duplicate_groups, read_table
from tillgate.llm.similarity import drop_near_duplicates, jaccard_groups
from tillgate.llm.sparse import Matrix, overlap_counts

pytestmark = pytest.mark.side_by_side

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_jaccard_groups(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    groups = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= min_similarity * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            component_ids,
            link_counts,
        )
    )


def make_mixed_corpus() -> list[tuple]:
    rng = Random(1)
    base_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    texts = [replace_random_words(rng, base_text, n % 6) for n in range(60)]
    texts += [f"{generate_text(rng, rng.randint(1, 20))} {footer}" for _ in range(40)]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-20, 400), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text"),
        (None, base_text),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    "threshold, width, options",
    [
        (0.75, 5, {}),
        (0.75, 5, {"band_rows": 8, "block_bytes": 9000}),
        (0.4, 2, {"band_rows": 30}),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, threshold, width, options):
    rows = make_mixed_corpus()
    groups_df = jaccard_groups(documents(spark, rows), threshold, width, **options)
    assert collect_sorted_rows(
        groups_df, *RESULT_COLUMNS
    ) == brute_force_jaccard_groups(rows, threshold, width)


@pytest.mark.parametrize("band_rows", [3, 10])
def test_groups_are_unchanged_when_link_counting_is_disabled(spark, band_rows):
    rows = make_mixed_corpus()
    groups_df = jaccard_groups(
        documents(spark, rows), count_links=False, band_rows=band_rows
    )
    assert collect_sorted_rows(groups_df.drop("is_first")) == [
        row[:-1] for row in brute_force_jaccard_groups(rows)
    ]


def test_large_near_duplicate_group_avoids_quadratic_join(spark, monkeypatch):
    candidate_counts = []
    original_multiply = similarity._SimilarityJoin._multiply

    def spy_multiply(join, nodes_df, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_multiply(join, nodes_df, candidates_df)

    monkeypatch.setattr(similarity._SimilarityJoin, "_multiply", spy_multiply)
    template = generate_text(Random(3), 60)
    near_duplicates_df = documents(
        spark, [f"{template} number {n}" for n in range(3000)]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(near_duplicates_df, band_rows=30), "doc_id"
    ) == [(0,)]
    assert sum(candidate_counts) <= 2 * 3000


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    assert collect_sorted_rows(jaccard_groups(documents(spark, texts))) == [
        (0, 3, 0, 1, True),
        (1, 4, 0, 1, False),
        (2, 2, 2, 0, True),
        (3, 3, 3, 0, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(2)
    long_text = generate_text(rng, 80_000)
    rows = [
        (5, long_text),
        (3, replace_random_words(rng, long_text, 40)),
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, "")]), "block", "row", "shared"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (3, "mine"),
        (7, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_input_without_shingles(spark, texts):
    expected = [(n, 0, n, 0, True) for n in range(len(texts))]
    assert collect_sorted_rows(jaccard_groups(documents(spark, texts))) == expected


def test_sample_corpus_groups_match_brute_force(spark):
    data_dir = sample("sf0.001")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_groups(spark, data_dir)
    ) == brute_force_jaccard_groups(rows)


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(1)
    density = rng.choice([0.02, 0.6], 5000)
    left, right = (
        (rng.random((n_rows, 5000)) < density).astype(int) for n_rows in (70, 90)
    )
    sparse = [Matrix(*np.nonzero(dense.T)[::-1], len(dense)) for dense in (left, right)]
    assert np.array_equal(overlap_counts(*sparse, 5000), left @ right.T)
