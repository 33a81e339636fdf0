"""Test that spaced seeds find exactly the same overlaps as a brute-force search of all offsets."""

import re
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample
from tillgate.llm.contamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    mark_contaminated,
)
from tillgate.llm.queries import benchmark_contamination, read_table

pytestmark = pytest.mark.side_by_side

# A synthetic 14-word benchmark question.
QUESTION = "Which of the seven élan lakes lies north of the old salt road today?"


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def overlaps(text: str, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    words_by_index = dict(enumerate(doc_words))
    min_matches = max(min(len(item_words), 11), 8)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            words_by_index.get(i + offset) == word for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(matches))
        ):
            return True
    return False


def test_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [generate_text(rng, size) for size in (7, 8, 10, 12, 13, 13, 14, 20, 40)]
    texts = [
        f"{generate_text(rng, n % 3 * 5)} {replace_random_words(rng, item, n % 4 + n % 2 * len(item) // 30)} end"
        for item in items
        for n in range(24)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    expected = [
        (d, i)
        for d, t in enumerate(texts)
        for i, q in enumerate(items)
        if overlaps(t, q)
    ]
    assert 60 < len(expected) < len(texts) - 60
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected


def test_matching_tolerates_case_punctuation_and_two_substitutions(spark):
    perturbed_text = (
        "Quiz: “WHICH of the nine ÉLAN lakes—lies south of the old salt road today”"
    )
    rows = [
        perturbed_text,
        f"{generate_text(Random(2), 150_000)} {QUESTION}",
        QUESTION[:35],
        QUESTION[35:],
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, [(4, QUESTION)])
    )
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == [
        (0, 4, 1, 14, 11),
        (1, 4, 150_000, 150_013, 13),
    ]


def test_flags_rows_by_text_with_null_and_duplicate_ids(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, QUESTION),
        (20, QUESTION),
        (20, "clean"),
        (None, QUESTION),
        (None, ""),
    ]
    benchmark_df = benchmark(
        spark, [(2, QUESTION), (2, QUESTION), (1, QUESTION), (3, None), (None, "")]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "n_items", "text_hash", "seed"
    )
    flagged_rows = mark_contaminated(docs, benchmark_df).collect()
    assert len(flagged_rows) == len(rows)
    for row in flagged_rows:
        expected = (True, 2, 1) if row.text == QUESTION else (False, 0, None)
        assert (row.contaminated, row.n_items, row.first_item_id) == expected
        assert row.text_hash == row.seed == "mine"


def test_empty_tables(spark):
    flagged_df = mark_contaminated(documents(spark, [QUESTION]), benchmark(spark, []))
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)]
    assert mark_contaminated(
        documents(spark, []), benchmark(spark, [(1, QUESTION)])
    ).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))


def test_detects_contamination_in_sample_corpus(spark):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    sf_dir = sample("sf0.01")
    items = [
        normalize(text)
        for (text,) in collect_sorted_rows(
            read_table(spark, sf_dir, "benchmark"), "text"
        )
    ]
    rows = collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id,)
        for doc_id, text in rows
        if any(map(normalize(text).__contains__, items))
    ]
    contaminated_df = benchmark_contamination(spark, sf_dir).filter("contaminated")
    assert expected and collect_sorted_rows(contaminated_df, "doc_id") == expected
