"""Test that substring deduplication exactly matches a brute-force implementation."""

import hashlib
import os
from collections import Counter
from functools import partial
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample
from tillgate.llm.blocks import Blocks
from tillgate.llm.queries import read_table, repeated_passages
from tillgate.llm.repeats import remove_repeats
from tillgate.llm.suffixes import longest_previous_factors, suffix_array

pytestmark = pytest.mark.side_by_side


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, remaining bytes and removed spans after substring deduplication."""
    encoded_rows = [
        (2**63 if key is None else key, (text or "").encode()) for key, text in rows
    ]
    first_key_by_window: dict[bytes, int] = {}
    for key, text in sorted(encoded_rows):
        for offset in range(len(text) - length + 1):
            first_key_by_window.setdefault(text[offset : offset + length], key)
    results = []
    for (doc_id, _), (key, text) in zip(rows, encoded_rows):
        removal_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if first_key_by_window[text[offset : offset + length]] < key:
                removal_mask[offset : offset + length] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.item)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        results.append(
            (doc_id, np.frombuffer(text, np.uint8)[~removal_mask].tobytes(), spans)
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    result_df = remove_repeats(
        documents(spark, rows), length, whole_characters=False, **options
    )
    actual = [
        (r.doc_id, bytes(r.text), tuple(map(tuple, r.removed)))
        for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


def make_mixed_corpus() -> list[tuple]:
    rng = Random(1)
    passage = generate_text(rng, 60)
    shared_line = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {shared_line} {generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [replace_random_words(rng, passage, n % 5) for n in range(20)]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 400,
        "ab" * 90,
        "ba" * 70,
        "\x00" * 60,
    ] * 2
    texts += [
        passage[:30],
        passage[30:60],
        f"{passage[:30]}\n{passage[30:60]}",
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    extra_text = generate_text(rng, 30)
    return [
        *zip(ids, texts),
        (900, extra_text * 2),
        (900, extra_text),
        (None, extra_text),
        (None, passage),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 900}, {"block_bytes": 2000, "crowded_anchor": 3}]
)
def test_matches_brute_force_regardless_of_partitioning(spark, options):
    assert_matches_brute_force(spark, make_mixed_corpus(), 50, **options)


def test_matches_brute_force_with_relay_aggregation(spark, monkeypatch):
    monkeypatch.setattr("tillgate.llm.repeats.Blocks", partial(Blocks, fan_out=3))
    assert_matches_brute_force(
        spark, make_mixed_corpus(), 50, block_bytes=1200, crowded_anchor=15
    )


@pytest.mark.parametrize("length", [8, 13, 21])
def test_handles_short_strings_over_binary_alphabet(spark, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randint(0, 90))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, block_bytes=1500, crowded_anchor=9
    )


def test_handles_long_text(spark):
    rng = Random(2)
    long_text = generate_text(rng, 60_000)
    assert_matches_brute_force(
        spark,
        [
            (2, long_text),
            (1, long_text[200_000:200_070]),
            (3, replace_random_words(rng, long_text, 9)),
        ],
        50,
    )


def test_preserves_utf8_boundaries_and_extra_columns(spark):
    # The characters on each side of the shared substring differ, but each pair shares a UTF-8 byte.
    docs = with_conflicting_columns(
        documents(spark, ["é" + "x" * 50 + "é", "ĩ" + "x" * 50 + "è"]), "block"
    )
    result_df = remove_repeats(with_conflicting_columns(docs, "removed"))
    assert result_df.columns == [*docs.columns, "removed"]
    row = result_df.filter("doc_id = 1").first()
    assert (row.text, row.block, tuple(row.removed[0])) == ("ĩè", "mine", (2, 52))


@pytest.mark.parametrize("texts", [[], [None], ["", "short"]])
def test_handles_inputs_shorter_than_window(spark, texts):
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


def test_sample_corpus_digests_match_brute_force(spark):
    sf_dir = sample("sf0.001")
    rows = collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            digest,
        )
        for (doc_id, text), (_, remaining_bytes, spans) in zip(
            rows, brute_force_remove_repeats(rows, 50)
        )
        for digest in [hashlib.sha256(remaining_bytes).hexdigest()]
    ]
    assert collect_sorted_rows(repeated_passages(spark, sf_dir)) == expected


def test_longest_previous_factors_match_brute_force():
    text = bytes(Random(3).choices(b"ab", k=120))
    padded = np.frombuffer(text + bytes(range(128, 128 + len(text))), np.uint8)
    suffix_order, lcp = suffix_array(
        np.array([padded[i : i + len(text)] for i in range(len(text))])
    )
    expected = [
        max(
            (len(os.path.commonprefix([text[i:], text[j:]])) for j in range(i)),
            default=0,
        )
        for i in suffix_order
    ]
    assert longest_previous_factors(suffix_order, lcp, 1).tolist() == expected
