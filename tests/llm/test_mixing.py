"""Test that mixing is earliest-deadline-first and stays within one block of the target weights."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, sample
from tillgate.llm.mixing import mix_sources, tempered_weights
from tillgate.llm.queries import source_mix

pytestmark = pytest.mark.side_by_side


def make_source_documents(spark, sizes: dict, num_partitions: int = 3):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(n, "text", None, source) for n, source in enumerate(sources)],
        num_partitions,
    )


def reference_schedule(weights: dict[str, Fraction], num_slots: int) -> list[str]:
    counts, schedule = Counter(), []
    for slot in range(num_slots):
        released = [
            source for source in weights if counts[source] // weights[source] <= slot
        ]
        schedule.append(
            min(released, key=lambda s: (math.ceil((counts[s] + 1) / weights[s]), s))
        )
        counts[schedule[-1]] += 1
    return schedule


def assert_proportional(schedule: list, weights: dict) -> None:
    counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - weight * num_slots) < 1 for s, weight in weights.items()
        )


@pytest.mark.parametrize(
    "shares", [(1, 2, 4), (10, 1, 1, 1, 1, 1, 1), (37, 23, 11, 29)]
)
def test_order_matches_reference_schedule(spark, shares):
    weights = {f"s{n}": Fraction(share, sum(shares)) for n, share in enumerate(shares)}
    docs = make_source_documents(spark, dict.fromkeys(weights, 150))
    float_weights = {source: float(weight) for source, weight in weights.items()}
    rows = sorted(
        mix_sources(docs, float_weights, 700, 3).collect(), key=lambda row: row.position
    )
    assert [row.position for row in rows] == list(range(700))
    assert [row.source for row in rows] == [
        s for s in reference_schedule(weights, 234) for _ in "abc"
    ][:700]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert_proportional([row.source for row in rows[::3]], weights)

    for source in weights:
        source_rows = [(row.doc_id, row.epoch) for row in rows if row.source == source]
        assert len({doc_id for doc_id, _ in source_rows}) == min(len(source_rows), 150)
        assert source_rows == [
            (source_rows[n % 150][0], n // 150) for n in range(len(source_rows))
        ]


@pytest.mark.parametrize(
    "given",
    [(2**0.5, 3**0.5, 5**0.5, 90**0.5), (1, 0.7**0.5, 0.003, 0.0011), (1, 0.3, 1e-6)],
)
def test_long_mix_preserves_weights_without_short_period(spark, given):
    given = {f"s{n}": weight for n, weight in enumerate(given)}
    total = sum(map(Fraction, given.values()))
    weights = {source: Fraction(weight) / total for source, weight in given.items()}
    mixed_df = mix_sources(
        make_source_documents(spark, dict.fromkeys(given, 50)), given, 40_000, 1
    )
    positions, schedule, actual_weights = zip(
        *collect_sorted_rows(mixed_df, "position", "source", "weight")
    )
    assert list(positions) == list(range(40_000))
    assert_proportional(schedule, weights)
    assert list(schedule) == reference_schedule(weights, 40_000)
    for source, weight in set(zip(schedule, actual_weights)):
        assert weight == pytest.approx(float(weights[source]), rel=1e-12)


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_order(num_partitions: int, seed: int) -> list[tuple]:
        mixed_df = mix_sources(
            make_source_documents(spark, {"a": 90, "b": 30}, num_partitions),
            {"a": 1, "b": 1},
            seed=seed,
        )
        return collect_sorted_rows(mixed_df, "position", "doc_id")

    assert collect_order(1, 0) == collect_order(5, 0) != collect_order(5, 1)


def test_includes_every_document_by_default(spark):
    docs = make_source_documents(spark, {"large": 64, "small": 4})
    mixed_df = mix_sources(docs, tempered_weights(docs), block_documents=2)
    repeat_counts_df = (
        mixed_df.groupBy("source", "doc_id")
        .count()
        .groupBy("source", "count")
        .agg({"*": "count"})
    )
    assert collect_sorted_rows(repeat_counts_df) == [("large", 1, 64), ("small", 4, 4)]


def test_handles_nulls_duplicates_and_zero_weights(spark):
    rows = [
        (1, None),
        (1, None),
        (None, "x" * 10**6, None, "a"),
        (2, "", None, "unwanted"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "position", "rank", "document", "number", "draw"
    )
    mixed_df = mix_sources(
        docs, {None: 3, "a": 3, "absent": 4, "unwanted": 0}, block_documents=1
    )
    assert collect_sorted_rows(
        mixed_df, "position", "doc_id", "source", "epoch", "weight", "rank"
    ) == [
        (0, 1, None, 0, 0.5, "mine"),
        (1, None, "a", 0, 0.5, "mine"),
        (2, 1, None, 0, 0.5, "mine"),
        (3, None, "a", 1, 0.5, "mine"),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = make_source_documents(spark, {})
    assert mix_sources(docs, tempered_weights(docs)).collect() == []


def test_mixes_sample_corpus_without_python_udfs(spark):
    mixed_df = source_mix(spark, sample("sf0.1"))
    rows = collect_sorted_rows(mixed_df, "position", "source", "weight")
    assert [row[0] for row in rows] == list(range(20 * 63 * 8))
    assert_proportional(
        [row[1] for row in rows[::8]], {source: weight for _, source, weight in rows}
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
