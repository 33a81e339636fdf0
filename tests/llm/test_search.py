"""Histogram-based top-k search matches a full sort of all scores."""

import math
from random import Random

import duckdb
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows, sample
from tillgate.llm import search
from tillgate.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tillgate.llm.search import top_k_search

pytestmark = pytest.mark.side_by_side


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (
                -sum(
                    math.floor(1024 * a) * math.floor(1024 * b)
                    for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "size, k, options", [(1, 10, {"block_values": 2500}), (3e5, 3, {})]
)
def test_handles_ties_duplicates_and_mixed_dimensions(spark, size, k, options):
    rng = Random(k)
    vectors = [[rng.uniform(-size, size) for _ in range(4)] for _ in range(150)]
    vectors += [[size * 1.0] * 4] * 80 + [[0.0] * 4, [], [size * 1.0], [-0.0001] * 6]
    rows = list(zip(rng.sample(range(-99, 999), len(vectors)), vectors))
    rows.append(rows[160])
    queries = [*rows[:8], *rows[-8:-1]]
    result_df = top_k_search(
        make_vectors_df(spark, rows), make_vectors_df(spark, queries), k, **options
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, queries, k)


def test_histograms_find_exact_kth_score(spark, monkeypatch):
    recorded_scores = []
    original_kth_scores = search._kth_scores

    def spy_kth_scores(*args):
        recorded_scores.append(original_kth_scores(*args))
        return recorded_scores[-1]

    monkeypatch.setattr(search, "_kth_scores", spy_kth_scores)
    rng = Random(1)
    rows = [(n, [rng.gauss(0, 1), rng.gauss(0, 1)]) for n in range(300)] + [
        (300, [1e300])
    ]
    for candidates in (rows[:-1], rows):
        results = collect_sorted_rows(
            top_k_search(
                make_vectors_df(spark, candidates),
                make_vectors_df(spark, rows[:1]),
                k=7,
            )
        )
        assert recorded_scores[-1].tolist() == [results[-1][-1]] and len(results) == 7


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf], [-math.inf]]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0]),
        (1, [1.0]),
        (2, [-0.5]),
        (3, [-0.5]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, rows), "score", "rank", "norm", "vector"
    )
    queries_df = df.filter("vec_id NOT IN (2, 3)").unionByName(df.filter("vec_id = 1"))
    assert collect_sorted_rows(top_k_search(df, queries_df)) == [
        (1, 1, 2, -524_288),
        (1, 2, 3, -524_288),
    ]


def test_large_components_score_exactly_within_int64_range(spark):
    rows = [
        (1, [1.0, 1 / 1024]),
        (2, [1e12, 1 / 1024]),
        (3, [1e300]),
        (4, [-1e300]),
        (5, [0.0]),
    ]
    result_df = top_k_search(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows[:1])
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id", "score") == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**20 * 10**12 + 1),
        (3, 5, 0),
        (4, 4, 1 - 2**63),
    ]


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1.0])]), ([(1, [1.0])], []), ([], [])]
)
def test_empty_tables(spark, rows, queries):
    assert top_k_search(
        make_vectors_df(spark, rows), make_vectors_df(spark, queries)
    ).isEmpty()


def test_sample_vectors_match_reference_sql(spark):
    data_dir = sample("sf0.1")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    result_df = nearest_vectors(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == sorted(
        connection.sql(NEAREST_VECTORS_SQL).fetchall()
    )
