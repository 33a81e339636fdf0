"""Tests that approximate aggregations are within tolerance of the exact results."""

from itertools import combinations

import pytest

from tests.rows import day, visit, write_tables
from tests.support import sort_rows, collect_sorted_rows, fetch_sql_rows
from tillgate.plans.estimates import audiences, distributions
from tillgate.statements import load_sql

pytestmark = pytest.mark.side_by_side

IDENTIFIED_VISITS_SQL = "(FROM total_visits WHERE id_client IS NOT NULL)"

EXACT_CLIENT_COUNT_QUERIES = {
    audiences.approx_weekly_clients: f"""
        SELECT coalesce(id_club, '*'), date_trunc('week', dt_entry)::DATE AS week,
               count(*), count(DISTINCT id_client)
        FROM {IDENTIFIED_VISITS_SQL} GROUP BY week, ROLLUP (id_club)""",
    audiences.approx_rolling_clients: f"""
        WITH days AS (
            SELECT id_club, unnest(generate_series(
                min(dt_entry)::DATE, max(dt_entry)::DATE, INTERVAL 1 DAY))::DATE AS date
            FROM {IDENTIFIED_VISITS_SQL} GROUP BY id_club)
        SELECT d.id_club, date, count(id_client), count(DISTINCT id_client)
        FROM days d LEFT JOIN {IDENTIFIED_VISITS_SQL} v
          ON v.id_club = d.id_club AND dt_entry::DATE BETWEEN date - 27 AND date
        GROUP BY ALL""",
}

parametrize_datasets = pytest.mark.parametrize("source", ["sf0.1", "messy", "blank"])


@pytest.mark.parametrize("job", EXACT_CLIENT_COUNT_QUERIES)
@parametrize_datasets
def test_client_counts(spark, folders, source, job):
    data_dir = folders[source]
    approx_rows = collect_sorted_rows(job(spark, data_dir))
    exact_rows = sort_rows(fetch_sql_rows(data_dir, EXACT_CLIENT_COUNT_QUERIES[job]))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert approx_count == pytest.approx(exact_count, rel=0.05)


def test_incremental_rolling_counts_do_not_require_historical_visits(spark, tmp_path):
    initial_dir = write_tables(
        tmp_path / "before",
        total_visits=[visit("2025-06-01 10:00", client=c) for c in "ab"],
    )
    audiences.approx_rolling_clients(spark, initial_dir, store_dir=tmp_path)
    incremental_dir = write_tables(
        tmp_path / "today",
        total_visits=[visit("2025-06-02 10:00", client=c) for c in "bc"],
    )
    rolling_df = audiences.approx_rolling_clients(
        spark, incremental_dir, store_dir=tmp_path, since=day("2025-06-02")
    )
    assert collect_sorted_rows(rolling_df) == [
        ("A", day("2025-06-01"), 2, 2),
        ("A", day("2025-06-02"), 4, 3),
    ]


@parametrize_datasets
def test_club_overlap(spark, folders, source):
    data_dir = folders[source]
    query = (
        f"SELECT id_club, list(id_client) FROM {IDENTIFIED_VISITS_SQL} GROUP BY id_club"
    )
    clients_by_club = {
        club: set(clients) for club, clients in fetch_sql_rows(data_dir, query)
    }
    pairs = collect_sorted_rows(audiences.approx_club_overlap(spark, data_dir))
    assert [pair[:2] for pair in pairs] == list(
        combinations(sorted(clients_by_club), 2)
    )
    for a, b, union_count, intersection_count in pairs:
        tolerance = 0.05 * len(clients_by_club[a] | clients_by_club[b])
        assert (
            abs(union_count - len(clients_by_club[a] | clients_by_club[b])) <= tolerance
        )
        assert (
            abs(intersection_count - len(clients_by_club[a] & clients_by_club[b]))
            <= tolerance
        )


def test_club_overlap_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    clients_by_club = {"A": range(60_000), "B": range(40_000, 100_000)}
    visits = [
        visit("2025-06-01 10:00", client=str(n), id_club=club)
        for club in clients_by_club
        for n in clients_by_club[club]
    ]
    [(_, _, union_count, intersection_count)] = collect_sorted_rows(
        audiences.approx_club_overlap(
            spark, write_tables(tmp_path, total_visits=visits)
        )
    )
    assert abs(union_count - 100_000) < 3000 and abs(intersection_count - 20_000) < 3000


@parametrize_datasets
def test_duration_quantiles(spark, folders, source):
    data_dir = folders[source]
    query = f"""SELECT id_club, type_visit, list(duration ORDER BY duration)
                 FROM ({load_sql("typed_visits")}) GROUP BY ALL"""
    durations_by_group = {
        (club, visit_type): durations
        for club, visit_type, durations in fetch_sql_rows(data_dir, query)
    }
    approx_rows = collect_sorted_rows(
        distributions.approx_duration_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in approx_rows] == sorted(durations_by_group)
    for club, visit_type, visit_count, *quantiles in approx_rows:
        durations = durations_by_group[club, visit_type]
        assert visit_count == len(durations)
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles):
            ranks = [
                rank for rank, value in enumerate(durations, 1) if value == quantile
            ]
            assert (
                min(abs(rank - probability * visit_count) for rank in ranks)
                <= 0.005 * visit_count + 1
            )


@parametrize_datasets
def test_frequent_products(spark, folders, source):
    data_dir = folders[source]
    query = "SELECT product_id, count(*) FROM bill_lines WHERE product_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(fetch_sql_rows(data_dir, query))
    total = sum(exact_counts.values())
    approx_rows = collect_sorted_rows(
        distributions.approx_frequent_products(spark, data_dir)
    )
    assert {
        product_id
        for product_id in exact_counts
        if exact_counts[product_id] >= 0.005 * total
    } <= {row[0] for row in approx_rows}
    for product_id, approx_count, total_lines in approx_rows:
        assert total_lines == total
        assert exact_counts[product_id] >= 0.003 * total
        assert abs(approx_count - exact_counts[product_id]) <= 0.002 * total
