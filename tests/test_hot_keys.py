"""Tests that skew-aware operators match brute-force results and distribute work across tasks."""

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.rows import bill, client, line, visit, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows, sample
from tillgate.catalog import discover_jobs
from tillgate.operators.components import connected_components
from tillgate.operators.intervals import join_latest_covering_interval, merge_intervals
from tillgate.operators.keys import skew_aware_join, repeat_rows
from tillgate.operators.pairs import crowded_join
from tillgate.operators.ranks import with_quantile_scores
from tillgate.operators.sequences import with_previous, with_running_aggregate
from tillgate.operators.spelling import find_fuzzy_matches
from tillgate.plans.guests.identity import duplicate_client_candidates
from tillgate.plans.takings.baskets import frequent_baskets, product_pair_lift
from tillgate.statements import load_sql

pytestmark = pytest.mark.side_by_side

START = datetime(2025, 3, 8)


@pytest.fixture
def cramped(spark):
    """Return a session configured to plan small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_skew_aware_join_splits_hot_key_between_aggregations(cramped, capsys):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = cramped.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("noise")
    )
    counts_df = facts_df.groupBy("key").count()
    joined_df = (
        skew_aware_join(facts_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("noise"), F.max("count"))
    )
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in get_explain_output(joined_df, capsys)


def test_hot_key_join_output_is_spread_across_partitions(cramped):
    left_df = cramped.range(103).selectExpr(
        "nullif(greatest(id - 99, 0), 3) AS key", "id AS a"
    )
    right_df = cramped.range(2002).selectExpr("id DIV 2000 AS key", "id AS b")
    joined_df = crowded_join(left_df, right_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    partition_counts = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_counts)[0] < 200_000 / 5


def test_empty_salt_bucket_adds_no_unmatched_row_to_left_join(spark):
    duplicates_df = spark.range(200).selectExpr("0L AS id", "'same' AS partner")
    assert (
        collect_sorted_rows(crowded_join(spark.range(1), duplicates_df, ["id"], "left"))
        == [(0, "same")] * 200
    )


def test_repeat_rows_handles_counts_above_block_size(spark):
    repeated_df = repeat_rows(
        spark.range(1, 3).withColumn("times", col("id") * 10_001), "times"
    )
    counts_df = repeated_df.groupBy("id").agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 10_001, 10_001, 10_000),
        (2, 20_002, 20_002, 20_001),
    ]


def test_lag_and_running_sum_span_chunk_boundaries(spark):
    rng = Random(1)
    values_by_key = {
        "hot": sorted(rng.sample(range(900), 500)),
        "rare": [3, 450, 451],
        "once": [7],
    }
    df = spark.createDataFrame(
        [(key, n) for key in values_by_key for n in values_by_key[key]],
        "key string, n int",
    )
    args = (df, ["key"], ["n"], floor(col("n") / 10))

    lagged_df = with_previous(*args, ["n"]).select("key", "n", "previous.n")
    assert set(collect_sorted_rows(lagged_df)) == {
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, [None, *values])
    }
    running_sum_df = with_running_aggregate(*args, F.sum, col("n"))
    assert set(collect_sorted_rows(running_sum_df)) == {
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, accumulate(values))
    }


def random_intervals(rng: Random, count: int, max_exponent: float) -> list[tuple]:
    """Generate intervals starting within one week, with log-scale durations from zero upward."""
    starts = [START + timedelta(minutes=10 * rng.randrange(1000)) for _ in range(count)]
    durations_us = [int(10 ** rng.uniform(0, max_exponent)) - 1 for _ in range(count)]
    return [
        (start, start + timedelta(microseconds=n))
        for start, n in zip(starts, durations_us)
    ]


def test_timestamps_join_to_latest_covering_interval(spark):
    rng = Random(2)
    intervals = random_intervals(rng, 600, 11.2)
    offsets = [timedelta(microseconds=n) for n in (-1, 0, 1)]
    timestamps = {
        bound + offset
        for interval in intervals
        for bound in interval
        for offset in offsets
    }
    covering_intervals = {
        ts: [interval for interval in intervals if interval[0] <= ts <= interval[1]]
        for ts in timestamps
    }

    joined_df = join_latest_covering_interval(
        spark.createDataFrame(
            [(1, ts) for ts in timestamps], "key int, moment timestamp_ntz"
        ),
        spark.createDataFrame(
            [(1, *interval) for interval in intervals],
            "key int, a timestamp_ntz, b timestamp_ntz",
        ),
        ["key"],
        "moment",
        "a",
        "b",
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (1, ts, *max(matches)) for ts, matches in covering_intervals.items() if matches
    )


def test_interval_join_on_skewed_day_is_correct_and_spread_across_partitions(cramped):
    rng = Random(7)
    starts = [START + timedelta(minutes=rng.randrange(24 * 60)) for _ in range(700)]
    intervals = [
        (start, start + timedelta(minutes=rng.randrange(20) ** 2)) for start in starts
    ]
    offsets = [timedelta(microseconds=n) for n in (-1, 0, 1)]
    timestamps = {
        bound + offset
        for interval in intervals
        for bound in interval
        for offset in offsets
    }
    covering_intervals = {
        ts: [interval for interval in intervals if interval[0] <= ts <= interval[1]]
        for ts in timestamps
    }

    joined_df = join_latest_covering_interval(
        cramped.createDataFrame(
            [(1, ts) for ts in timestamps], "key int, moment timestamp_ntz"
        ),
        cramped.createDataFrame(
            [(1, *interval) for interval in intervals * 2],
            "key int, a timestamp_ntz, b timestamp_ntz",
        ),
        ["key"],
        "moment",
        "a",
        "b",
    )
    rows = collect_sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in rows] == sorted(
        (1, ts, *max(matches)) for ts, matches in covering_intervals.items() if matches
    )
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 5


def test_spend_per_visit_with_nulls_duplicates_and_negative_durations(spark, tmp_path):
    entry_time = "2025-06-01 23:30:00"
    bill_time = "2025-06-01 23:15:00"
    visits = [
        visit(entry_time),
        visit(entry_time, -10),
        visit(entry_time, -60),
        visit(entry_time, client=None),
        visit(entry_time, id_club=None),
        visit(entry_time, dt_exit=None),
    ]
    bills = [
        bill("s1", bill_time, 5),
        bill("s2", bill_time, None),
        bill("s3", "2025-06-02 00:30:00", 7),
        bill("s4", None, 100),
        bill("s5", bill_time, 100, client_id=None),
        bill("s6", bill_time, 100, club_id=None),
    ]
    data_dir = write_tables(tmp_path, total_visits=visits * 2, bills=bills * 2)
    spend_df = discover_jobs()["spend_per_visit"](spark, data_dir)
    assert assert_matches_sql(spend_df, data_dir, load_sql("spend_per_visit")) == 5
    assert collect_sorted_rows(
        spend_df.filter("bill_count > 0"), "bill_count", "spend"
    ) == [(3, 12)]


def test_visits_are_exploded_into_grid_cells_after_shuffle(cramped, capsys, messy):
    plan = get_explain_output(
        discover_jobs()["spend_per_visit"](cramped, messy), capsys
    )
    window_stage_plan = plan.partition("Window")[2].partition("Exchange")[0]
    assert re.search(r"Generate .*\[_cell#", window_stage_plan)
    assert plan.count("Window") == plan.count("Join") == 1


def test_intervals_merge_across_days(spark):
    intervals = sorted(random_intervals(Random(3), 300, 11))
    max_gap = timedelta(minutes=30)
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][2] + max_gap:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((1, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((1, start, end, 1))
    df = spark.createDataFrame(
        [(1, *interval, 1) for interval in intervals],
        "key int, a timestamp_ntz, b timestamp_ntz, n int",
    )
    assert (
        collect_sorted_rows(merge_intervals(df, ["key"], "a", "b", max_gap)) == expected
    )


@pytest.mark.parametrize("links_at_once", [20, 500_000])
def test_connected_components_of_chain_and_star_across_partitions(
    cramped, links_at_once
):
    chain_edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(600)]
    star_edges = [("the hub", f"spoke{n:04}") for n in range(400)]
    cramped.conf.set("spark.sql.shuffle.partitions", "6")
    components_df = connected_components(
        cramped.createDataFrame(
            [*chain_edges, *star_edges, ("y", "x")], "a string, b string"
        ),
        links_at_once,
    )
    assert collect_sorted_rows(components_df.groupBy("root").count()) == [
        ("chain0000", 601),
        ("spoke0000", 401),
        ("x", 2),
    ]


def test_tied_values_get_same_quantile_score(spark):
    rng = Random(4)
    values = [0] * 300 + [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 12)) for _ in range(600)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // 900)
        for value in values
    ]
    assert collect_sorted_rows(
        with_quantile_scores(df, {"score": col("value")}, 5)
    ) == sorted(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_at_any_string_length(spark):
    rng = Random(5)
    alphabet = "абвг\U0001f600"
    words = set()
    for length in (1, 2, 5, 23, 24, 25, 26, 27, 28, 50):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(14):
            word = original
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(word) + 1)
                word = (
                    word[:pos]
                    + rng.choice(["", "", *alphabet])
                    + word[pos + rng.randrange(2) :]
                )
            words.add(word)

    candidate_pairs = (
        pair
        for pair in combinations(sorted(words), 2)
        if abs(len(pair[0]) - len(pair[1])) < 3
    )
    expected = [
        (1, a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = spark.createDataFrame([(1, word) for word in words], "key int, word string")
    assert collect_sorted_rows(find_fuzzy_matches(df, ["key"], "word")) == expected


def test_fuzzy_matching_uses_signatures_only_for_hot_keys_and_finds_all_pairs(
    spark, monkeypatch
):
    rng = Random(7)
    alphabet = "абвг\U0001f600"
    hot_key_words = set()
    for length in (1, 2, 5, 12, 23, 24, 25, 26, 27, 28, 50):
        original = rng.choices(alphabet, k=length)
        for _ in range(40):
            chars = list(original)
            for _ in range(rng.randrange(1, 3)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randrange(2)] = rng.choice(["", "", *alphabet])
            hot_key_words.add("".join(chars))
    words_by_key = {
        0: sorted(hot_key_words),
        1: sorted(hot_key_words)[:40],
        2: sorted(hot_key_words)[30:70],
        None: ["аб", "ав"],
    }
    expected = [
        (key, a, b, distance)
        for key in range(3)
        for a, b in combinations(words_by_key[key], 2)
        if abs(len(a) - len(b)) < 3 and (distance := edit_distance(a, b)) <= 2
    ]

    join_spy = Mock(wraps=crowded_join)
    monkeypatch.setattr("tillgate.operators.spelling.crowded_join", join_spy)
    df = spark.createDataFrame(
        [(key, word) for key in words_by_key for word in words_by_key[key]],
        "key int, word string",
    )
    assert collect_sorted_rows(find_fuzzy_matches(df, ["key"], "word")) == expected
    signatures_df = join_spy.call_args.args[0]
    assert collect_sorted_rows(signatures_df.select("key").distinct()) == [(0,)]


def test_duplicate_candidates_include_all_pairs_for_common_surname(spark, tmp_path):
    clients = [
        client(f"c{n}", surname="Alpha" if n < 150 else "Alfa") for n in range(220)
    ]
    pairs_df = duplicate_client_candidates(
        spark, write_tables(tmp_path, total_clients=clients)
    )
    assert (
        assert_matches_sql(pairs_df, tmp_path, load_sql("duplicate_client_candidates"))
        == 220 * 219 // 2
    )


@pytest.mark.parametrize("job", [product_pair_lift, frequent_baskets])
def test_basket_containing_entire_catalog_is_fully_counted(spark, tmp_path, job):
    catalog = [f"p{n:04}" for n in range(3000)]
    large_basket_lines = [line("giant", None, product_id, 1) for product_id in catalog]
    pair_basket_lines = [
        line(f"{n // 2}-{copy_no}", None, product_id, 1)
        for n, product_id in enumerate(catalog)
        for copy_no in range(4)
    ]
    data_dir = write_tables(tmp_path, bill_lines=large_basket_lines + pair_basket_lines)
    result_df = (
        job(spark, data_dir, one_in=10_000)
        if job is frequent_baskets
        else job(spark, data_dir)
    )
    assert collect_sorted_rows(result_df.groupBy("baskets").count()) == [(5, 1500)]


@pytest.mark.parametrize("job", [product_pair_lift, frequent_baskets])
def test_finds_itemsets_that_occur_only_in_large_baskets(spark, tmp_path, job):
    rng = Random(6)
    basket_sizes = [60] * 70 + [3] * 100
    lines = [
        line(f"s{bill_no}", None, f"p{n}", 1)
        for bill_no, size in enumerate(basket_sizes)
        for n in rng.sample(range(600), size)
    ]
    data_dir = write_tables(tmp_path, bill_lines=lines)
    assert (
        assert_matches_sql(job(spark, data_dir), data_dir, load_sql(job.__name__)) > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "attributed_lines",
        "commission_restatement",
        "visit_repairs",
        "spend_per_visit",
        "client_stays",
        "club_switches",
        "weekly_visit_metrics",
    ],
)
def test_plans_avoid_cross_join_python_udf_single_partition_and_broadcast(
    cramped, capsys, name
):
    plan = get_explain_output(discover_jobs()[name](cramped, sample("sf0.001")), capsys)
    for operator in (
        "CartesianProduct",
        "NestedLoop",
        "EvalPython",
        "SinglePartition",
        "Broadcast",
    ):
        assert operator not in plan


def test_scan_pushes_down_club_filter_and_prunes_columns(cramped, capsys, messy):
    cramped.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_explain_output(
        discover_jobs()["weekly_visit_metrics"](cramped, messy, club="B"), capsys
    )
    assert "EqualTo(id_club,B)" in plan and "GreaterThanOrEqual(dt_entry," in plan
    assert "visit_id" not in plan and "surname" not in plan


def test_integrity_audit_scans_each_table_once(cramped, capsys, messy):
    plan = get_explain_output(
        discover_jobs()["warehouse_integrity_audit"](cramped, messy), capsys
    )
    assert plan.count("FileScan") == 8 and "Join" not in plan
