"""Streaming output is independent of input order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests.messy import generate_messy_tables
from tests.rows import (
    append_rows,
    at,
    bill,
    club,
    payment,
    raw_visit,
    reply,
    sale_document,
    visit,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows, stopped_at
from tillgate.catalog import discover_jobs
from tillgate.plans.visits.merges import visits_upsert
from tillgate.sources.tables import Tables
from tillgate.statements import load_sql
from tillgate.streaming.replies import stream_sales_upsert, stream_visit_ingest
from tillgate.streaming.runner import TriggerConfig
from tillgate.streaming.till import (
    stream_category_revenue,
    stream_purchase_sessions,
    stream_unpaid_bills,
)
from tillgate.streaming.visits import stream_client_activity

pytestmark = pytest.mark.side_by_side

STREAMED_TABLES = {
    "stream_visit_ingest": ["api_replies"],
    "stream_sales_upsert": ["api_replies"],
    "stream_feed_health": ["api_replies"],
    "stream_category_revenue": ["bill_lines", "refunds"],
    "stream_entry_windows": ["total_visits"],
    "stream_client_activity": ["total_visits"],
    "stream_purchase_sessions": ["bills"],
    "stream_unpaid_bills": ["bills", "payments"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_input_in_three_batches_over_two_runs(spark, tmp_path, name):
    tables = generate_messy_tables(seed=2)
    stream_inputs = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    data_dir = write_tables(tmp_path / "data", **tables)
    for rows in stream_inputs.values():
        Random(3).shuffle(rows)

    for batch_ids, trigger in [
        ([0], TriggerConfig()),
        ([1, 2], TriggerConfig(files_per_batch=1)),
    ]:
        for table, rows in stream_inputs.items():
            for batch_id in batch_ids:
                append_rows(data_dir, table, rows[batch_id::3])
        result = discover_jobs()[name](
            spark, data_dir, store_dir=tmp_path / "store", pace=trigger
        )
        assert assert_matches_sql(result, data_dir, load_sql(name)) > 0


def test_batch_replay_after_restart_is_idempotent(spark, messy, tmp_path):
    with stopped_at(tmp_path, "live_revenue"):
        stream_category_revenue(spark, messy, store_dir=tmp_path)
    result = stream_category_revenue(spark, messy, store_dir=tmp_path)
    assert_matches_sql(result, messy, load_sql("stream_category_revenue"))


def test_visit_stream_quarantines_invalid_input(spark, tmp_path):
    unnamed_visit = {"visit_id": "v"}
    responses = [
        reply(1, "visits", "2025-06-01", [unnamed_visit, unnamed_visit]),
        # Synthetic truncated response body.
        reply(2, "visits", "2025-06-02", [], body='{"Parameters": ['),
    ]
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")], api_replies=responses)
    assert stream_visit_ingest(spark, data_dir, store_dir=tmp_path).isEmpty()
    store = Tables(spark, tmp_path)
    assert collect_sorted_rows(
        store.read("live_visit_rejects"), "visit_id", "reason"
    ) == [("v", "unnamed")]
    assert collect_sorted_rows(store.read("unreadable_replies"), "reason", "body") == [
        ("malformed", '{"Parameters": [')
    ]


def test_long_running_stream_ingests_dates_after_its_start_date(spark, tmp_path):
    spark = spark.newSession()
    record = raw_visit("v", "01.01.2030 10:00:00", "01.01.2030 11:00:00")
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_visit_ingest,
            spark,
            data_dir,
            store_dir=tmp_path,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            append_rows(
                data_dir, "api_replies", [reply(1, "visits", "2030-01-01", [record])]
            )
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result(), "visit_id") == [("v",)]


def test_sales_upsert_removes_superseded_lines_and_payments(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")])
    versions = {
        1: ("2025-05-31T10:00:00", 1, 2, 3),
        3: ("2025-06-01T10:00:00", 9),
        2: ("2025-05-31T10:00:00", 4, 5),
    }
    for reply_id, version in versions.items():
        append_rows(
            data_dir,
            "api_replies",
            [reply(reply_id, "sales", "2025-06-01", [sale_document("s", *version)])],
        )
        stream_sales_upsert(spark, data_dir, store_dir=tmp_path)
    store = Tables(spark, tmp_path)
    assert collect_sorted_rows(store.read("live_bill_lines"), "total_piece") == [(9,)]
    assert collect_sorted_rows(store.read("live_payments"), "payment_amount") == [(9,)]


def test_late_arriving_bill_merges_two_sessions(spark, tmp_path):
    bills = [bill("s1", "2025-05-31 23:00", 1), bill("s3", "2025-06-01 01:00", 4)]
    data_dir = write_tables(tmp_path / "data", bills=bills)
    assert stream_purchase_sessions(spark, data_dir, store_dir=tmp_path).count() == 2

    append_rows(data_dir, "bills", [bill("s2", "2025-06-01 00:00", 2), bills[0]])
    sessions = stream_purchase_sessions(spark, data_dir, store_dir=tmp_path)
    assert collect_sorted_rows(sessions) == [
        ("A", "c1", at("2025-05-31 23:00"), at("2025-06-01 01:00"), 3, 7)
    ]


def test_late_arriving_payment_clears_unpaid_bill(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", bills=[bill("s", "2025-05-31 23:45", 10)]
    )
    assert stream_unpaid_bills(spark, data_dir, store_dir=tmp_path).count() == 1

    append_rows(data_dir, "payments", [payment("s", "2025-06-01 00:15", 10)])
    assert stream_unpaid_bills(spark, data_dir, store_dir=tmp_path).isEmpty()


def test_running_stream_reprocesses_source_after_upstream_correction(spark, tmp_path):
    spark, warehouse_dir = spark.newSession(), tmp_path / "warehouse"
    existing_visits = [
        visit("2025-06-01 10:00", visit_id="v"),
        visit("2025-06-02 10:00"),
    ]
    data_dir = write_tables(
        tmp_path / "data", clubs=[club("A")], total_visits=existing_visits
    )
    visits_upsert(spark, data_dir, store_dir=warehouse_dir)

    def wait_until_caught_up(previous_query_id: str | None = None):
        while not future.done():
            for query in spark.streams.active:
                if query.id != previous_query_id:
                    query.processAllAvailable()
                    return query
            time.sleep(0.1)
        return future.result()

    with ThreadPoolExecutor(1) as pool:
        options = {
            "store_dir": tmp_path / "own",
            "pace": TriggerConfig(interval="1 second"),
        }
        future = pool.submit(stream_client_activity, spark, warehouse_dir, **options)
        try:
            first_query = wait_until_caught_up()
            corrected_visit = raw_visit(
                "v", "01.06.2025 10:00:00", "01.06.2025 10:05:00"
            )
            append_rows(
                data_dir,
                "api_replies",
                [reply(1, "visits", "2025-06-01", [corrected_visit])],
            )
            visits_upsert(spark, data_dir, store_dir=warehouse_dir)
            wait_until_caught_up(first_query.id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "visits", "minutes") == [(2, 65)]
