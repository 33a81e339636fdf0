"""Jobs that run sequentially against a shared store all see a consistent, correct state."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests.rows import (
    append_rows,
    bill,
    client,
    club,
    day,
    line,
    payment,
    product,
    raw_visit,
    refund_line,
    reply,
    tenant_rule,
    sale_document,
    visit,
    write_tables,
)
from tests.support import list_parquet_files, collect_sorted_rows, stopped_at
from tillgate.catalog import discover_jobs
from tillgate.plans.audits.till import bill_reconciliation
from tillgate.plans.feeds.fetching import feed_fetch_live
from tillgate.plans.feeds.landing import read_due_replies
from tillgate.plans.feeds.planning import resume_points
from tillgate.plans.reports.nightly import nightly_run
from tillgate.plans.reports.refresh import revenue_incremental_refresh
from tillgate.plans.reports.revenue import own_revenue_daily
from tillgate.plans.reports.weekly import weekly_scorecard
from tillgate.plans.sales.daily import sales_daily_load
from tillgate.plans.sales.full_loads import bill_lines_full_load
from tillgate.plans.sales.reload import club_sales_reload
from tillgate.plans.upkeep import store_compaction
from tillgate.plans.visits.merges import visits_upsert
from tillgate.sources.club_api import ClubApi, ClubServer
from tillgate.sources.store import Store
from tillgate.sources.tables import IncompleteWriteError
from tillgate.streaming.visits import stream_client_activity

pytestmark = pytest.mark.side_by_side


def sale(reply_id: int, sale_id: str, sale_date: str, amount: float, **fields) -> dict:
    document = sale_document(sale_id, f"{sale_date}T10:00:00", amount, **fields)
    return reply(reply_id, "sales", sale_date, [document])


def make_visit_reply(
    reply_id: int, visit_id: str, visit_date: str, hour: int = 10, **fields
) -> dict:
    timestamps = (
        f"{day(visit_date):%d.%m.%Y} {hour + offset}:00:00" for offset in (0, 1)
    )
    return reply(
        reply_id, "visits", visit_date, [raw_visit(visit_id, *timestamps)], **fields
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# For each stream: a metric expression and its expected values before and after the batch jobs run.
STREAM_METRICS = {
    "stream_client_activity": (
        "struct(max(visits), max(hour(first_entry)))",
        (2, 10),
        (3, 8),
    ),
    "stream_entry_windows": ("struct(sum(entries), count(*))", (8, 8), (12, 12)),
    "stream_feed_health": ("struct(sum(replies), sum(records))", (4, 4), (5, 4)),
    "stream_visit_ingest": ("struct(count(*))", (2,), (2,)),
    "stream_sales_upsert": ("struct(sum(total_payment_amount))", (14,), (14,)),
    "stream_category_revenue": ("struct(sum(gross))", (10,), (14,)),
    "stream_purchase_sessions": (
        "struct(sum(bill_count), sum(spend))",
        (1, 10),
        (2, 14),
    ),
    "stream_unpaid_bills": ("struct(count(*))", (1,), (0,)),
}


def test_streams_remain_correct_after_fetch_loads_upserts_and_compaction(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        total_visits=[
            visit("2025-09-12 10:00", visit_id="moved"),
            visit("2025-09-13 10:00"),
        ],
        bills=[bill("old", "2025-09-13 10:00", 10)],
        bill_lines=[line("old", "2025-09-13 10:00", "p1", 10)],
        payments=[payment("old", "2025-09-13 10:00", 1)],
        api_replies=[
            make_visit_reply(1, "moved", "2025-09-12", 8),
            make_visit_reply(2, "new", "2025-09-14"),
            sale(3, "old", "2025-09-13", 9),
            sale(4, "new", "2025-09-14", 5),
        ],
    )

    def collect_stream_metrics() -> dict[str, tuple]:
        return {
            name: tuple(
                discover_jobs()[name](spark, data_dir, store_dir=tmp_path)
                .selectExpr(metric_expr)
                .first()[0]
            )
            for name, (metric_expr, _, _) in STREAM_METRICS.items()
        }

    assert collect_stream_metrics() == {
        name: before for name, (_, before, _) in STREAM_METRICS.items()
    }
    # Stub the API server, which receives the request for yesterday's refunds.
    servers = {"A": ClubServer("https://A.invalid/", "key")}
    api = ClubApi(
        servers, "user", "sesame", send=lambda request, timeout: (200, '{"data": []}')
    )
    feed_fetch_live(spark, data_dir, api=api, store_dir=tmp_path)
    for job in (nightly_run, visits_upsert, club_sales_reload, store_compaction):
        job(spark, data_dir, store_dir=tmp_path)
    assert collect_stream_metrics() == {
        name: after for name, (_, _, after) in STREAM_METRICS.items()
    }


@pytest.mark.parametrize(
    ("only", "expected"), [(None, [("A", 99)]), ("A", [("A", 99), ("B", 7)])]
)
def test_full_load_is_reflected_in_next_report(spark, tmp_path, only, expected):
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A"), club("B")],
        bill_lines=[line("b", "2025-06-01", "p1", 7, club_id="B")],
        api_replies=[sale(1, "s", "2025-06-01", 10)],
    )
    sales_daily_load(spark, data_dir, store_dir=tmp_path)
    append_rows(data_dir, "api_replies", [sale(2, "s", "2025-06-01", 99)])
    bill_lines_full_load(spark, data_dir, store_dir=tmp_path, club=only)
    report_df = own_revenue_daily(spark, data_dir, store_dir=tmp_path)
    assert collect_sorted_rows(report_df, "club_id", "sum_pay") == expected


def test_interrupted_club_reload_replaces_only_landed_documents(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("B"), club("A")],
        bills=[
            bill("s", "2025-05-01", 1),
            bill("s", None, 2, club_id="B"),
            bill("t", None, 3),
        ]
        * 2,
        refunds=[refund_line("r", None, "p1", 1), refund_line("q", None, "p1", 2)],
        api_replies=[
            sale(1, "s", "2025-06-01", 9),
            reply(2, "refunds", "2025-06-01", [{"refund_id": "r"}]),
        ],
    )
    with stopped_at(tmp_path, "payments"):
        club_sales_reload(spark, data_dir, store_dir=tmp_path)
    for run_date in (date(2025, 9, 15), date(2025, 9, 16)):
        summary_df = club_sales_reload(
            spark, data_dir, store_dir=tmp_path, run_date=run_date
        )
        assert collect_sorted_rows(summary_df.drop("reloaded_rows")) == [
            ("bill_lines", "A", "2025-06", 1, 9),
            ("bills", "A", "2025-06", 1, 9),
            ("bills", "A", "none", 2, 6),
            ("bills", "B", "none", 2, 4),
            ("payments", "A", "2025-06", 1, 9),
            ("products", "", "2025-06", 1, 0),
            ("refunds", "A", "none", 1, 2),
        ]


def test_reading_partial_load_fails_until_store_recovers(spark, tmp_path):
    replies = [sale(1, "s", "2025-06-01", 10)]
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")], api_replies=replies)
    with stopped_at(tmp_path, "payments"):
        sales_daily_load(spark, data_dir, store_dir=tmp_path)
    with pytest.raises(IncompleteWriteError):
        bill_reconciliation(spark, [tmp_path, data_dir])
    Store(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        bill_reconciliation(spark, [tmp_path, data_dir]), "status"
    ) == [("ok",)]


def test_failed_publish_preserves_previous_report(spark, tmp_path):
    store = Store(spark, [], tmp_path)
    store.publish("report", spark.range(2))
    failing_df = spark.range(1).select(raise_error("failed on purpose").cast("long"))
    with pytest.raises(Exception, match="failed on purpose"):
        store.publish("report", failing_df)
    assert collect_sorted_rows(
        spark.read.parquet(Store(spark, [], tmp_path).path("report"))
    ) == [(0,), (1,)]


def test_refresh_detects_rule_change_and_table_rebuild(spark, tmp_path):
    replies = [sale(1, "s", "2025-06-01", 10)]
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")], api_replies=replies)

    def refresh() -> list[tuple]:
        changes_df = revenue_incremental_refresh(spark, data_dir, store_dir=tmp_path)
        return collect_sorted_rows(changes_df, "action", "new_net")

    assert refresh() == [("inserted", 10)]
    append_rows(data_dir, "api_replies", [sale(2, "s", "2025-06-01", 99)])
    bill_lines_full_load(spark, data_dir, store_dir=tmp_path)
    assert refresh() == [("updated", 99)]
    append_rows(data_dir, "tenant_rules", [tenant_rule(1, "Baths", "Spa", 10)])
    assert refresh() == [("deleted", None)]


def test_second_nightly_run_processes_only_changed_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A"), club("B")],
        tenant_rules=[tenant_rule(1, "Tenant", "Кафе", 20)],
        products=[product("p1", "Baths"), product("p2", "Baths")],
        bill_lines=[
            line("s1", "2025-01-10", "p1", 10),
            line("s2", "2025-01-10", "p2", 20, club_id="B"),
            line("s3", "2025-02-10", "p2", 30),
        ],
        total_visits=[
            visit("2025-01-10 10:00"),
            visit("2025-02-10 10:00", id_club="B"),
        ],
        total_clients=[client("c1", "2025-01-10")],
        api_replies=[make_visit_reply(1, "v", "2025-08-01")],
    )
    first_scorecard_df = nightly_run(
        spark, data_dir, store_dir=tmp_path, run_date=date(2025, 9, 14)
    )
    columns = "club_id", "week", "total_revenue", "client_growth"
    assert collect_sorted_rows(first_scorecard_df, *columns)[0] == (
        "A",
        date(2025, 1, 6),
        10,
        1,
    )
    files_before = list_parquet_files(tmp_path)

    # Reassign a product to a tenant and add a late-arriving December booking for the client.
    timestamps = "14.09.2025 10:00:00", "14.09.2025 11:00:00"
    record = raw_visit("w", *timestamps, visit_date="01.12.2024", phone="")
    booking_reply = reply(3, "visits", "2025-09-14", [record])
    append_rows(
        data_dir,
        "api_replies",
        [sale(2, "new", "2025-09-14", 7, division="Tenant"), booking_reply],
    )
    scorecard_df = nightly_run(spark, data_dir, store_dir=tmp_path)
    assert collect_sorted_rows(scorecard_df, *columns)[0] == (
        "A",
        date(2025, 1, 6),
        2,
        0,
    )
    assert collect_sorted_rows(scorecard_df) == collect_sorted_rows(
        weekly_scorecard(spark, [tmp_path, data_dir])
    )
    for summary_table, months in {
        "ledger": {"2025-02"},
        "attendance": {"2025-02", "2025-08"},
    }.items():
        unchanged_files = files_before & list_parquet_files(
            tmp_path / f"{summary_table}.parquet"
        )
        assert {
            file.parent.parent.name.removeprefix("month=") for file in unchanged_files
        } == months

    resume_points_df = resume_points(spark, [tmp_path, data_dir])
    assert all("clubs.parquet" in path for path in resume_points_df.inputFiles())
    assert collect_sorted_rows(
        resume_points_df.dropna(), "club_id", "feed", "last_day"
    ) == [
        ("A", "sales", date(2025, 9, 14)),
        ("A", "visits", date(2025, 9, 14)),
        ("B", "visits", date(2025, 2, 10)),
    ]


def test_read_due_replies_prunes_earlier_month_partitions(spark, tmp_path):
    replies = [
        make_visit_reply(1, "old", "2025-08-31"),
        make_visit_reply(2, "new", "2025-09-01"),
    ]
    store = Store(spark, write_tables(tmp_path / "data", api_replies=replies), tmp_path)
    store.rebuild("api_replies", store.read("api_replies"))
    date_ranges = [("A", date(2025, 9, 1), date(2025, 9, 14))]
    period_df = spark.createDataFrame(
        date_ranges, "club_id string, first_day date, last_day date"
    )
    due_replies_df = read_due_replies(store, ["visits"], period_df)
    assert collect_sorted_rows(due_replies_df, "reply_id") == [(2,)]
    assert (
        ">= 2025-09)"
        in get_executed_plan(due_replies_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
