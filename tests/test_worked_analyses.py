"""Test client, attendance and revenue analyses on small inputs with hand-computed results."""

from datetime import timedelta

import pytest

from tests.rows import (
    at,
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
from tests.support import assert_same_rows, collect_sorted_rows
from tillgate.catalog import discover_jobs

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
NOON = "2025-06-30 12:00"
MONDAY = day("2025-06-30")


def result(spark, data_dir, job_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(JOBS[job_name](spark, data_dir), *columns)


def daily_visits(counts: list[int]) -> list[dict]:
    dates = (MONDAY + timedelta(days=offset) for offset in range(len(counts)))
    return [
        visit(f"{date} 10:00")
        for date, count in zip(dates, counts)
        for _ in range(count)
    ]


def test_anomalies_require_factor_of_two_and_five_visit_difference(spark, tmp_path):
    baseline = [10, 10, 10, 10, 2, 2, 1]
    data_dir = write_tables(
        tmp_path, total_visits=daily_visits(baseline * 8 + [5, 4, 20, 21, 6, 7])
    )
    flags = [
        flag
        for _, flag in result(spark, data_dir, "visit_volume_anomalies", "date", "flag")
    ]
    assert flags == ["normal", "low", "normal", "high", "normal", "high"]


def test_zero_visit_days_are_reported_as_gaps_and_included_in_smoothing(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, total_visits=daily_visits([7, 0, 0, 7, 0, 0, 0, 17, 0, 1])
    )
    assert result(spark, data_dir, "missing_visit_days", "first_day", "days") == [
        (day("2025-07-01"), 2),
        (day("2025-07-04"), 3),
        (day("2025-07-08"), 1),
    ]
    assert_same_rows(
        result(spark, data_dir, "smoothed_daily_visits", "visits", "expected", "level"),
        [(17, 7.0, 4.0), (0, 2.0, 3.6), (1, 1.6, 3.48)],
    )


def test_agent_line_counts_and_unattributed_sales(spark, tmp_path):
    agent = {"agent_name": "Agent", "agent_inn": ""}
    products = [
        product(name, division, **agent)
        for name, division in zip("abc", ["X", "Y", None])
    ]
    data_dir = write_tables(
        tmp_path,
        tenant_rules=[tenant_rule(1, "X", "Shop", 10)],
        products=[*products, product("d", "Y", agent_name="Agent")],
        bill_lines=[line("s", NOON, name, 2**n) for n, name in enumerate("abcde")] * 2,
    )
    assert result(spark, data_dir, "agent_line_counts") == [("A", "Agent", 2)]
    actual = result(spark, data_dir, "unattributed_agent_sales", "category", "amount")
    assert actual == [("Y", 2), ("unknown", 4)]


def test_integrity_audit_counts_duplicates_and_null_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        total_clients=[client("c1")],
        total_visits=[
            visit(NOON, 1000),
            *[visit(NOON, 1001, None)] * 2,
            visit(NOON, 0),
        ],
        payments=[payment("s", NOON, 1)],
    )
    checks = result(spark, data_dir, "warehouse_integrity_audit")
    assert len(checks) == 16 and [check for check in checks if check[3]] == [
        ("payments", "unknown_bill", 1, 1),
        ("total_visits", "bad_duration", 4, 3),
        ("total_visits", "repeated", 4, 1),
        ("total_visits", "unknown_client", 4, 2),
    ]


def test_derives_test_phones_clients_and_clubs_from_raw_visits(spark, tmp_path):
    def make_visit(**fields) -> dict:
        return raw_visit(None, "30.06.2025 10:00:00", "30.06.2025 11:00:00", **fields)

    rows = [
        make_visit(surname="ТЕСТов", phone="7"),
        make_visit(phone="7"),
        make_visit(surname="test", phone=""),
    ]
    rows += [
        make_visit(phone=None),
        make_visit(phone="", visit_date="1.6.2025"),
        make_visit(club_id="B", name=None),
    ]
    data_dir = write_tables(tmp_path, clubs=[club("A"), club("B")], raw_visits=rows)
    assert result(spark, data_dir, "phones_of_test_accounts") == [("A", "7", 1, 1, 1)]
    clients = result(spark, data_dir, "clients_backfill", "phone", "first_contact")
    assert clients == [("", day("2025-06-01"))]
    assert result(spark, data_dir, "club_dimension", "id") == [("A",)]


def test_client_detail_changes_and_households(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        total_clients=[
            client("b", phone="+7 (900) 000-00-01", email=None),
            client("b", "2025-02-01", phone="", email="x@mail.example"),
            client("a", phone="89000000001"),
            client("c", phone="1111111111", email=" X@mail.example"),
            client("d", phone="1111111111"),
        ],
    )
    assert result(
        spark, data_dir, "client_detail_changes", "field", "old_value", "new_value"
    ) == [
        ("email", "", "x@mail.example"),
        ("phone", "+7 (900) 000-00-01", ""),
    ]
    households = result(spark, data_dir, "client_households")
    assert households == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_cohort_retention_age_bands_and_first_visits(spark, tmp_path):
    leap_day_client = client("c1", "2026-02-28", dt_birth="29.02.2008 0:00:00")
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        total_clients=[leap_day_client, leap_day_client, client("c2", "2026-02-01")],
        total_visits=[
            visit("2026-02-28 23:59"),
            visit("2026-03-01"),
            visit(NOON, client=None),
        ],
    )
    assert result(spark, data_dir, "cohort_retention") == [
        (day("2026-02-01"), months, 2, 1, 0.5) for months in (0, 1)
    ]
    assert result(
        spark, data_dir, "visitor_demographics", "sex", "age_band", "client_count"
    ) == [
        ("F", "0-17", 1),
        ("F", "18-29", 1),
        ("unknown", "unknown", 0),
    ]
    assert result(
        spark, data_dir, "club_visits_with_clients", "dt_entry", "is_first"
    ) == [
        (at(NOON), False),
        (at("2026-02-28 23:59"), True),
        (at("2026-03-01"), False),
    ]


def test_tied_clients_get_equal_rfm_scores(spark, tmp_path):
    bills = [bill(name, NOON, 10, client_id=name) for name in "abc"]
    bills += [
        bill("x", "2025-09-14 23:59", None, client_id="a"),
        bill("y", "2025-09-15", 99),
    ]
    refunds = [refund_line("r", NOON, "p", 4, client_id="c")] * 2
    assert result(
        spark, write_tables(tmp_path, bills=bills, refunds=refunds), "client_rfm"
    ) == [
        ("a", 1, 2, 10, 4, 4, 2),
        ("b", 77, 1, 10, 1, 1, 2),
        ("c", 77, 1, 6, 1, 1, 1),
    ]


def test_tenant_attribution_with_conflicting_headers_and_overlapping_rules(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        tenant_rules=[
            tenant_rule(1, "Spa", "Care", 10),
            tenant_rule(2, "Spa B", "Nails", 20),
        ],
        products=[product("a", "Spa A"), product("b", "Spa B")],
        bills=[bill("s", NOON, 30), bill("s", NOON, 31), bill("empty", NOON, 0)],
        bill_lines=[line("s", NOON, "b", 30), line("headless", NOON, "gone", 5)],
        refunds=[refund_line("r", "2025-07-06 23:59", "a", 10)],
    )
    assert result(
        spark, data_dir, "lines_with_bills", "sale_id", "total_payment_amount"
    ) == [
        ("headless", None),
        ("s", 30),
        ("s", 31),
    ]
    legacy_lines = result(
        spark, data_dir, "attributed_lines_compat", "category", "revenue_share"
    )
    assert legacy_lines == [("Care", 10)] * 2 + [("Nails", 20)] * 2
    assert result(
        spark, data_dir, "attributed_refunds", "category", "revenue_share"
    ) == [("Care", 10)]
    assert result(spark, data_dir, "weekly_tenant_shares") == [
        ("A", MONDAY, "Care", -10, 20, -50.0),
        ("A", MONDAY, "Nails", 30, 20, 150.0),
    ]


def test_full_loads_keep_only_latest_document_version(spark, tmp_path):
    late_payments = [
        {"datetime": "2025-07-01 00:10:00+05:00", "payment_amount": "much"}
    ]
    amended_sale = sale_document(
        "s", "2025-06-30T12:00:00", 5, 5, payments=late_payments
    )
    refund = {
        "refund_id": "r",
        "club_id": "B",
        "total_amount": 5,
        "products": [{"total": 3}],
    }
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        api_replies=[
            reply(
                2, "sales", "2025-06-30", [sale_document("s", "never", 8), amended_sale]
            ),
            reply(1, "sales", "2025-07-01", [sale_document("s", "never", 9)]),
            reply(
                3,
                "refunds",
                "2025-06-30",
                [refund, {"refund_id": "q", "total_amount": 7}],
            ),
        ],
    )
    lines = result(spark, data_dir, "bill_lines_full_load", "line_no", "total_piece")
    assert lines == [(0, 5), (1, 5)]
    payments = result(
        spark, data_dir, "payments_full_load", "dt_payment", "payment_amount"
    )
    assert payments == [(at("2025-07-01 00:10"), None)]
    assert result(spark, data_dir, "refunds_full_load", "refund_id", "club_id") == [
        ("r", "B")
    ]
    discrepancies = result(
        spark, data_dir, "refund_reconciliation", "refund_id", "unexplained"
    )
    assert discrepancies == [("q", 7), ("r", 2)]


def test_payment_mix_normalizes_payment_methods(spark, tmp_path):
    method_amounts = [("Card ", 2), ("card", 1), (" ", 1), (None, None)]
    rows = [
        payment("s", NOON, amount, type_payment=method)
        for method, amount in method_amounts
    ]
    data_dir = write_tables(tmp_path, payments=[*rows, *rows, payment("s", None, 9)])
    assert result(spark, data_dir, "payment_mix_daily") == [
        ("A", MONDAY, "card", 2, 3, 75.0),
        ("A", MONDAY, "unknown", 2, 1, 25.0),
    ]


def test_revenue_trend_compares_same_weekday_year_over_year(spark, tmp_path):
    sales = {"2024-07-02": 10, "2025-06-24": 100, "2025-06-25": 1, "2025-07-01": 20}
    data_dir = write_tables(
        tmp_path,
        bill_lines=[
            line("s", sale_date, "p", amount) for sale_date, amount in sales.items()
        ],
        refunds=[refund_line("r", "2025-07-01", "p", 5)],
    )
    trend = result(spark, data_dir, "revenue_trend_daily")
    assert len(trend) == 365 and trend[-2:] == [
        ("A", MONDAY, 0, 101, 101, None, None),
        ("A", day("2025-07-01"), 15, 16, 15, 10, 0.5),
    ]
