"""Test ties, nulls and boundary conditions on small inputs with hand-computed results."""

import pytest

from tests.rows import (
    at,
    bill,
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
from tillgate.plans.attendance.occupancy import daily_peak_occupancy, hourly_occupancy
from tillgate.plans.audits.landing import feed_field_profile, load_completeness_audit
from tillgate.plans.audits.tenants import tenant_rule_coverage
from tillgate.plans.audits.till import bill_reconciliation, refunds_against_sales
from tillgate.plans.feeds.planning import fetch_gaps, request_windows
from tillgate.plans.guests.journeys import season_pass_conversion
from tillgate.plans.sales.catalog import product_versions
from tillgate.plans.sales.late import late_refunds_catch_up
from tillgate.plans.takings.divisions import revenue_by_division_at_sale
from tillgate.plans.takings.summaries import revenue_rollup
from tillgate.plans.visits.backfill import visits_extract

pytestmark = pytest.mark.side_by_side

NOON = "2025-06-30 12:00"
JUNE = day("2025-06-01")
JULY = day("2025-07-01")


def test_bill_reconciliation(spark, tmp_path):
    billed = {"ok": 10, "short": 10, "over": 10, "lines": 11, "none": None, "two": 10}
    paid = {"ok": 10, "short": 9.99, "over": 10.01, "stray": None}
    data_dir = write_tables(
        tmp_path,
        bills=[*(bill(s, NOON, a) for s, a in billed.items()), bill("two", NOON, 12)]
        * 2,
        bill_lines=[line(sale_id, NOON, "p", 10) for sale_id in billed] * 2,
        payments=[payment(sale_id, NOON, amount) for sale_id, amount in paid.items()]
        * 2,
    )
    actual = bill_reconciliation(spark, data_dir).selectExpr(
        "sale_id", "headers", "billed", "line_amount", "double(paid)", "status"
    )
    assert collect_sorted_rows(actual) == [
        ("lines", 1, 11, 10, 0, "lines_differ"),
        ("none", 1, None, 10, 0, "no_total"),
        ("ok", 1, 10, 10, 10, "ok"),
        ("over", 1, 10, 10, 10.01, "overpaid"),
        ("short", 1, 10, 10, 9.99, "underpaid"),
        ("stray", 0, None, 0, 0, "no_header"),
        ("two", 2, 12, 10, 0, "conflicting_headers"),
    ]


def test_refunds_against_sales(spark, tmp_path):
    sale_lines = [
        line("s1", "2025-06-30 23:59", name, 10, n) for n, name in enumerate("abc")
    ]
    refund_lines = [
        *[refund_line("r1", "2025-07-01 00:00", "a", 10)] * 2,
        refund_line("r2", None, "b", 4, total_payment_amount=99),
        refund_line("r3", "2025-07-05", "c", 6),
        refund_line("r4", "2025-07-03", "c", 6),
        refund_line("r5", NOON, None, None),
        refund_line("r6", NOON, "a", 1, sale_id=None),
    ]
    data_dir = write_tables(tmp_path, bill_lines=sale_lines, refunds=refund_lines)
    assert collect_sorted_rows(
        refunds_against_sales(spark, data_dir).drop("club_id")
    ) == [
        (None, "a", 1, 1, None, None, "no_sale"),
        ("s1", None, 1, 0, None, None, "not_on_bill"),
        ("s1", "a", 1, 10, 10, 1, "full"),
        ("s1", "b", 1, 4, 10, None, "partial"),
        ("s1", "c", 2, 12, 10, 3, "over"),
    ]


def test_revenue_rollup(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        products=[product("p", "Baths")],
        bill_lines=[
            line("s", NOON, "p", 30, discount=5),
            line("s", NOON, None, 10, 1),
            line("s", NOON, "p", None, club_id="X"),
            line("undated", None, "p", 99),
        ],
        refunds=[refund_line("r", NOON, "p", 6)],
    )
    assert_same_rows(
        collect_sorted_rows(revenue_rollup(spark, data_dir)),
        [
            (JUNE, "category", "North", "A", "Baths", 30, 5, 6, 1, 0.2),
            (JUNE, "category", "North", "A", "unknown", 10, 0, 0, 1, 0.0),
            (JUNE, "category", "unknown", "X", "Baths", 0, 0, 0, 1, None),
            (JUNE, "club", "North", "A", "*", 40, 5, 6, 1, 0.15),
            (JUNE, "club", "unknown", "X", "*", 0, 0, 0, 1, None),
            (JUNE, "region", "North", "*", "*", 40, 5, 6, 1, 0.15),
            (JUNE, "region", "unknown", "*", "*", 0, 0, 0, 1, None),
            (JUNE, "chain", "*", "*", "*", 40, 5, 6, 2, 0.15),
        ],
    )


def test_revenue_by_division_at_sale(spark, tmp_path):
    snapshots = [("Old", "2025-06-10"), ("New", NOON), (None, NOON), ("Never", None)]
    sale_times = ["2025-06-01", "2025-06-30 11:59:59.999999", NOON, "2025-07-01", None]
    sale_lines = [
        line("s", sale_time, "p", 2**n) for n, sale_time in enumerate(sale_times)
    ]
    data_dir = write_tables(
        tmp_path,
        products=[product("p", *snapshot) for snapshot in snapshots],
        bill_lines=[*sale_lines, line("s", NOON, "q", None)],
    )
    assert collect_sorted_rows(
        revenue_by_division_at_sale(spark, data_dir).drop("club_id")
    ) == [
        (JUNE, "New", 1, 4, 0),
        (JUNE, "Old", 2, 3, 3),
        (JUNE, "unknown", 1, 0, 0),
        (JULY, "New", 1, 8, 0),
    ]


def test_product_versions(spark, tmp_path):
    snapshots = [("a", 1), ("a", 2), ("a", 2), (None, 3), ("b", 3), ("a", 4)]
    rows = [
        product("p", division, f"2025-0{month}-01") for division, month in snapshots
    ]
    data_dir = write_tables(tmp_path, products=[*rows, product("p", "z", None)])
    columns = "version_no", "division", "valid_from", "valid_to", "sightings"
    assert collect_sorted_rows(product_versions(spark, data_dir), *columns) == [
        (1, "a", at("2025-01-01"), at("2025-03-01"), 2),
        (2, "b", at("2025-03-01"), at("2025-04-01"), 1),
        (3, "a", at("2025-04-01"), None, 1),
    ]


def test_occupancy_around_midnight(spark, tmp_path):
    stays = [("23:00", 30), ("23:30", 45), ("23:30", 45), ("23:45", 15)]
    stays += [("22:00", 0), ("22:00", -5)]
    data_dir = write_tables(
        tmp_path, total_visits=[visit(f"2025-06-30 {t}", n) for t, n in stays]
    )
    assert collect_sorted_rows(hourly_occupancy(spark, data_dir)) == [
        ("A", at("2025-06-30 23:00"), 4, 4, 1.75),
        ("A", at("2025-07-01 00:00"), 2, 0, 0.5),
    ]
    assert collect_sorted_rows(daily_peak_occupancy(spark, data_dir)) == [
        ("A", day("2025-06-30"), 3, at("2025-06-30 23:45")),
        ("A", JULY, 2, at("2025-07-01 00:00")),
    ]


def test_season_pass_conversion(spark, tmp_path):
    season_pass = {"nomenklature_name": "АБОНЕМЕНТ"}
    visits = [
        visit("2025-06-01 10:00", client=name) for name in ["a", "b", "c", "d", None]
    ]
    visits += [
        visit("2025-08-30 23:00", client="a", id_club="B", **season_pass),
        visit("2025-08-31 00:00", client="b", **season_pass),
        visit(
            "2025-06-01 15:00", client="c", nomenklature_name="Абонемент полный день"
        ),
        visit("2025-06-01 10:00", client="c", id_club="B"),
        visit("2025-06-01 10:00", client="d", **season_pass),
    ]
    data_dir = write_tables(tmp_path, total_visits=visits)
    assert collect_sorted_rows(season_pass_conversion(spark, data_dir)) == [
        ("A", JUNE, 3, 2, 1, 90.0)
    ]


def test_tenant_rule_coverage(spark, tmp_path):
    rules = [
        tenant_rule(1, "Spa", "Care", 10),
        tenant_rule(2, "Spa B", "Care", 20),
        tenant_rule(3, "(", "X", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        tenant_rules=rules,
        products=[product("a", "Spa A"), product("b", "Spa B"), product("c", "spa")],
        bill_lines=[
            line("s", None, name, n) for name, n in zip("aaabc", [1, 1, None, 4, 8])
        ],
    )
    assert collect_sorted_rows(
        tenant_rule_coverage(spark, data_dir).drop("club_id")
    ) == [
        (1, "Care", 3, 2, "Spa A", 2, 1, True),
        (2, "Care", 1, 1, "Spa B", 1, 4, True),
        (3, "X", 0, 0, None, 0, 0, False),
    ]


def test_late_refunds_catch_up(spark, tmp_path):
    def make_refund(refund_id: str | None, amount: float) -> dict:
        return {"refund_id": refund_id, "products": [{"total": amount}]}

    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        payments=[payment("s", NOON, 1)],
        refunds=[refund_line("stored", NOON, "p", 1)],
        api_replies=[
            reply(
                1,
                "refunds",
                "2025-06-30",
                [make_refund(r, 2) for r in ("stored", "late", None)],
            ),
            reply(2, "refunds", "2025-06-29", [make_refund("late", 3)]),
            reply(3, "refunds", "2025-07-01", [make_refund("due", 4)]),
        ],
    )
    assert collect_sorted_rows(
        late_refunds_catch_up(spark, data_dir), "refund_id", "total_piece"
    ) == [("late", 3)]


def test_request_windows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A", dt_open="2025-09-14")],
        payments=[payment("s", "2025-09-14 00:00", 1), payment("t", None, 1)],
    )
    assert collect_sorted_rows(
        request_windows(spark, data_dir).drop("club_id", "day")
    ) == [
        ("visits", "2025-09-14 00:00 +03:00", "2025-09-15 00:00 +03:00", "POST", "v1/")
    ]


def test_load_completeness_audit(spark, tmp_path):
    def make_sales(*sale_ids: str | None) -> list[dict]:
        return [
            sale_document(sale_id, "2025-07-01T10:00:00", 1) for sale_id in sale_ids
        ]

    test_account_visit = raw_visit(
        "v", "01.07.2025 10:00:00", "01.07.2025 11:00:00", surname="Test"
    )
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        bills=[bill("old", NOON, 1)],
        payments=[payment("old", NOON, 1)],
        api_replies=[
            reply(1, "sales", "2025-06-30", make_sales("old", "late", "new", None)),
            reply(2, "sales", "2025-07-01", [*make_sales("new", "new"), "no record"]),
            reply(3, "visits", "2025-07-01", [test_account_visit]),
        ],
    )
    assert collect_sorted_rows(
        load_completeness_audit(spark, data_dir, store_dir=tmp_path)
    ) == [
        ("sales", "A", day("2025-06-30"), 4, 1, 3, 1, 1, 1),
        ("sales", "A", JULY, 2, 0, 1, 0, 1, 0),
        ("visits", "A", JULY, 1, 0, 1, 0, 0, 1),
    ]
    missing = spark.read.parquet(f"{tmp_path}/missing_documents.parquet")
    assert collect_sorted_rows(missing, "document_id") == [("late",), ("v",)]


def test_feed_field_profile(spark, tmp_path):
    # Synthetic response body with a duplicate key, one occurrence of which is Unicode-escaped.
    duplicate_key_body = (
        '{"data": [{"a": "1", "\\u0061": 1.5, "b": [[true], {"c": null}]}, {}]}'
    )
    responses = [
        reply(1, "sales", "2025-06-01", [], body=duplicate_key_body),
        reply(2, "sales", "2025-07-01", [{"a": 7}, {"a": ""}, [{"z": 1}]]),
        reply(3, "sales", "2025-08-01", [{"a": 7}], status=500),
    ]
    profile = feed_field_profile(spark, write_tables(tmp_path, api_replies=responses))
    assert collect_sorted_rows(profile.drop("feed", "club_id")) == [
        ("a", "number", 2, JUNE, JULY, 4),
        ("a", "string", 1, JULY, JULY, 4),
        ("b", "array", 1, JUNE, JUNE, 4),
        ("b[]", "array", 1, JUNE, JUNE, 4),
        ("b[]", "object", 1, JUNE, JUNE, 4),
        ("b[].c", "null", 1, JUNE, JUNE, 4),
        ("b[][]", "boolean", 1, JUNE, JUNE, 4),
    ]


@pytest.mark.parametrize("stray", ["", "7,"])
def test_response_body_must_be_single_json_value(spark, tmp_path, stray):
    valid_body = f'{{"Parameters": [{stray}{{"visit_id": "v"}}]}}'
    # Synthetic suffixes; all but the first deliberately make the JSON invalid.
    suffixes = [" \n", "}", "}<html>502", ',"x":1', "]}", ",{}", '],"x":[1', valid_body]
    responses = [
        reply(n, "visits", "2025-06-01", [], body=valid_body + s)
        for n, s in enumerate(suffixes)
    ]
    data_dir = write_tables(tmp_path, clubs=[club("A")], api_replies=responses)
    expected_gaps = [(n, "malformed") for n in range(1, len(suffixes))]
    assert (
        collect_sorted_rows(fetch_gaps(spark, data_dir), "reply_id", "reason")
        == expected_gaps
    )
    assert collect_sorted_rows(visits_extract(spark, data_dir), "visit_id") == [("v",)]


@pytest.mark.parametrize("stray", ["", "7,"])
def test_json_number_in_string_field_is_preserved_verbatim(spark, tmp_path, stray):
    number_like_fields = r'"name":":1.5,", "email":"a\":2.5}"'
    record = f'{{"phone": 79001234567.0, "sex":1E3, {number_like_fields}, "duration_min":1.5}}'
    response = reply(
        1, "visits", "2025-06-01", [], body=f'{{"Parameters": [{stray}{record}]}}'
    )
    data_dir = write_tables(tmp_path, clubs=[club("A")], api_replies=[response])
    actual = collect_sorted_rows(
        visits_extract(spark, data_dir), "phone", "sex", "name", "email", "duration_min"
    )
    assert actual == [("79001234567.0", "1E3", ":1.5,", 'a":2.5}', 1.5)]
