"""Test the standard and legacy reports against hand-calculated results for one club and month."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    client,
    club,
    day,
    line,
    product,
    refund_line,
    tenant_rule,
    visit,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    collect_sorted_rows,
    sample,
    fetch_sql_rows,
)
from tillgate.plans.reports import compat, revenue, weekly
from tillgate.sources.csv_files import write_csv
from tillgate.sources.tables import Tables
from tillgate.statements import load_sql

pytestmark = pytest.mark.side_by_side

OWN_REVENUE_COLUMNS = [
    "date",
    "with_refunds",
    "month_with_refunds",
    "sum_pay",
    "sum_pay_month",
]
TENANT_REVENUE_COLUMNS = [
    "date",
    "category",
    "sub_revenue",
    "sum_pay",
    "sub_revenue_month",
    "sum_pay_month",
]
WEEKLY_REPORT_COLUMNS = [
    "week",
    "total_revenue",
    "average_bill",
    "visits",
    "client_base",
    "client_growth",
    "hours",
    "hours_full",
    "hours_hourly",
    "hours_season",
    "tenant_turnover",
]


def june_date(day_of_month: int):
    return day(f"2025-06-{day_of_month:02}")


@pytest.fixture(scope="module")
def month(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("month"),
        clubs=[club("A")],
        tenant_rules=[
            tenant_rule(1, "Tenant One", "Кафе", 20),
            tenant_rule(2, "Tenant Two", "Массаж", 30),
        ],
        products=[
            product("p1", "Baths"),
            product("p2", "Kitchen Tenant One"),
            product("p3", "Бар"),
            product("p4", "Tenant Two"),
        ],
        bill_lines=[
            line("s1", "2025-06-02", "p1", 1000),
            line("s1", "2025-06-02", "p2", 500, 1),
            line("s2", "2025-06-02", "p3", 100),
            line("s2", "2025-06-02", "p4", 400, 1),
            line("s3", "2025-06-10", "p1", 2000),
            line("s4", "2025-06-19", "p1", 300),
            line("s4", "2025-06-19", "p1", 300, 1),
            line("s4", "2025-06-19", "p4", 1000, 2),
        ],
        refunds=[
            refund_line("r1", "2025-06-02", "p1", 100, total_payment_amount=150),
            refund_line(
                "r1", "2025-06-02", "p2", 50, total_payment_amount=150, line_no=1
            ),
            refund_line("r2", "2025-06-11", "p1", 200),
        ],
        total_visits=[
            visit("2025-06-02 10:00", 150),
            visit("2025-06-02 18:00", 360, nomenklature_name="ПОЛНЫЙ ДЕНЬ"),
            visit("2025-06-10 06:00", 1000, nomenklature_name="Абонемент"),
            visit("2025-06-19 23:00", 179, "c6"),
        ],
        total_clients=[client("c1", "2025-06-02"), client("c6", "2025-06-19")],
    )


def test_own_revenue(spark, month):
    assert collect_sorted_rows(
        revenue.own_revenue_daily(spark, month), *OWN_REVENUE_COLUMNS
    ) == [
        (june_date(2), 900, 3300, 1000, 3600),
        (june_date(10), 2000, 3300, 2000, 3600),
        (june_date(11), -200, 3300, 0, 3600),
        (june_date(19), 600, 3300, 600, 3600),
    ]


def test_legacy_own_revenue_drops_line_and_refund(spark, month):
    assert collect_sorted_rows(
        compat.own_revenue_daily_compat(spark, month), *OWN_REVENUE_COLUMNS
    ) == [
        (june_date(2), 850, 3150, 1000, 3300),
        (june_date(10), 2000, 3300, 2000, 3300),
        (june_date(19), 300, 3300, 300, 3300),
    ]


def test_tenant_revenue(spark, month):
    assert collect_sorted_rows(
        revenue.tenant_revenue_daily(spark, month), *TENANT_REVENUE_COLUMNS
    ) == [
        (june_date(2), "Кафе", 110, 550, 110, 550),
        (june_date(2), "Массаж", 120, 400, 420, 1400),
        (june_date(19), "Массаж", 300, 1000, 420, 1400),
    ]


def test_legacy_tenant_revenue_subtracts_refund_total_instead_of_line_amount(
    spark, month
):
    report_rows = collect_sorted_rows(
        compat.tenant_revenue_daily_compat(spark, month), *TENANT_REVENUE_COLUMNS
    )
    assert report_rows[0] == (june_date(2), "Кафе", 90, 450, 90, 450)


def test_scorecard(spark, month):
    assert collect_sorted_rows(
        weekly.weekly_scorecard(spark, month), *WEEKLY_REPORT_COLUMNS
    ) == [
        (june_date(2), 1130, 565, 2, 1, 1, 8, 6, 2, 0, 950),
        (june_date(9), 1800, 1800, 1, 1, 0, 16, 0, 0, 16, 0),
        (june_date(16), 900, 900, 1, 2, 1, 2, 0, 2, 0, 1000),
    ]


def test_legacy_scorecard_zeroes_week_without_new_clients_or_tenant_sales(spark, month):
    assert collect_sorted_rows(
        compat.weekly_scorecard_compat(spark, month), *WEEKLY_REPORT_COLUMNS
    ) == [
        (june_date(2), 1060, 530, 2, 2, 0, 8, 6, 2, 0, 850),
        (june_date(9), 0, 0, 0, 0, 0, 16, 0, 0, 16, 0),
        (june_date(16), 600, 600, 1, 3, 0, 2, 0, 2, 0, 0),
    ]


def test_scorecard_matrix_pivots_weeks_and_applies_custom_labels(
    spark, month, tmp_path
):
    labels = {"week_label": "Неделя", "total_revenue": 'Выручка, "всего"'}
    weekly.scorecard_matrix(
        spark, month, store_dir=tmp_path, labels=labels, categories={"spa": "Массаж"}
    )

    [csv_path] = (tmp_path / "scorecard_sheets" / "club_id=A").glob("*.csv")
    csv_rows = list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines()))
    assert csv_rows[0] == [
        "Неделя",
        "2025-06-02/2025-06-08",
        "2025-06-09/2025-06-15",
        "2025-06-16/2025-06-22",
    ]
    assert csv_rows[1] == [
        'Выручка, "всего"',
        "1130.000000",
        "1800.000000",
        "900.000000",
    ]
    assert csv_rows[-2] == ["turnover_spa", "400.00", "0.00", "1000.00"]


def test_every_sale_and_refund_is_in_exactly_one_report(spark, messy):
    own_total = (
        revenue.own_revenue_daily(spark, messy).agg(F.sum("with_refunds")).first()[0]
    )
    tenant_total = (
        revenue.tenant_revenue_daily(spark, messy).agg(F.sum("sum_pay")).first()[0]
    )
    net_total_sql = f"SELECT sum(sold - returned) FROM ({load_sql('money_movements')})"
    assert [(own_total + tenant_total,)] == fetch_sql_rows(messy, net_total_sql)


def test_publish_overwrites_report_and_preserves_sort_order(spark, month, tmp_path):
    revenue.own_revenue_daily(spark, month, store_dir=tmp_path)
    revenue.own_revenue_daily(spark, sample("sf0.001"), store_dir=tmp_path)
    parts = [
        pq.read_table(file)
        for file in sorted(list_parquet_files(tmp_path / "own_revenue.parquet"))
    ]
    keys = [
        (row["club_id"], row["date"], row["category"])
        for part in parts
        for row in part.to_pylist()
    ]
    assert keys == sorted(keys)
    assert "A" not in {key[0] for key in keys}


def test_single_club_report_is_published_to_separate_path(spark, messy, tmp_path):
    scorecard_df = weekly.weekly_scorecard(
        spark, messy, store_dir=tmp_path, club='Спорт "B", юг'
    )
    assert_matches_sql(
        scorecard_df,
        messy,
        f"FROM ({load_sql('weekly_scorecard')}) WHERE club_id = 'B'",
    )
    assert [path.name for path in tmp_path.glob("*.parquet")] == ["scorecard-B.parquet"]


def test_unknown_club_raises_value_error(spark, messy):
    with pytest.raises(ValueError, match="nowhere"):
        revenue.own_revenue_daily(spark, messy, club="nowhere")


def test_conflicting_revenue_share_rules_are_reported(spark, messy, tmp_path, caplog):
    revenue.tenant_revenue_daily(spark, messy, store_dir=tmp_path)
    conflicts_df = spark.read.parquet(f"{tmp_path}/share_conflicts.parquet")
    assert collect_sorted_rows(conflicts_df, "club_id", "rule_order") == [
        ("A", 1),
        ("A", 4),
    ]
    assert "disagree" in caplog.text


@pytest.mark.parametrize(
    "report", [revenue.own_revenue_daily, compat.tenant_revenue_daily_compat]
)
def test_reports_support_csv_input(spark, messy, tmp_path, report):
    for table_name in ("bills", "bill_lines", "refunds", "products", "tenant_rules"):
        write_csv(Tables(spark, messy).read(table_name), f"{tmp_path}/{table_name}.csv")
    assert_matches_sql(report(spark, tmp_path), messy, load_sql(report.__name__))


def test_large_rule_set_matches_each_pattern_to_its_division(spark, tmp_path):
    indices = range(400)
    data_dir = write_tables(
        tmp_path,
        tenant_rules=[
            tenant_rule(n, f"^stall {n}$", f"tenant {n}", 10) for n in indices
        ],
        products=[product(f"p{n}", f"stall {n}") for n in indices],
        bill_lines=[line("s", None, f"p{n}", 1, n) for n in indices],
    )
    lines_df = revenue.attributed_lines(spark, data_dir)
    assert collect_sorted_rows(lines_df, "line_no", "category") == [
        (n, f"tenant {n}") for n in indices
    ]


def test_tenant_statements_overwrite_only_their_month(spark, month, tmp_path):
    may_dir = write_tables(
        tmp_path / "may",
        products=[product("p", "Бар")],
        bill_lines=[line("s", "2025-05-05", "p", 10)],
    )
    for data_dir in (month, may_dir, month):
        revenue.tenant_monthly_statement(spark, data_dir, store_dir=tmp_path)
    statements_df = spark.read.parquet(f"{tmp_path}/tenant_statements.parquet")
    assert collect_sorted_rows(
        statements_df, "month", "category", "commission", "payout"
    ) == [
        (day("2025-05-01"), "Кафе", 10, 0),
        (june_date(1), "Кафе", 110, 440),
        (june_date(1), "Массаж", 420, 980),
    ]
