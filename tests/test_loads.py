"""Loads can be interrupted, rerun and resumed without losing or duplicating rows."""

import pytest

from tests.rows import (
    append_rows,
    club,
    day,
    line,
    payment,
    product,
    raw_visit,
    reply,
    tenant_rule,
    sale_document,
    visit,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    collect_sorted_rows,
    stopped_at,
)
from tillgate.plans.reports.refresh import REPORT_TABLE, revenue_incremental_refresh
from tillgate.plans.reports.revenue import own_revenue_daily
from tillgate.plans.sales.catalog import products_upsert
from tillgate.plans.sales.daily import sales_daily_load
from tillgate.plans.sales.full_loads import bills_full_load, products_full_load
from tillgate.plans.sales.late import late_sales_catch_up
from tillgate.plans.upkeep import store_compaction
from tillgate.plans.visits.backfill import visits_backfill
from tillgate.plans.visits.merges import clients_merge, visits_upsert
from tillgate.sources.tables import Tables
from tillgate.statements import load_sql

pytestmark = pytest.mark.side_by_side

NEW_DOCUMENTS_CTE = f"WITH documents AS ({load_sql('new_documents')})"


def test_daily_load_recovers_interrupted_first_run_and_loads_new_sales(spark, tmp_path):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    first_sale = sale_document("s1", "2025-06-01T10:00:00", 10, 20)
    second_sale = sale_document("s2", "2025-06-02T10:00:00", 5)
    sale_without_id = sale_document(None, "2025-06-01T11:00:00", 1)
    append_rows(data_dir, "clubs", [club("A"), club("B")])
    append_rows(
        data_dir,
        "api_replies",
        [
            reply(1, "sales", "2025-06-01", [first_sale, sale_without_id]),
            reply(2, "sales", "2025-06-02", [first_sale, second_sale]),
            reply(3, "refunds", "2025-06-02", []),
            reply(4, "sales", "2025-06-02", [second_sale], club_id="B"),
        ],
    )
    with stopped_at(store_dir, "bill_lines"):
        sales_daily_load(
            spark, data_dir, store_dir=store_dir, run_date=day("2025-06-02")
        )
    loaded_df = sales_daily_load(
        spark, data_dir, store_dir=store_dir, run_date=day("2025-06-03"), club="A"
    )

    stored_tables = Tables(spark, store_dir)
    assert collect_sorted_rows(loaded_df, "club_id", "document_id") == [("A", "s2")]
    assert collect_sorted_rows(stored_tables.read("bill_lines"), "total_piece") == [
        (5,),
        (10,),
        (20,),
    ]
    assert collect_sorted_rows(
        stored_tables.read("troubled_sales_replies"), "reply_id", "reason"
    ) == [(3, "empty")]
    assert collect_sorted_rows(
        stored_tables.read("unidentified_documents"), "reply_id", "position"
    ) == [(1, 1)]


def test_initial_sales_load_can_start_from_opening_day(spark, tmp_path):
    early_reply = reply(
        1, "sales", "2024-01-01", [sale_document("s", "2024-01-01T10:00:00", 5)]
    )
    data_dir = write_tables(tmp_path, clubs=[club("A")], api_replies=[early_reply])
    assert collect_sorted_rows(
        sales_daily_load(spark, data_dir, from_opening=True), "document_id"
    ) == [("s",)]


def test_corrupt_table_is_not_treated_as_first_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")])
    # Simulate corruption with a file that is not valid Parquet.
    (data_dir / "payments.parquet" / "broken.parquet").write_text("no table")
    with pytest.raises(Exception, match="broken.parquet"):
        sales_daily_load(spark, data_dir, store_dir=tmp_path / "store")
    assert not (tmp_path / "store").exists()


def test_late_sales_are_stored_exactly_once(spark, messy, tmp_path):
    with stopped_at(tmp_path, "payments"):
        late_sales_catch_up(spark, messy, store_dir=tmp_path)
    late_sales_df = late_sales_catch_up(spark, messy, store_dir=tmp_path)
    expected_sql = load_sql("late_sales_catch_up")
    assert_matches_sql(late_sales_df, messy, expected_sql)
    all_bills_sql = f"FROM bills UNION ALL SELECT * EXCLUDE (feed_day, days_late) FROM ({expected_sql})"
    assert_matches_sql(Tables(spark, tmp_path).read("bills"), messy, all_bills_sql)


def test_upsert_interrupted_during_partition_overwrite_loses_no_rows(
    spark, messy, tmp_path
):
    with stopped_at(tmp_path, "total_visits", lose="month=2025-03/*"):
        visits_upsert(spark, messy, store_dir=tmp_path)
    merged_df = visits_upsert(spark, messy, store_dir=tmp_path).drop("action")
    assert_matches_sql(
        merged_df,
        messy,
        f"SELECT * EXCLUDE (action) FROM ({load_sql('visits_upsert')})",
    )


def test_upsert_moves_visit_between_partitions_without_rewriting_others(
    spark, tmp_path
):
    existing_visits = [
        visit("2025-01-10 10:00", visit_id="stays"),
        visit("2025-02-10 10:00", visit_id="moves"),
    ]
    data_dir = write_tables(
        tmp_path / "data", clubs=[club("A")], total_visits=existing_visits
    )
    store_dir = tmp_path / "store"
    visits_upsert(spark, data_dir, store_dir=store_dir)
    january_files = list_parquet_files(
        store_dir / "total_visits.parquet" / "month=2025-01"
    )

    corrected_visit = raw_visit("moves", "10.03.2025 10:00:00", "10.03.2025 10:30:00")
    stale_visit = raw_visit("stays", "10.01.2025 10:00:00", "10.01.2025 10:01:00")
    append_rows(
        data_dir,
        "api_replies",
        [
            reply(1, "visits", "2025-01-10", [stale_visit]),
            reply(2, "visits", "2025-03-10", [corrected_visit]),
        ],
    )
    merged_df = visits_upsert(
        spark, data_dir, store_dir=store_dir, landed_since=day("2025-03-01")
    )
    assert collect_sorted_rows(merged_df, "visit_id", "duration", "action") == [
        ("moves", 30, "replaced"),
        ("stays", 60, "kept"),
    ]
    assert (
        list_parquet_files(store_dir / "total_visits.parquet" / "month=2025-01")
        == january_files
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [(clients_merge, "current_clients"), (products_upsert, "current_products")],
)
def test_repeated_merge_writes_no_files(spark, messy, tmp_path, merge, table):
    merge(spark, messy, store_dir=tmp_path)
    files_before = list_parquet_files(tmp_path / f"{table}.parquet")
    merge(spark, messy, store_dir=tmp_path)
    assert (
        files_before
        and list_parquet_files(tmp_path / f"{table}.parquet") == files_before
    )


def test_products_upsert_replaces_row_with_newer_record(spark, tmp_path):
    products = [product("p1", "Old"), product("p2", "Other")]
    data_dir = write_tables(tmp_path / "data", clubs=[club("A")], products=products)
    store_dir = tmp_path / "store"
    products_upsert(spark, data_dir, store_dir=store_dir)
    sale = sale_document("s", "2025-03-01T10:00:00", 1, division="New")
    append_rows(data_dir, "api_replies", [reply(1, "sales", "2025-03-01", [sale])])
    products_upsert(spark, data_dir, store_dir=store_dir)
    catalog_df = Tables(spark, store_dir).read("current_products")
    assert collect_sorted_rows(catalog_df, "product_id", "division") == [
        ("p1", "New"),
        ("p2", "Other"),
    ]


def test_full_loads_keep_extra_product_fields_and_quarantine_sales_without_id(
    spark, tmp_path
):
    def make_sale(sale_id, timestamp, **extra_fields):
        return sale_document(
            sale_id,
            timestamp,
            products=[{"product": {"product_id": "p", **extra_fields}}],
        )

    sales = [
        make_sale("s1", "2025-06-01T10:00:00", unit="kg", colour="red"),
        make_sale("s2", "2025-06-01T11:00:00", unit="g"),
        make_sale(None, "2025-06-01T12:00:00", unit="t"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        api_replies=[reply(1, "sales", "2025-06-01", sales)],
    )
    products_full_load(spark, data_dir, store_dir=tmp_path)
    bills_full_load(spark, data_dir, store_dir=tmp_path)
    assert collect_sorted_rows(Tables(spark, tmp_path).read("products"), "extra") == [
        ('{"colour":"red","unit":"g"}',)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unidentified_sales.parquet"), "position"
    ) == [(2,)]


def test_refresh_rewrites_only_changed_club_month_partitions(spark, tmp_path):
    # Today's sale reassigns p1 to a tenant, emptying club A's January partition and changing March.
    reassigning_sale = sale_document("new", "2025-09-14T10:00:00", 7, division="Tenant")
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A"), club("B")],
        tenant_rules=[tenant_rule(1, "Tenant", "Кафе", 20)],
        products=[product("p1", "Baths"), product("p2", "Baths")],
        bill_lines=[
            line("s1", "2025-01-10", "p1", 10),
            line("s2", "2025-02-10", "p2", 20),
            line("s3", "2025-03-10", "p1", 30),
            line("s4", "2025-03-11", "p2", 40),
            line("s5", "2025-03-10", "p2", 50, club_id="B"),
        ],
        payments=[payment("s4", "2025-03-11", 40)],
    )
    store_dir = tmp_path / "store"
    report_path = store_dir / f"{REPORT_TABLE}.parquet"
    assert revenue_incremental_refresh(spark, data_dir, store_dir=store_dir).isEmpty()
    files_before = list_parquet_files(report_path)

    append_rows(
        data_dir, "api_replies", [reply(1, "sales", "2025-09-14", [reassigning_sale])]
    )
    changes_df = revenue_incremental_refresh(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_rows(
        changes_df, "date", "action", "old_month_net", "new_month_net"
    ) == [
        (day("2025-01-10"), "deleted", 10, None),
        (day("2025-03-10"), "deleted", 70, None),
        (day("2025-03-11"), "updated", 70, 40),
    ]
    files_after = list_parquet_files(report_path)
    unchanged_partitions = {
        file.parent.relative_to(report_path).as_posix()
        for file in files_before & files_after
    }
    assert unchanged_partitions == {"month=2025-02/club=A", "month=2025-03/club=B"}
    full_report_df = own_revenue_daily(spark, [store_dir, data_dir])
    assert collect_sorted_rows(
        spark.read.parquet(str(report_path)), *full_report_df.columns
    ) == collect_sorted_rows(full_report_df)

    assert revenue_incremental_refresh(spark, data_dir, store_dir=store_dir).isEmpty()
    assert list_parquet_files(report_path) == files_after


def test_refresh_after_compaction_detects_reverted_product_division(spark, tmp_path):
    def make_sale_reply(number: int, division: str) -> dict:
        document = sale_document(
            f"s{number}", f"2025-09-0{number}T10:00:00", 1, division=division
        )
        return reply(number, "sales", f"2025-09-0{number}", [document])

    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        products=[product("p1", "Baths"), product("p2", "Gym", "2025-09-01")],
        bill_lines=[line("s0", "2025-01-10", "p1", 10)],
        api_replies=[make_sale_reply(1, "Pool")],
    )
    revenue_incremental_refresh(spark, data_dir, store_dir=tmp_path)
    store_compaction(spark, data_dir, store_dir=tmp_path)
    append_rows(data_dir, "api_replies", [make_sale_reply(2, "Baths")])
    revenue_incremental_refresh(spark, data_dir, store_dir=tmp_path)
    report_df = spark.read.parquet(f"{tmp_path}/{REPORT_TABLE}.parquet")
    assert collect_sorted_rows(report_df, "category") == [("Baths",)] * 3
