"""Tests that loads detect stored IDs of any age while scanning only candidate month partitions."""

from datetime import date

import pytest

from tests.rows import (
    append_rows,
    bill,
    club,
    payment,
    raw_visit,
    reply,
    sale_document,
    visit,
    write_tables,
)
from tests.support import list_parquet_files, collect_sorted_rows
from tillgate.plans.sales.daily import sales_daily_load
from tillgate.sources.id_index import read_stored_ids
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Tables

pytestmark = pytest.mark.side_by_side


def monthly_bills(prefix: str, months) -> list[dict]:
    return [bill(f"{prefix}{month}", f"2025-{month:02}-10", 1) for month in months]


def test_index_stays_consistent_after_appends_and_rebuilds(spark, tmp_path):
    store = Store(spark, [], tmp_path)
    index_path = tmp_path / "bills_ids.parquet"

    def create_bills_df(prefix: str, months, *extra_bills: dict):
        data_dir = write_tables(
            tmp_path / prefix, bills=[*monthly_bills(prefix, months), *extra_bills]
        )
        return Tables(spark, data_dir).read("bills")

    def get_scanned_ids(sale_id: str) -> list[str]:
        lookup_df = spark.sql("SELECT 'A' AS club_id, ? AS sale_id", [sale_id])
        return [
            stored_id
            for (stored_id,) in collect_sorted_rows(
                read_stored_ids(store, "bills", lookup_df), "sale_id"
            )
        ]

    store.rebuild("bills", create_bills_df("a", range(1, 6), bill("undated", None, 1)))
    assert [get_scanned_ids(sale_id) for sale_id in ("a2", "undated", "other")] == [
        ["a2"],
        ["undated"],
        [],
    ]

    initial_files = list_parquet_files(index_path)
    store.load("one-month", lambda: [Change("bills", create_bills_df("b", [6]))])
    assert (
        get_scanned_ids("a2") == ["a2", "b6"]
        and list_parquet_files(index_path) == initial_files
    )
    store.load(
        "many-months", lambda: [Change("bills", create_bills_df("c", [1, 7, 8]))]
    )
    assert (
        get_scanned_ids("c1") == ["a1", "c1"]
        and list_parquet_files(index_path) > initial_files
    )
    assert store.read("bills_ids").count() == 10

    store.rebuild("bills", create_bills_df("d", [9]))
    assert get_scanned_ids("d9") == ["d9"]


def test_sales_load_skips_existing_sale_without_scanning_unrelated_partitions(
    spark, tmp_path
):
    sale_documents = [
        sale_document(sale_id, "2025-09-14T10:00:00", 5) for sale_id in ("s2", "new")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        bills=monthly_bills("s", range(1, 7)),
        payments=[payment("s6", "2025-09-12", 1)],
    )
    store = Store(spark, data_dir, tmp_path)
    store.rebuild("bills", store.read("bills"))
    sales_daily_load(spark, data_dir, store_dir=tmp_path, run_date=date(2025, 9, 14))
    for file in list_parquet_files(tmp_path / "bills.parquet" / "month=2025-04"):
        # Corrupt this partition so that the load fails if it is scanned.
        file.write_bytes(b"not Parquet")

    append_rows(
        data_dir, "api_replies", [reply(1, "sales", "2025-09-14", sale_documents)]
    )
    assert collect_sorted_rows(
        sales_daily_load(spark, data_dir, store_dir=tmp_path), "document_id"
    ) == [("new",)]
