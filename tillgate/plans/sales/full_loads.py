"""Full reloads of each sales table from opening day into a CSV directory in the store.

Documents that a club sent more than once are deduplicated to the latest version. Downstream jobs
read the CSV directory or, if the store has a Parquet table of the same name, that table, which is
rebuilt from the CSV. A reload of one ``club`` writes to a separate directory and replaces only that
club's rows in the shared table. Products are not scoped to a club, so it only appends new ones.
"""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.operators import documents
from tillgate.plans.feeds.landing import read_all_replies
from tillgate.plans.sales.reload import filter_new_products
from tillgate.session import run_concurrently
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store, build_load_label
from tillgate.sources.tables import Folder, Folders, Tables

_HEADER_COLUMNS = [
    "sale_id",
    "client_id",
    "dt",
    "total_discount",
    "total_payment_amount",
]


def bills_full_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Reload all sale headers. Sales without an ID are written to ``unidentified_sales``."""
    store = Store(spark, data_dir, store_dir)
    replies = read_all_replies(store, "sales", run_date, club=club)
    decoded_docs = materialize(
        documents.decode_documents(replies).drop("items", "payments")
    )
    bills = documents.bills(
        documents.get_latest_versions(decoded_docs, *_HEADER_COLUMNS)
    )
    unidentified_sales = documents.unidentified_documents(decoded_docs)
    stored_bills, _ = run_concurrently(
        spark,
        [
            partial(_replace, store, "bills", bills, club),
            partial(
                store.publish,
                store.scoped("unidentified_sales", club),
                unidentified_sales,
            ),
        ],
    )
    return stored_bills


def bill_lines_full_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Reload the lines of every sale, numbered from 0 to keep identical lines distinct."""
    store = Store(spark, data_dir, store_dir)
    sales = _read_all_documents(
        store, "sales", run_date, club, "sale_id", "dt", "items"
    )
    return _replace(store, "bill_lines", documents.extract_sale_lines(sales), club)


def payments_full_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Reload the payments of every sale, each with its own timestamp and type."""
    store = Store(spark, data_dir, store_dir)
    sales = _read_all_documents(store, "sales", run_date, club, "sale_id", "payments")
    return _replace(store, "payments", documents.payments(sales), club)


def products_full_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Rebuild the catalog from the products nested in sale documents, one row per variant.

    Additional product fields are written to the ``extra`` column, which is dropped from the result.
    """
    store = Store(spark, data_dir, store_dir)
    return _replace(
        store, "products", read_sold_products(store, run_date, club), club
    ).drop("extra")


def refunds_full_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Reload all refund lines, denormalized with their refund's header fields."""
    store = Store(spark, data_dir, store_dir)
    refunds = _read_all_documents(
        store, "refunds", run_date, club, *_HEADER_COLUMNS, "booked_club_id", "items"
    )
    return _replace(store, "refunds", documents.extract_refund_lines(refunds), club)


def read_sold_products(
    tables: Tables, run_date: date, club: str | None = None
) -> DataFrame:
    """Read the product variants from all landed sales."""
    return documents.build_product_catalog(
        _read_all_documents(tables, "sales", run_date, club, "dt", "items")
    )


def _read_all_documents(
    tables: Tables, feed: str, run_date: date, club: str | None, *columns: str
) -> DataFrame:
    decoded_docs = documents.decode_documents(
        read_all_replies(tables, feed, run_date, club=club)
    )
    return documents.get_latest_versions(decoded_docs, *columns)


def _replace(store: Store, name: str, rows: DataFrame, club: str | None) -> DataFrame:
    exported_rows = store.export_csv(store.scoped(name, club), rows)
    if club is None:
        if store.holds(name):
            store.rebuild(name, exported_rows)
        return exported_rows

    if name == "products":
        change = Change(name, filter_new_products(store, exported_rows))
    else:
        # Exclude refunds that this club's server books to another club; they belong to that club.
        club_rows = exported_rows.filter(col("club_id") == store.club_id(club))
        change = Change(name, club_rows, store.read("clubs", club).select("club_id"))
    store.load(build_load_label("reload", uuid4().hex), lambda: [change])
    return exported_rows
