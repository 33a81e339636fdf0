"""Nightly incremental load of sales and refunds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tillgate.operators import documents
from tillgate.operators.keys import filter_new_keys, union_all
from tillgate.operators.resume import days_due, get_sales_resume_points
from tillgate.plans.feeds.landing import (
    read_due_replies,
    find_reply_gaps,
    build_feed_load_label,
    build_idempotent_log_append,
)
from tillgate.schemas import RECORD_KEYS
from tillgate.settings import RUN_DATE
from tillgate.sources.id_index import read_stored_ids
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders

# Maps each feed to the table that holds its loaded documents.
_HEADER_TABLES = {"sales": "bills", "refunds": "refunds"}
_FEEDS = list(_HEADER_TABLES)


def sales_daily_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
    from_opening: bool = False,
) -> DataFrame:
    """Append each club's sales and refunds since its last stored payment to the five sales tables.

    Documents that are already stored are skipped. With ``from_opening``, a club with no payments
    yet has its full history backfilled. Failed and empty days are logged to
    ``troubled_sales_replies`` and documents without an ID to ``unidentified_documents``. Returns
    one row per appended document; these rows are also written to ``loaded_documents``.
    """
    store = Store(spark, data_dir, store_dir)
    label = build_feed_load_label(
        store, "all-sales" if from_opening else "sales", run_date, club
    )
    store.load(label, lambda: sales_changes(store, run_date, club, from_opening))
    return store.added_by(label, "loaded_documents")


def sales_changes(
    store: Store, run_date: date, club: str | None = None, from_opening: bool = False
) -> list[Change]:
    """Build the table changes for the daily sales load."""
    clubs = store.read("clubs", club)
    resume_points = get_sales_resume_points(
        store.last_days("payments"), clubs, from_opening
    )
    replies = read_due_replies(store, _FEEDS, days_due(resume_points, run_date))
    decoded_docs = materialize(documents.decode_documents(replies))
    new_docs = materialize(
        filter_new_documents(store, documents.get_latest_versions(decoded_docs), _FEEDS)
    )
    is_sale = col("feed") == "sales"
    rows_by_table = documents.build_sale_tables(new_docs.filter(is_sale)) | {
        "refunds": documents.extract_refund_lines(new_docs.filter(~is_sale)),
        "loaded_documents": documents.summarize_documents(
            new_docs.filter(is_sale | (size("items") > 0))
        ),
    }
    return [
        *(Change(name, df) for name, df in rows_by_table.items()),
        build_idempotent_log_append(
            store,
            "unidentified_documents",
            documents.unidentified_documents(decoded_docs),
        ),
        build_idempotent_log_append(
            store, "troubled_sales_replies", find_reply_gaps(decoded_docs)
        ),
    ]


def filter_new_documents(
    store: Store, batch: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """Filter a batch from the given feeds to the documents that are not yet stored."""
    join_keys = ["feed", "booked_club_id", "document_id"]
    stored_key_dfs = []
    for feed in feeds:
        table = _HEADER_TABLES[feed]
        batch_keys = (
            batch.filter(col("feed") == feed)
            .select(*join_keys[1:])
            .toDF(*RECORD_KEYS[table])
        )
        stored_key_dfs.append(
            read_stored_ids(store, table, batch_keys)
            .select(lit(feed), "*")
            .toDF(*join_keys)
        )
    return filter_new_keys(batch, union_all(stored_key_dfs), join_keys)
