"""Backfill the visit warehouse by exporting the full history and then cleaning it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillgate.functions.text import null_if_empty
from tillgate.operators import cleaning
from tillgate.operators.clients import extract_client_variants
from tillgate.operators.replies import decode_visits
from tillgate.operators.resume import (
    filter_replies_by_period,
    build_periods_through_yesterday,
)
from tillgate.plans.feeds.landing import find_reply_gaps
from tillgate.schemas import RAW_VISIT_COLUMNS, TEXT
from tillgate.session import run_concurrently
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables

_CLUB_DETAILS = ["dt_open", "time_open", "time_close", "region", "club_name"]


def visits_extract(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Export the raw landed visits, enriched with club details, to ``raw_visits.csv``.

    The export covers each club's opening date through yesterday and is the input for backfills on
    the same store. Missing days are written to ``raw_visits-gaps``. Any ``club`` or ``since``
    filter is added to the export's name, so that a backfill cannot mistake it for a full export.
    """
    store = Store(spark, data_dir, store_dir)
    clubs = store.read("clubs", club)
    periods = build_periods_through_yesterday(
        clubs, lit(since) if since else col("dt_open"), run_date
    )
    replies = filter_replies_by_period(
        store.read("api_replies", club), ["visits"], periods
    )
    decoded = materialize(decode_visits(replies))

    visits = (
        decoded.filter("is_record")
        .join(clubs, "club_id")
        .withColumn("club_id", col("stated_club_id"))
        .select(*RAW_VISIT_COLUMNS, *_CLUB_DETAILS)
    )
    normalized = visits.withColumns(
        {
            column: null_if_empty(column)
            for column, dtype in visits.dtypes
            if dtype == TEXT
        }
    )
    export_name = store.scoped(f"raw_visits-{since}" if since else "raw_visits", club)
    export, _ = run_concurrently(
        spark,
        [
            partial(store.export_csv, export_name, normalized),
            partial(store.publish, f"{export_name}-gaps", find_reply_gaps(decoded)),
        ],
    )
    return export


def visits_backfill(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Clean the visit export and overwrite the visit, client, club and quarantine tables.

    Removes test accounts, applies manual corrections and sets missed check-outs to closing time.
    The export is cleaned once for all four tables. Returns the stored visits.
    """
    store = Store(spark, data_dir, store_dir)
    cleaned = materialize(clean_export(store))
    visits = cleaning.filter_valid_visits(
        cleaning.reject_future_visits(cleaned, run_date)
    )
    run_concurrently(
        spark,
        [
            partial(
                store.rebuild, "total_visits", cleaning.to_warehouse_schema(visits)
            ),
            partial(_replace_clients, store, cleaned),
            partial(_replace_clubs, store, cleaned),
            partial(_replace_quarantine, store, cleaned, run_date),
        ],
    )
    return store.read("total_visits")


def clients_backfill(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """Overwrite the client table with the variants of client details found in the visit export."""
    store = Store(spark, data_dir, store_dir)
    return _replace_clients(store, clean_export(store))


def club_dimension(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """Overwrite the club dimension with the registry details of clubs that have a valid visit."""
    store = Store(spark, data_dir, store_dir)
    return _replace_clubs(store, clean_export(store))


def visit_rejects(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Quarantine the raw visits that a backfill rejects, so that staff can write corrections.

    The quarantine table stores the full rows; the returned DataFrame omits personal details.
    """
    store = Store(spark, data_dir, store_dir)
    return _replace_quarantine(store, clean_export(store), run_date).select(
        "visit_id",
        "club_id",
        "client_id",
        "visit_date",
        "date_of_arrival",
        "date_of_departure",
        "reason",
    )


def visit_repairs(
    spark: SparkSession, data_dir: Folders, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List the visits whose timestamps a backfill changes, with raw and cleaned values.

    ``corrected`` flags a manually set arrival and ``closed_out`` a departure set to closing time.
    """
    cleaned = cleaning.reject_future_visits(
        clean_export(Tables(spark, data_dir)), run_date
    )
    return (
        cleaning.filter_valid_visits(cleaned)
        .select(
            "club_id",
            "visit_id",
            "date_of_arrival",
            "date_of_departure",
            "duration_min",
            "dt_entry",
            "dt_exit",
            "duration",
            col("correction").isNotNull().alias("corrected"),
            cleaning.is_duration_outlier().alias("closed_out"),
        )
        .filter(col("corrected") | col("closed_out"))
    )


def clean_export(tables: Tables) -> DataFrame:
    """Return every row of the visit export with its cleaned timestamps or rejection reason."""
    raw_visits = tables.read("raw_visits")
    patches = tables.read_or_empty("visit_patches")
    if tables.require("raw_visits").endswith(".csv"):
        raw_visits = materialize(raw_visits)
    suspect_visits = materialize(cleaning.find_suspect_visits(raw_visits))
    return cleaning.clean_batch(
        raw_visits, tables.read("clubs"), patches, suspect_visits
    )


def _replace_clients(store: Store, cleaned: DataFrame) -> DataFrame:
    store.rebuild(
        "total_clients", extract_client_variants(cleaning.filter_valid_visits(cleaned))
    )
    return store.read("total_clients")


def _replace_clubs(store: Store, cleaned: DataFrame) -> DataFrame:
    visited_club_ids = (
        cleaning.filter_valid_visits(cleaned).select("club_id").distinct()
    )
    clubs = (
        store.read("clubs").join(visited_club_ids, "club_id", "semi").drop("utc_offset")
    )
    return store.publish(
        "total_clubs", clubs.withColumnsRenamed({"club_id": "id", "club_name": "name"})
    )


def _replace_quarantine(store: Store, cleaned: DataFrame, run_date: date) -> DataFrame:
    rejected_visits = cleaning.rejected(
        cleaning.reject_future_visits(cleaned, run_date)
    )
    return store.publish(
        "visit_rejects", rejected_visits.select(*RAW_VISIT_COLUMNS, "reason")
    )
