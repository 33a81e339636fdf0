"""Upserts that complement the append-only loads: late-arriving visits and current client rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillgate.operators import cleaning
from tillgate.operators.clients import extract_client_variants, current_clients
from tillgate.operators.keys import (
    flag_matches,
    keep_max_per_key,
    skew_aware_join,
    find_existing_keys,
)
from tillgate.operators.replies import decode_visits
from tillgate.plans.feeds.landing import read_all_replies, build_feed_load_label
from tillgate.plans.visits.backfill import clean_export
from tillgate.plans.visits.daily import STORED_VISIT_KEY
from tillgate.schemas import RAW_VISIT_COLUMNS, TABLES
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders


def visits_upsert(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    landed_since: date | None = None,
) -> DataFrame:
    """Upsert the latest landed version of every visit into the visit table.

    If ``landed_since`` is set, older replies are skipped. Only partitions that contain a
    superseded row are rewritten. Returns the full table with an ``action`` column set to
    'inserted', 'replaced' or 'kept'.
    """
    store = Store(spark, data_dir, store_dir)
    replies = read_all_replies(store, "visits", run_date, landed_since)
    records = decode_visits(replies).filter(col("visit_id").isNotNull())
    version_columns = ["reply_id", "position"]
    latest = keep_max_per_key(
        records.select(*RAW_VISIT_COLUMNS, *version_columns),
        cleaning.VISIT_KEY,
        version_columns,
    )
    cleaned = cleaning.clean_batch(materialize(latest), store.read("clubs"))
    valid_visits = cleaning.filter_valid_visits(
        cleaning.reject_future_visits(cleaned, run_date)
    )
    incoming = materialize(cleaning.to_warehouse_schema(valid_visits))
    existing_keys = materialize(
        find_existing_keys(
            incoming, store.read_or_empty("total_visits"), STORED_VISIT_KEY
        )
    )

    load_label = build_feed_load_label(
        store, f"late-visits-{landed_since or 'ever'}", run_date, corrects=True
    )
    store.load(
        load_label, lambda: [Change("total_visits", incoming, removed=existing_keys)]
    )

    columns = TABLES["total_visits"].columns
    unchanged = skew_aware_join(
        store.read("total_visits"), incoming, STORED_VISIT_KEY, "anti"
    )
    upserted = flag_matches(incoming, existing_keys, "was_stored")
    action = when(col("was_stored"), "replaced").otherwise("inserted")
    return unchanged.select(*columns, lit("kept").alias("action")).unionByName(
        upserted.select(*columns, action.alias("action"))
    )


def clients_merge(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """Upsert one row per client into ``current_clients`` from the stored and exported variants.

    Details come from the latest variant, while ``first_contact`` is the earliest across variants.
    """
    store = Store(spark, data_dir, store_dir)
    backfilled = extract_client_variants(
        cleaning.filter_valid_visits(clean_export(store))
    )
    store.upsert(
        "current_clients",
        current_clients(store.read("total_clients"), backfilled),
        ["client_id"],
    )
    return store.read("current_clients")
