"""Audits of raw API responses: load completeness and field profiling."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillgate.operators.keys import flag_matches, skew_aware_join, union_all
from tillgate.operators.replies import FEEDS, REQUEST_KEY, explode_records, with_records
from tillgate.plans.sales.daily import sales_changes
from tillgate.plans.visits.daily import visit_changes
from tillgate.schemas import TABLES
from tillgate.session import run_concurrently
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.shipping import ship_package
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables

# Target table and document ID column for each feed.
_FEED_TARGETS = {
    "visits": ("total_visits", "visit_id"),
    "sales": ("bills", "sale_id"),
    "refunds": ("refunds", "refund_id"),
}
_DOCUMENT_KEY = ["feed", "booked_club_id", "document_id"]

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_VALUE_COUNTS_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "club_id": pa.string(),
        "day": pa.date32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "found": pa.int64(),
    }
)


def load_completeness_audit(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count landed documents by load status for each feed, club and day.

    A document is ``already_stored``, ``loaded`` by the loads due on ``run_date``, or ``missing``
    (rejected during cleaning, landed too late or outside the load window). The due loads are
    computed as a dry run. Missing documents are published as ``missing_documents``.
    """
    store = Store(spark, data_dir, store_dir)
    pending_visits, pending_sales = run_concurrently(
        spark,
        [
            partial(plan_fn, store, run_date)
            for plan_fn in (visit_changes, sales_changes)
        ],
    )
    due = {change.table: change.added for change in pending_visits + pending_sales}
    stored = {table: store.read_or_empty(table) for table, _ in _FEED_TARGETS.values()}

    landed = _count_landed_documents(store.read("api_replies"))
    flagged = flag_matches(
        flag_matches(landed, _ids(stored), "is_stored"), _ids(due), "is_due"
    )
    load_status = (
        when(col("document_id").isNull(), None)
        .when(col("is_stored"), "already_stored")
        .when(col("is_due"), "loaded")
        .otherwise("missing")
    )
    classified = materialize(flagged.withColumn("fate", load_status))
    missing = classified.where(col("fate") == "missing")
    store.publish("missing_documents", missing.select(*REQUEST_KEY, *_DOCUMENT_KEY[1:]))
    return classified.groupBy(*REQUEST_KEY).agg(
        F.sum("count").alias("records"),
        F.sum(when(isnull("fate"), col("count")).otherwise(0)).alias("without_id"),
        count("fate").alias("documents"),
        *(
            count_if(col("fate") == status).alias(status)
            for status in ("already_stored", "loaded", "missing")
        ),
    )


def feed_field_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile the fields each club's server sends, with their JSON types and date ranges.

    This exposes schema drift that the declared schemas drop or parse as null. A ``path`` joins keys
    with '.' and appends '[]' for array elements. ``records`` is the total for the feed and club.
    """
    ship_package(spark)
    replies = (
        Tables(spark, data_dir).read("api_replies").where(col("feed").isin(*FEEDS))
    )
    valid_body = when(isnotnull("records"), col("body")).alias("body")
    bodies = with_records(replies, "struct<unread: string>").select(
        *REQUEST_KEY, valid_body
    )
    field_stats = materialize(
        bodies.mapInArrow(_count_values, from_arrow_schema(_VALUE_COUNTS_SCHEMA))
        .groupBy("feed", "club_id", "path", "json_type")
        .agg(
            F.sum("found").alias("occurrences"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    join_keys = ["feed", "club_id"]
    is_record = isnull("path")
    totals = field_stats.where(is_record).select(
        *join_keys, col("occurrences").alias("records")
    )
    return skew_aware_join(field_stats.where(~is_record), totals, join_keys, "inner")


def _count_landed_documents(replies: DataFrame) -> DataFrame:
    """Return the record ``count`` per request and document."""
    ids = {feed: column for feed, (_, column) in _FEED_TARGETS.items()}
    record_type = (
        f"struct<{', '.join(f'{name}: string' for name in (*ids.values(), 'club_id'))}>"
    )
    record, feed = col("record"), col("feed")
    doc_id = coalesce(
        *(when(feed == name, record[column]) for name, column in ids.items())
    )
    booked_club_id = coalesce(when(feed == "refunds", record["club_id"]), "club_id")
    return (
        explode_records(replies.where(feed.isin(*FEEDS)), record_type)
        .where("is_record")
        .groupBy(
            *REQUEST_KEY,
            booked_club_id.alias("booked_club_id"),
            doc_id.alias("document_id"),
        )
        .count()
    )


def _ids(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        tables[table]
        .select(lit(feed), TABLES[table].club_column, id_col)
        .toDF(*_DOCUMENT_KEY)
        for feed, (table, id_col) in _FEED_TARGETS.items()
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count values by request, path and type. Spark has no built-in to traverse arbitrary JSON."""
    for batch in batches:
        counts: Counter[tuple] = Counter()
        for reply in batch.drop_null().to_pylist():
            envelope = json.loads(reply["body"], parse_int=float, strict=False)
            records = envelope["Parameters" if reply["feed"] == "visits" else "data"]
            request_key = tuple(reply[name] for name in REQUEST_KEY)
            counts.update(
                (*request_key, *field) for field in _walk_json_values(records)
            )
        rows = [
            dict(zip(_VALUE_COUNTS_SCHEMA.names, (*key, n)))
            for key, n in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _VALUE_COUNTS_SCHEMA)


def _walk_json_values(records: list) -> Iterator[tuple[str | None, str]]:
    """Yield the path and JSON type of each record and nested value. A record's path is None."""
    stack = [(None, record) for record in records if isinstance(record, dict)]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            prefix = "" if path is None else f"{path}."
            stack += [(prefix + key, member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
