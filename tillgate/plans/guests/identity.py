"""Identity resolution and change history for client records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    substring,
)

from tillgate.functions.text import normalize_email, normalize_name, normalize_phone
from tillgate.operators.clients import fill_contact_defaults
from tillgate.operators.components import connected_components
from tillgate.operators.keys import keep_max_per_key, skew_aware_join, union_all
from tillgate.operators.pairs import salted_join
from tillgate.operators.spelling import find_fuzzy_matches
from tillgate.sources.scratch import materialize
from tillgate.sources.tables import Folders, Tables

_TRACKED_COLUMNS = ["surname", "phone", "email"]

# Columns that must match exactly for two client records to be duplicate candidates.
_BLOCKING_KEY = ["name", "born"]


def client_detail_changes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build a change log of each client's surname, phone and email from stored record versions.

    Only one version is kept per client and day, which bounds the size of each window partition.
    """
    clients = fill_contact_defaults(Tables(spark, data_dir).read("total_clients"))
    key = ["client_id", "first_contact"]
    versions = keep_max_per_key(
        clients.select(*key, *_TRACKED_COLUMNS), key, _TRACKED_COLUMNS
    )
    window = Window.partitionBy("client_id").orderBy("first_contact")
    comparisons = (
        struct(
            lit(name).alias("field"),
            col("before")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in _TRACKED_COLUMNS
    )
    return (
        versions.withColumn("before", lag(struct(*_TRACKED_COLUMNS)).over(window))
        .select(
            "client_id",
            col("first_contact").alias("changed_on"),
            inline(array(*comparisons)),
        )
        .filter(col("old_value") != col("new_value"))
    )


def duplicate_client_candidates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find client pairs with the same first name and birth date, and surnames within two edits.

    Duplicates inflate the new client count. Distinct surnames are matched before joining back to
    client records, so common names with a placeholder birth date cost no extra comparisons.
    """
    records = materialize(
        _prepare_match_records(Tables(spark, data_dir).read("total_clients"))
    )
    matches = materialize(_match_surnames(records))

    def join_clients(side: str) -> DataFrame:
        join_keys = [*_BLOCKING_KEY, f"text_{side}"]
        return skew_aware_join(
            records.toDF(*join_keys, side), matches, join_keys, "inner"
        )

    return (
        salted_join(
            join_clients("a"), join_clients("b"), matches.columns, col("holders")
        )
        .filter(col("a") != col("b"))
        .groupBy(
            least("a", "b").alias("client_a"), greatest("a", "b").alias("client_b")
        )
        .agg(F.min("edits").alias("edits"))
    )


def _prepare_match_records(clients: DataFrame) -> DataFrame:
    normalized = clients.select(
        normalize_name("name").alias("name"),
        substring("dt_birth", 1, len("dd.MM.yyyy")).alias("born"),
        normalize_name("surname").alias("surname"),
        "client_id",
    )
    is_complete = (col("name") != "") & (col("born") != "") & (col("surname") != "")
    return normalized.filter(is_complete).distinct()


def _match_surnames(records: DataFrame) -> DataFrame:
    """Find fuzzy and exact surname matches per block. ``holders`` counts clients for ``text_a``."""
    surnames = materialize(
        records.groupBy(*_BLOCKING_KEY, "surname").agg(count("*").alias("holders"))
    )
    multi_surname_blocks = (
        surnames.groupBy(*_BLOCKING_KEY).count().filter(col("count") > 1)
    )
    candidates = skew_aware_join(surnames, multi_surname_blocks, _BLOCKING_KEY, "semi")
    fuzzy = find_fuzzy_matches(candidates, _BLOCKING_KEY, "surname")

    counts = surnames.withColumnRenamed("surname", "text_a")
    self_match_cols = {"text_b": col("text_a"), "edits": lit(0)}
    exact = counts.filter(col("holders") > 1).withColumns(self_match_cols)
    return union_all(
        [skew_aware_join(fuzzy, counts, [*_BLOCKING_KEY, "text_a"], "inner"), exact]
    )


def client_households(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group clients into households linked, directly or transitively, by phone or email."""
    clients = Tables(spark, data_dir).read("total_clients")
    contact = explode(array(normalize_phone("phone"), normalize_email("email"))).alias(
        "contact"
    )
    contacts = materialize(
        clients.select(col("client_id").alias("a"), contact).dropna().distinct()
    )

    # Linking clients to the lowest ID per contact gives the same components as linking all pairs.
    contact_roots = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        contacts, contact_roots.filter(col("holders") > 1), ["contact"], "inner"
    )
    members = connected_components(edges.select("a", "b").filter(col("a") != col("b")))
    households = skew_aware_join(
        members, members.groupBy("root").count(), ["root"], "inner"
    )

    client_ids = clients.select("client_id").distinct()
    return skew_aware_join(
        client_ids, households.withColumnRenamed("node", "client_id"), ["client_id"]
    ).select(
        "client_id",
        coalesce("root", "client_id").alias("household_id"),
        coalesce("count", lit(1)).alias("household_size"),
    )
