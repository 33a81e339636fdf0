"""Build the client dimension, which has one row per variant of a client's details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillgate.operators.keys import skew_aware_join, filter_new_keys, union_all
from tillgate.schemas import CLIENT_DETAILS

# Composite key for matching existing clients. Changes to other columns are not detected.
_IDENTITY_COLUMNS = ["client_id", "surname", "phone"]


def fill_contact_defaults(clients: DataFrame) -> DataFrame:
    return clients.fillna("", ["dt_birth", "email", "phone"])


def extract_client_variants(visits: DataFrame) -> DataFrame:
    """Extract client variants per club from cleaned visits, with their first booking date."""
    clients = visits.filter(col("client_id").isNotNull()).withColumnsRenamed(
        {"patronymic": "middle_name", "birthday": "dt_birth"}
    )
    return (
        fill_contact_defaults(clients)
        .groupBy("club_id", "client_id", *CLIENT_DETAILS)
        .agg(F.min("visit_day").alias("first_contact"))
        .drop("club_id")
    )


def new_clients(variants: DataFrame, existing: DataFrame) -> DataFrame:
    """Return all distinct variants of clients with a new id, surname and phone combination."""
    new_keys = filter_new_keys(
        variants.select(*_IDENTITY_COLUMNS),
        fill_contact_defaults(existing),
        _IDENTITY_COLUMNS,
    )
    return skew_aware_join(
        variants.distinct(),
        new_keys.select("client_id").distinct(),
        ["client_id"],
        "semi",
    )


def get_first_contacts(clients: DataFrame) -> DataFrame:
    """Return the earliest ``first_contact`` across all clubs for each ``id_client``."""
    return clients.groupBy(col("client_id").alias("id_client")).agg(
        F.min("first_contact").alias("first_contact")
    )


def current_clients(existing: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Return one row per client with their latest details, earliest contact and data source."""
    combined = union_all(
        [
            existing.withColumn("origin", lit("stored")),
            backfilled.withColumn("origin", lit("backfill")),
        ]
    )
    origin = when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise("both")
    aggregates = [F.min("first_contact").alias("first_contact"), origin.alias("origin")]
    return (
        fill_contact_defaults(combined)
        .groupBy("client_id", *CLIENT_DETAILS)
        .agg(*aggregates, F.max("first_contact").alias("newest"))
        .groupBy("client_id")
        .agg(
            *aggregates,
            F.max(struct("newest", *CLIENT_DETAILS)).alias("card"),
            count("*").alias("variants"),
        )
        .select("client_id", "card.*", "first_contact", "variants", "origin")
        .drop("newest")
    )
