"""Client journey analytics: sessions, club transitions, retention, conversion and demographics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    months_between,
    struct,
    when,
)

from tillgate.functions.dates import (
    completed_years,
    truncate_to_date,
    duration_minutes,
    truncate_to_hour,
    truncate_to_month,
    parse_birth_date,
)
from tillgate.functions.text import null_if_empty, coalesce_text
from tillgate.functions.tickets import is_season_pass
from tillgate.operators.clients import get_first_contacts
from tillgate.operators.intervals import merge_intervals
from tillgate.operators.keys import keep_max_per_key, skew_aware_join
from tillgate.operators.sequences import with_previous
from tillgate.settings import UNKNOWN
from tillgate.sources.tables import Folders, Tables

# Inclusive lower and upper bounds of each age band.
_AGE_BANDS = [(0, 17), (18, 29), (30, 44), (45, 59), (60, 110)]


def client_stays(
    spark: SparkSession, data_dir: Folders, *, break_minutes: int = 30
) -> DataFrame:
    """Sessionize visits per client and club, merging overlaps and gaps within ``break_minutes``."""
    partition_cols = ["id_club", "id_client"]
    visits = (
        read_identified_visits(Tables(spark, data_dir))
        .filter(col("dt_exit") > col("dt_entry"))
        .select(
            *partition_cols,
            col("dt_entry").alias("stay_start"),
            col("dt_exit").alias("stay_end"),
        )
        .distinct()
        .withColumn("visits", lit(1))
    )
    sessions = merge_intervals(
        visits,
        partition_cols,
        "stay_start",
        "stay_end",
        timedelta(minutes=break_minutes),
    )
    return sessions.withColumn("minutes", duration_minutes("stay_start", "stay_end"))


def club_switches(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count club transitions between a client's consecutive visits, including same-club returns."""
    order_cols = ["dt_entry", "id_club"]
    entries = (
        read_identified_visits(Tables(spark, data_dir))
        .select("id_client", *order_cols)
        .distinct()
    )
    days_between = datediff(
        truncate_to_date("dt_entry"), truncate_to_date("previous.dt_entry")
    )
    return (
        with_previous(
            entries,
            ["id_client"],
            order_cols,
            truncate_to_hour("dt_entry"),
            carry=order_cols,
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.id_club").alias("from_club"), col("id_club").alias("to_club")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("id_client").alias("client_count"),
            avg(days_between).alias("mean_days"),
        )
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_club"))
        )
    )


def cohort_retention(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute monthly retention by first-contact cohort, counting visits to any club."""
    tables = Tables(spark, data_dir)
    contacts = get_first_contacts(tables.read("total_clients"))
    cohorts = contacts.select(
        "id_client", truncate_to_month("first_contact").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    active_months = (
        read_identified_visits(tables)
        .select("id_client", truncate_to_month("dt_entry").alias("month"))
        .distinct()
    )
    return (
        skew_aware_join(active_months, cohorts, ["id_client"], "inner")
        .filter(col("month") >= col("cohort"))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_clients"))
        .join(cohort_sizes, "cohort")
        .select("cohort", "months_since", "cohort_size", "active_clients")
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def season_pass_conversion(
    spark: SparkSession, data_dir: Folders, *, within_days: int = 90
) -> DataFrame:
    """Compute the conversion funnel from first single ticket to return visit to season pass.

    Clients are attributed to the club and month of their first visit, wherever they return.
    Visits are pre-aggregated per client and day to limit skew from the shared walk-in client ID.
    """
    client_days = (
        read_identified_visits(Tables(spark, data_dir))
        .groupBy("id_client", truncate_to_date("dt_entry").alias("date"))
        .agg(
            F.min(struct("dt_entry", "id_club")).alias("earliest"),
            F.max("dt_entry").alias("latest"),
            F.min(when(is_season_pass(), col("dt_entry"))).alias("on_pass"),
        )
    )
    first_entry = col("first.dt_entry")
    funnel_clients = (
        client_days.withColumn(
            "first", F.min("earliest").over(Window.partitionBy("id_client"))
        )
        .filter(datediff("date", truncate_to_date(first_entry)) <= within_days)
        .groupBy("id_client", "first")
        .agg(F.max("latest").alias("latest"), F.min("on_pass").alias("on_pass"))
        .filter(~col("on_pass").eqNullSafe(first_entry))
    )
    return funnel_clients.groupBy(
        "first.id_club", truncate_to_month(first_entry).alias("month")
    ).agg(
        count("*").alias("starters"),
        count_if(col("latest") > first_entry).alias("returned"),
        count("on_pass").alias("converted"),
        avg(datediff(truncate_to_date("on_pass"), truncate_to_date(first_entry))).alias(
            "mean_days_to_pass"
        ),
    )


def visitor_demographics(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate each club's visits by client sex and age band as of the visit date."""
    tables = Tables(spark, data_dir)
    order_cols = ["first_contact", "dt_birth", "sex"]
    latest_clients = keep_max_per_key(
        tables.read("total_clients").select("client_id", *order_cols),
        ["client_id"],
        order_cols,
    )
    demographics = latest_clients.select(
        col("client_id").alias("id_client"),
        parse_birth_date("dt_birth").alias("born"),
        "sex",
    )
    age = col("age")
    bands = (when(age.between(low, high), f"{low}-{high}") for low, high in _AGE_BANDS)
    return (
        skew_aware_join(tables.read("total_visits"), demographics, ["id_client"])
        .withColumn("age", completed_years("born", truncate_to_date("dt_entry")))
        .groupBy(
            "id_club",
            coalesce_text(null_if_empty("sex"), UNKNOWN).alias("sex"),
            coalesce(*bands, lit(UNKNOWN)).alias("age_band"),
        )
        .agg(
            count("*").alias("visits"),
            count_distinct("id_client").alias("client_count"),
            F.sum("duration").alias("minutes"),
        )
    )


def read_identified_visits(tables: Tables) -> DataFrame:
    """Read stored visits with a non-null client ID."""
    return tables.read("total_visits").filter(col("id_client").isNotNull())
