"""Guest spend per visit and RFM scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from tillgate.functions.dates import truncate_to_date, start_of_day
from tillgate.functions.money import net_of_refunds, zero_if_null, total
from tillgate.operators.intervals import join_latest_covering_interval
from tillgate.operators.keys import union_all
from tillgate.operators.ranks import with_quantile_scores
from tillgate.plans.guests.journeys import read_identified_visits
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.tables import Folders, Tables


def spend_per_visit(
    spark: SparkSession, data_dir: Folders, *, lead_minutes: int = 15
) -> DataFrame:
    """Match each bill to the visit covering its timestamp and aggregate spend per visit.

    Tickets can be paid for up to ``lead_minutes`` before entry. If several visits match, the bill
    is assigned to the one that started last.
    """
    tables = Tables(spark, data_dir)
    guest_key = ["id_club", "id_client"]
    lead_time = lit(timedelta(minutes=lead_minutes))
    visits = read_identified_visits(tables).select(
        *guest_key, (col("dt_entry") - lead_time).alias("opens"), "dt_exit"
    )
    bills = (
        tables.read("bills")
        .filter(col("client_id").isNotNull() & col("dt").isNotNull())
        .distinct()
        .groupBy(
            col("club_id").alias("id_club"), col("client_id").alias("id_client"), "dt"
        )
        .agg(
            count("*").alias("bill_count"), total("total_payment_amount").alias("spend")
        )
    )
    matched_bills = join_latest_covering_interval(
        bills, visits, guest_key, "dt", "opens", "dt_exit"
    )
    return (
        union_all([visits, matched_bills])
        .groupBy(*guest_key, (col("opens") + lead_time).alias("dt_entry"), "dt_exit")
        .agg(
            zero_if_null(F.sum("bill_count")).alias("bill_count"),
            total("spend").alias("spend"),
        )
    )


def client_rfm(
    spark: SparkSession, data_dir: Folders, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each paying client from 1 to 5 on recency, frequency and net spend across all clubs."""
    tables = Tables(spark, data_dir)

    def read_client_history(table_name: str, time_column: str) -> DataFrame:
        return (
            tables.read(table_name)
            .filter(
                col("client_id").isNotNull()
                & (col(time_column) < start_of_day(run_date))
            )
            .distinct()
        )

    bills = read_client_history("bills", "dt")
    refunds = read_client_history("refunds", "dt_refund").select(
        "client_id", "total_piece"
    )
    clients = materialize(
        union_all([bills, refunds])
        .groupBy("client_id")
        .agg(
            datediff(lit(run_date), truncate_to_date(F.max("dt"))).alias(
                "recency_days"
            ),
            count_distinct("club_id", "sale_id").alias("bill_count"),
            net_of_refunds(total("total_payment_amount"), total("total_piece")).alias(
                "net_spend"
            ),
        )
        .filter(col("bill_count") > 0)
    )
    rfm_metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("bill_count"),
        "m_score": col("net_spend"),
    }
    return with_quantile_scores(clients, rfm_metrics, grades=5)
