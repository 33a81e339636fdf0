"""Reconciliation of bills, line items, payments and refunds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, when

from tillgate.functions.dates import truncate_to_date
from tillgate.functions.money import total
from tillgate.operators.documents import (
    decode_documents,
    summarize_documents,
    get_latest_versions,
)
from tillgate.operators.keys import flag_matches, skew_aware_join, union_all
from tillgate.plans.feeds.landing import read_all_replies
from tillgate.schemas import MONEY_TOTAL, SALE_KEY
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.tables import Folders, Tables


def bill_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Reconcile each sale's header with its line items and payments.

    The three tables are unioned and aggregated once to avoid joins.
    """
    tables = Tables(spark, data_dir)
    bills, lines, payments = (
        tables.read(name).distinct() for name in ("bills", "bill_lines", "payments")
    )
    amount_dfs = [
        bills.select(*SALE_KEY, "total_payment_amount", lit(True).alias("is_header")),
        lines.select(*SALE_KEY, "total_piece"),
        payments.select(*SALE_KEY, "payment_amount"),
    ]
    header_count = col("headers")
    billed = col("billed")
    paid = col("paid")
    status = (
        when(header_count == 0, "no_header")
        .when(header_count > 1, "conflicting_headers")
        .when(billed.isNull(), "no_total")
        .when(col("line_amount") != billed, "lines_differ")
        .when(paid < billed, "underpaid")
        .when(paid > billed, "overpaid")
        .otherwise("ok")
    )
    return (
        union_all(amount_dfs)
        .groupBy(*SALE_KEY)
        .agg(
            count("is_header").alias("headers"),
            F.max("total_payment_amount").alias("billed"),
            total("total_piece").alias("line_amount"),
            total("payment_amount").alias("paid"),
        )
        .withColumn("status", status)
    )


def refunds_against_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Match refunded products to their sales, flagging orphaned refunds and over-refunds."""
    tables = Tables(spark, data_dir)
    refunds = tables.read("refunds")
    item_key = [*SALE_KEY, "product_id"]
    refunded = (
        refunds.distinct()
        .groupBy(*item_key)
        .agg(
            count_distinct("refund_id").alias("refund_count"),
            total("total_piece").alias("refunded"),
            truncate_to_date(F.min("dt_refund")).alias("refunded_on"),
        )
    )
    # Few sales have refunds, so filter with a semi join before aggregating.
    lines = skew_aware_join(
        tables.read("bill_lines"),
        refunds.select(*SALE_KEY).distinct(),
        SALE_KEY,
        "semi",
    )
    sold = materialize(
        lines.distinct()
        .groupBy(*item_key)
        .agg(
            total("total_piece").alias("sold"),
            truncate_to_date(F.min("dt")).alias("sold_on"),
        )
    )
    status = (
        when(~col("has_sale"), "no_sale")
        .when(col("sold").isNull(), "not_on_bill")
        .when(col("refunded") > col("sold"), "over")
        .when(col("refunded") == col("sold"), "full")
        .otherwise("partial")
    )
    return flag_matches(
        skew_aware_join(refunded, sold, item_key), sold.select(*SALE_KEY), "has_sale"
    ).select(
        *item_key,
        "refund_count",
        "refunded",
        "sold",
        datediff("refunded_on", "sold_on").alias("days_to_refund"),
        status.alias("status"),
    )


def refund_reconciliation(
    spark: SparkSession, data_dir: Folders, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each landed refund's total with its line items.

    Reports subtract refunds by line item, so they omit any ``unexplained`` difference. A refund
    with no line items is never loaded into the refunds table.
    """
    decoded = decode_documents(
        read_all_replies(Tables(spark, data_dir), "refunds", run_date)
    )
    return summarize_documents(get_latest_versions(decoded)).select(
        "club_id",
        col("document_id").alias("refund_id"),
        col("dt").alias("dt_refund"),
        "total_amount",
        "line_count",
        "line_amount",
        (col("total_amount") - col("line_amount"))
        .cast(MONEY_TOTAL)
        .alias("unexplained"),
    )
