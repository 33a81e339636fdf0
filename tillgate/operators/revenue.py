"""Daily revenue.

A *ledger* has one row per club, date, category and ``is_sub``, with the day's ``gross`` and
``refunded`` amounts and the club's ``revenue_share``. Its size scales with the date range rather
than transaction volume, and all revenue reports are derived from it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillgate.functions.dates import (
    truncate_to_date,
    start_of_day,
    month_name,
    truncate_to_month,
)
from tillgate.functions.money import commission, net_of_refunds, total
from tillgate.operators.attribution import attribute_revenue
from tillgate.operators.keys import union_all
from tillgate.schemas import MONEY_TOTAL

REPORT_KEY = ["club_id", "date", "category"]
LEDGER_KEY = [*REPORT_KEY, "is_sub", "revenue_share"]


def build_movements(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union already deduplicated sale and refund lines, adding their transaction ``date``.

    Undated lines are dropped. Only sales have ``sale_id``, ``gross``, ``discount`` and ``count``;
    only refunds have ``refunded``.
    """
    dated_sales = lines.filter(col("dt").isNotNull())
    dated_refunds = refunds.filter(col("dt_refund").isNotNull())
    return union_all(
        [
            dated_sales.select(
                "club_id",
                "product_id",
                truncate_to_date("dt").alias("date"),
                col("total_piece").alias("gross"),
                "sale_id",
                "discount",
                "count",
            ),
            dated_refunds.select(
                "club_id",
                "product_id",
                truncate_to_date("dt_refund").alias("date"),
                col("total_piece").alias("refunded"),
            ),
        ]
    )


def amount_aggregates() -> list[Column]:
    """Return sum expressions for ``gross`` and ``refunded``, each defaulting to 0."""
    return [total("gross").alias("gross"), total("refunded").alias("refunded")]


def build_daily_ledger(
    movements: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build the ledger from ``build_movements`` output."""
    return aggregate_ledger(aggregate_by_product(movements, products, rules))


def aggregate_by_product(
    movements: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Sum ``movements`` by club, date and product, then attribute the revenue.

    Aggregating before the join reduces even the best-selling ticket to one row per club and day.
    """
    by_product = movements.groupBy("club_id", "date", "product_id").agg(
        *amount_aggregates()
    )
    return attribute_revenue(by_product, products, rules)


def aggregate_ledger(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy(*LEDGER_KEY).agg(*amount_aggregates())


def with_month_totals(ledger: DataFrame) -> DataFrame:
    """Add the full calendar month's ``month_gross`` and ``month_refunded`` to each daily row."""
    month_window = Window.partitionBy(
        "club_id", "category", "is_sub", truncate_to_month("date")
    )
    return ledger.withColumns(
        {
            "month_gross": F.sum("gross").over(month_window),
            "month_refunded": F.sum("refunded").over(month_window),
        }
    )


def build_own_report(ledger: DataFrame) -> DataFrame:
    """Build the own revenue report from a ledger with month totals. ``sum_pay`` is pre-refund."""
    return ledger.filter(~col("is_sub")).select(
        *REPORT_KEY,
        net_of_refunds("gross", "refunded").alias("with_refunds"),
        net_of_refunds("month_gross", "month_refunded").alias("month_with_refunds"),
        col("gross").alias("sum_pay"),
        col("month_gross").cast(MONEY_TOTAL).alias("sum_pay_month"),
        *_trailing_report_columns(),
    )


def build_tenant_report(ledger: DataFrame) -> DataFrame:
    """Build the tenant report from a ledger with month totals. ``sum_pay`` is net of refunds."""
    net = net_of_refunds("gross", "refunded")
    month_net = net_of_refunds("month_gross", "month_refunded")
    return ledger.filter("is_sub").select(
        *REPORT_KEY,
        commission(net, "revenue_share").alias("sub_revenue"),
        net.alias("sum_pay"),
        commission(month_net, "revenue_share").alias("sub_revenue_month"),
        month_net.alias("sum_pay_month"),
        *_trailing_report_columns(),
    )


def _trailing_report_columns() -> list[Column]:
    return [
        col("refunded").alias("total_payment_amount"),
        month_name("date").alias("month_name"),
        start_of_day("date").alias("dt"),
    ]
