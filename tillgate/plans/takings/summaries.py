"""Revenue summaries by bill, day, month and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    grouping,
    lag,
    lit,
    row_number,
    when,
)

from tillgate.functions.dates import truncate_to_date, truncate_to_month
from tillgate.functions.money import (
    net_of_refunds,
    zero_if_null,
    percentage,
    safe_divide,
    total,
)
from tillgate.functions.text import folded, null_if_empty, coalesce_text
from tillgate.operators.attribution import attribute_revenue
from tillgate.operators.keys import skew_aware_join
from tillgate.operators.pairs import crowded_join
from tillgate.operators.products import current_products
from tillgate.operators.revenue import amount_aggregates
from tillgate.operators.sequences import fill_missing_dates
from tillgate.plans.reports.revenue import read_movements
from tillgate.schemas import MONEY_TOTAL, QUANTITY, SALE_KEY
from tillgate.settings import ALL, UNKNOWN
from tillgate.sources.tables import Folders, Tables

# Fifty-two weeks, so that a day is compared with the same weekday.
_YEAR_OVER_YEAR_LAG_DAYS = 364


def lines_with_bills(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Left-join distinct sale lines to their bill's client, time and totals, once per header."""
    tables = Tables(spark, data_dir)
    lines = tables.read("bill_lines").distinct().withColumnRenamed("dt", "dt_sales")
    bills = tables.read("bills").distinct().withColumnRenamed("dt", "dt_bill")
    return crowded_join(lines, bills, SALE_KEY, "left").select(
        *SALE_KEY,
        *(
            "line_no",
            "dt_sales",
            "product_id",
            "count",
            "discount",
            "price",
            "total_piece",
        ),
        *("client_id", "dt_bill", "total_discount", "total_payment_amount"),
    )


def payment_mix_daily(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Break down each club's daily payments by normalized payment type."""
    payments = (
        Tables(spark, data_dir).read("payments").filter(col("dt_payment").isNotNull())
    )
    payment_type = coalesce_text(null_if_empty(folded("type_payment")), UNKNOWN).alias(
        "payment_type"
    )
    daily_total = F.sum("amount").over(Window.partitionBy("club_id", "date"))
    return (
        payments.distinct()
        .groupBy("club_id", truncate_to_date("dt_payment").alias("date"), payment_type)
        .agg(count("*").alias("payment_count"), total("payment_amount").alias("amount"))
        .withColumn("share", percentage("amount", daily_total))
    )


def revenue_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Roll up monthly sales, discounts, refunds and bills by category, club, region and chain."""
    tables = Tables(spark, data_dir)
    attributed = attribute_revenue(
        read_movements(tables), tables.read("products"), tables.read("tenant_rules")
    )

    # A bill can span categories but not clubs. Aggregate to one row per bill and category, and
    # count only the first toward the club total, so that no level needs a distinct count.
    club_keys = ["month", "club_id"]
    category_keys = ["month", "club_id", "category"]
    bill_keys = [*club_keys, "sale_id"]
    is_first = (
        row_number().over(Window.partitionBy(*bill_keys).orderBy("category")) == 1
    )
    by_bill = (
        attributed.withColumn("month", truncate_to_month("date"))
        .repartition(tables.tasks_to_hold("bill_lines", "refunds"), *bill_keys)
        .groupBy(*bill_keys, "category")
        .agg(*amount_aggregates(), total("discount").alias("discounts"))
        .withColumn("counted_sale", when(is_first, col("sale_id")))
    )
    category_bill_count = when(grouping("category") == 0, count("sale_id"))
    club_rollup = (
        by_bill.groupingSets([club_keys, category_keys], *category_keys)
        .agg(
            *amount_aggregates(),
            total("discounts").alias("discounts"),
            category_bill_count.otherwise(count("counted_sale")).alias("bill_count"),
        )
        .join(tables.read("clubs").select("club_id", "region"), "club_id", "left")
        .withColumn("region", coalesce_text("region", UNKNOWN))
    )

    levels = ["chain", "region", "club", "category"]
    dimensions = ["region", "club_id", "category"]
    depths = when(col("category").isNull(), lit([0, 1, 2])).otherwise(lit([3]))
    dimension_cols = [
        when(col("depth") > index, col(name)).otherwise(ALL).alias(name)
        for index, name in enumerate(dimensions)
    ]
    return (
        club_rollup.withColumn("depth", explode(depths))
        .groupBy("month", get(lit(levels), "depth").alias("level"), *dimension_cols)
        .agg(
            *(total(name).alias(name) for name in ("gross", "discounts", "refunded")),
            F.sum("bill_count").alias("bill_count"),
        )
        .withColumn("refund_rate", safe_divide("refunded", "gross"))
    )


def top_products_monthly(
    spark: SparkSession, data_dir: Folders, *, places: int = 10
) -> DataFrame:
    """Rank the top products per club and month by revenue net of that month's refunds.

    Spark pushes the rank filter down as a window group limit, so each task shuffles only its top
    ``places`` rows per club and month.
    """
    tables = Tables(spark, data_dir)
    rank_window = Window.partitionBy("club_id", "month").orderBy(
        desc("net"), "product_id"
    )
    top_products = (
        read_movements(tables)
        .filter(col("product_id").isNotNull())
        .groupBy("club_id", truncate_to_month("date").alias("month"), "product_id")
        .agg(
            net_of_refunds(total("gross"), total("refunded")).alias("net"),
            zero_if_null(F.sum("count")).cast(QUANTITY).alias("quantity"),
            count("sale_id").alias("sold_lines"),
        )
        .filter(col("sold_lines") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    titles = current_products(tables.read("products"), "title")
    return skew_aware_join(top_products, titles, ["product_id"]).select(
        "club_id", "month", "place", "product_id", "title", "net", "quantity"
    )


def revenue_trend_daily(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute daily net revenue per club with 7-day, month-to-date and year-over-year metrics."""
    daily_revenue = (
        read_movements(Tables(spark, data_dir))
        .groupBy("club_id", "date")
        .agg(net_of_refunds(total("gross"), total("refunded")).alias("net"))
    )
    club_window = Window.partitionBy("club_id").orderBy("date")
    month_window = Window.partitionBy("club_id", truncate_to_month("date")).orderBy(
        "date"
    )
    prior_year_net = lag("net", _YEAR_OVER_YEAR_LAG_DAYS).over(club_window)
    return fill_missing_dates(daily_revenue, "club_id", "net").withColumns(
        {
            "net_7_days": F.sum("net")
            .over(club_window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL),
            "month_to_date": F.sum("net").over(month_window).cast(MONEY_TOTAL),
            "net_year_ago": prior_year_net,
            "growth": when(
                prior_year_net > 0,
                safe_divide(col("net") - prior_year_net, prior_year_net),
            ),
        }
    )
