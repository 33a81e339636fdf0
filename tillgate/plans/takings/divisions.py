"""Revenue by division, using a point-in-time lookup of the product catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tillgate.functions.dates import truncate_to_date, start_of_day, truncate_to_month
from tillgate.functions.money import total
from tillgate.functions.text import coalesce_text
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.sequences import with_running_aggregate
from tillgate.settings import UNKNOWN
from tillgate.sources.scratch import materialize
from tillgate.sources.tables import Folders, Tables

_PRODUCT_KEY = ["product_id"]


def revenue_by_division_at_sale(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Attribute revenue to each product's division as of the time of sale.

    The reports apply current divisions to all history; ``moved_gross`` is the amount reclassified.
    """
    tables = Tables(spark, data_dir)
    dated_products = tables.read("products").filter(col("last_seen").isNotNull())
    observations = dated_products.select(
        "product_id",
        col("last_seen").alias("dt"),
        struct("last_seen", "division").alias("seen"),
    )
    product_divisions = _get_first_and_last_divisions(observations)
    sales = materialize(_aggregate_sales(tables.read("bill_lines"), product_divisions))

    # As-of join for products that changed division: union their sales and observations into one
    # timeline, then forward-fill the latest observation.
    division_history = skew_aware_join(
        observations, product_divisions.filter("has_moved"), _PRODUCT_KEY, "semi"
    ).distinct()
    timeline = union_all([sales.filter(col("dt").isNotNull()), division_history])
    forward_filled = with_running_aggregate(
        timeline, _PRODUCT_KEY, ["dt"], truncate_to_date("dt"), F.max, col("seen")
    )

    division_at_sale = when(
        col("running").isNotNull(), _division_or_unknown(col("running"))
    )
    reclassified_gross = when(col("division") != col("last_division"), col("gross"))
    return (
        union_all(
            [
                forward_filled.filter(col("seen").isNull()),
                sales.filter(col("dt").isNull()),
            ]
        )
        .withColumn(
            "division", coalesce(division_at_sale, "first_division", lit(UNKNOWN))
        )
        .groupBy("club_id", "month", "division")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("gross").alias("gross"),
            total(reclassified_gross).alias("moved_gross"),
        )
    )


def _division_or_unknown(observation: Column) -> Column:
    return coalesce_text(observation["division"], UNKNOWN)


def _get_first_and_last_divisions(observations: DataFrame) -> DataFrame:
    """Return each product's first and last division (greatest on ties) and whether it changed."""
    observation = col("seen")
    age = start_of_day(date.max) - col("dt")
    return observations.groupBy(*_PRODUCT_KEY).agg(
        _division_or_unknown(max_by(observation, struct(age, observation))).alias(
            "first_division"
        ),
        _division_or_unknown(F.max(observation)).alias("last_division"),
        (
            F.min(_division_or_unknown(observation))
            != F.max(_division_or_unknown(observation))
        ).alias("has_moved"),
    )


def _aggregate_sales(lines: DataFrame, product_divisions: DataFrame) -> DataFrame:
    """Aggregate sale lines, keeping product id and time only for products that changed division."""
    dated_lines = lines.filter(col("dt").isNotNull()).distinct()
    as_of_keys = (
        when(col("has_moved"), col(name)).alias(name) for name in ("product_id", "dt")
    )
    return (
        skew_aware_join(dated_lines, product_divisions, _PRODUCT_KEY)
        .withColumn("month", truncate_to_month("dt"))
        .groupBy("club_id", "month", "first_division", "last_division", *as_of_keys)
        .agg(count("*").alias("line_count"), total("total_piece").alias("gross"))
    )
