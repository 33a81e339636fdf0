"""Single-pass estimates of visit duration quantiles and frequently sold products."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from tillgate.functions.tickets import ticket_type
from tillgate.sources.tables import Folders, Tables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Counters per reportable product. This bounds the count error at roughly a tenth of the
# reporting threshold.
_COUNTERS_PER_HEAVY_HITTER = 40


def approx_duration_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median and upper percentiles of visit duration by club and ticket type."""
    quantiles = percentile_approx(
        "duration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        Tables(spark, data_dir)
        .read("total_visits")
        .groupBy("id_club", ticket_type().alias("type_visit"))
        .agg(
            count("*").alias("visits"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: Folders, *, least_share: float = 0.004
) -> DataFrame:
    """Find products whose estimated share of all sale lines is at least ``least_share``.

    Each task keeps a fixed number of counters, so memory use is independent of catalog size.
    """
    lines = (
        Tables(spark, data_dir).read("bill_lines").filter(col("product_id").isNotNull())
    )
    k = math.ceil(1 / least_share)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(k), lit(k * _COUNTERS_PER_HEAVY_HITTER)
    )
    return (
        lines.agg(top_products.alias("leaders"), count("*").alias("total_lines"))
        .select(inline("leaders").alias("product_id", "line_estimate"), "total_lines")
        .filter(col("line_estimate") >= col("total_lines") * least_share)
    )
