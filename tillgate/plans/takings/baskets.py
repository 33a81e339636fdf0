"""Market basket analysis: find products that are bought together."""

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, lit, size, try_divide

from tillgate.operators.baskets import Baskets
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.sources.tables import Folders, Tables


def product_pair_lift(
    spark: SparkSession, data_dir: Folders, *, min_baskets: int = 5
) -> DataFrame:
    """Compute confidence and lift for product pairs found on at least ``min_baskets`` bills."""
    baskets = Baskets(Tables(spark, data_dir).read("bill_lines"))
    itemsets = union_all(islice(baskets.frequent_sets(min_baskets), 2))
    members = col("members")
    pair_count = col("baskets")
    item_counts = itemsets.filter(size(members) == 1).select(get(members, 0), "baskets")
    pairs = itemsets.filter(size(members) == 2)
    for index, side in enumerate("ab"):
        product_column = f"product_{side}"
        keyed_pairs = pairs.withColumn(product_column, get(members, index))
        pairs = skew_aware_join(
            keyed_pairs,
            item_counts.toDF(product_column, f"holding_{side}"),
            [product_column],
            "inner",
        )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (pair_count / col("holding_a")).alias("confidence_a"),
        (pair_count / col("holding_b")).alias("confidence_b"),
        (pair_count / col("holding_a") * baskets.count / col("holding_b")).alias(
            "lift"
        ),
    )


def frequent_baskets(
    spark: SparkSession, data_dir: Folders, *, one_in: int = 1000, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles.

    An itemset needs a support of at least ``1 / one_in`` and at least ``min_baskets`` bills.
    """
    baskets = Baskets(Tables(spark, data_dir).read("bill_lines"))
    min_support_count = max(min_baskets, math.ceil(baskets.count / one_in))
    return (
        union_all(baskets.frequent_sets(min_support_count))
        .filter(size("members") > 1)
        .select(
            array_join("members", ",").alias("product_ids"),
            size("members").alias("set_size"),
            "baskets",
            try_divide("baskets", lit(baskets.count)).alias("support"),
        )
    )
