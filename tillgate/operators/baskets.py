"""Apriori frequent itemset mining. A basket is the set of products on one bill.

Itemsets grow by one product at a time, with two lossless pruning steps. Within a basket, two
frequent itemsets are joined only if they differ in just their last product. Large baskets
self-join only the itemsets that reach minimum support in large baskets alone. For the remaining
candidates, the few large baskets containing one parent itemset are probed for the other.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    least,
    monotonically_increasing_id,
    size,
    when,
)

from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.pairs import salted_join
from tillgate.schemas import SALE_KEY
from tillgate.sources.scratch import materialize

# A basket with more products than this is large. Affects performance only, not results.
_LARGE_BASKET_THRESHOLD = 50

# An itemset is stored as its sorted prefix (all products but the last) and its last product.
_ITEMSET_KEY = ["stem", "product_id"]
_BASKET_COLUMNS = ["basket", "size"]


class Baskets:
    """Non-empty baskets built from sale lines. ``count`` is the number of baskets."""

    def __init__(self, lines: DataFrame):
        self._items = materialize(
            lines.select(*SALE_KEY, "product_id").dropna().distinct()
        )
        sizes = self._items.groupBy(*SALE_KEY).agg(count("*").alias("size"))
        self._sizes = materialize(
            sizes.withColumn("basket", monotonically_increasing_id())
        )
        self.count = self._sizes.count()

    def frequent_sets(self, min_support: int) -> Iterator[DataFrame]:
        """Yield itemsets in at least ``min_support`` baskets: singletons, then pairs and so on.

        Each row has the itemset's sorted ``members`` and its support count, ``baskets``.
        """
        empty_prefix = array().cast("array<string>").alias("stem")
        basket_items = skew_aware_join(self._items, self._sizes, SALE_KEY, "inner")
        candidates = basket_items.select(*_BASKET_COLUMNS, empty_prefix, "product_id")
        while True:
            frequent = materialize(
                candidates.groupBy(*_ITEMSET_KEY)
                .agg(
                    count("*").alias("baskets"),
                    count_if(_is_large_basket()).alias("large"),
                )
                .filter(col("baskets") >= min_support)
            )
            yield frequent.select(_itemset_products().alias("members"), "baskets")
            if frequent.count() < 2:
                return
            extendable = candidates.filter(col("size") > size("stem") + 1)
            itemsets = materialize(
                skew_aware_join(
                    extendable, frequent.drop("baskets"), _ITEMSET_KEY, "inner"
                )
            )
            candidates = _extend_itemsets(itemsets, min_support)


def _is_large_basket() -> Column:
    return col("size") > _LARGE_BASKET_THRESHOLD


def _itemset_products() -> Column:
    return array_append("stem", col("product_id"))


def _extend_itemsets(itemsets: DataFrame, min_support: int) -> DataFrame:
    """Generate each basket's candidate (k+1)-itemsets from its frequent k-itemsets."""
    left = itemsets.filter(~_is_large_basket() | (col("large") >= min_support))
    right = left.withColumnsRenamed({"product_id": "next", "large": "next_large"})
    joined = salted_join(left, right, [*_BASKET_COLUMNS, "stem"], col("size")).filter(
        col("product_id") < col("next")
    )
    pairs = union_all(
        [
            joined,
            _match_candidates_in_large_baskets(
                joined, itemsets.filter(_is_large_basket()), min_support
            ),
        ]
    )
    return pairs.select(
        *_BASKET_COLUMNS,
        _itemset_products().alias("stem"),
        col("next").alias("product_id")
    )


def _match_candidates_in_large_baskets(
    candidates: DataFrame, itemsets: DataFrame, min_support: int
) -> DataFrame:
    """Find large baskets containing both parents of a candidate that their self-join skipped.

    One parent is in fewer than ``min_support`` large baskets, which bounds the rows per candidate.
    """
    first, second = col("product_id"), col("next")
    first_is_rarer = col("large") < col("next_large")
    pending_candidates = (
        candidates.filter(least("large", "next_large").between(1, min_support - 1))
        .select(
            "stem",
            first,
            second,
            when(first_is_rarer, first).otherwise(second).alias("rarer"),
            when(first_is_rarer, second).otherwise(first).alias("other"),
        )
        .distinct()
    )

    def select_itemsets(product_alias: str) -> DataFrame:
        return itemsets.select(
            *_BASKET_COLUMNS, "stem", col("product_id").alias(product_alias)
        )

    partial_matches = skew_aware_join(
        pending_candidates, select_itemsets("rarer"), ["stem", "rarer"], "inner"
    )
    return skew_aware_join(
        partial_matches,
        select_itemsets("other"),
        [*_BASKET_COLUMNS, "stem", "other"],
        "semi",
    )
