"""Operators for the product catalog, which has one row per product per load it appeared in."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from tillgate.functions.text import contains_ci
from tillgate.operators.keys import keep_max_per_key
from tillgate.schemas import PRODUCT_DETAILS
from tillgate.settings import DIVISION_ALIASES


def current_products(products: DataFrame, *detail_columns: str) -> DataFrame:
    """Return each product's latest row; the greatest ``detail_columns`` (default all) win ties."""
    order_by = ["last_seen", *(detail_columns or PRODUCT_DETAILS)]
    return keep_max_per_key(
        products.select("product_id", *order_by), ["product_id"], order_by
    )


def normalized_division() -> Column:
    """Return ``division`` with the tills' alternative spellings mapped to a canonical name."""
    aliases = (
        when(contains_ci("division", keyword), name)
        for keyword, name in DIVISION_ALIASES.items()
    )
    return coalesce(*aliases, "division").alias("division")


def get_current_divisions(products: DataFrame) -> DataFrame:
    """Return one row per product with its current reporting division."""
    return current_products(products, "division").select(
        "product_id", normalized_division()
    )
