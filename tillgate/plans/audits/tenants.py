"""Audits of how well the tenant attribution rules cover tenant sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, posexplode, when

from tillgate.functions.money import zero_if_null, total
from tillgate.operators.attribution import (
    TenantRules,
    attribute_revenue,
    find_conflicting_rules,
    matching_rules,
)
from tillgate.operators.keys import flag_matches, skew_aware_join
from tillgate.operators.products import get_current_divisions, current_products
from tillgate.sources.tables import Folders, Tables

_RULE_KEY = ["club_id", "rule_order"]


def tenant_rule_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report each rule's matched and attributed sales, and flag revenue share conflicts."""
    tables = Tables(spark, data_dir)
    rules = tables.read("tenant_rules")
    rule_matcher = TenantRules(rules)
    sales_by_division = (
        skew_aware_join(
            _aggregate_sales_by_product(tables),
            get_current_divisions(tables.read("products")),
            ["product_id"],
            "inner",
        )
        .groupBy("club_id", "division")
        .agg(F.sum("line_count").alias("line_count"), total("amount").alias("amount"))
    )
    is_first_match = col("place") == 0
    coverage = (
        rule_matcher.attach(rule_matcher.search(sales_by_division))
        .select(
            "*", posexplode(matching_rules()["rule_order"]).alias("place", "rule_order")
        )
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum("line_count").alias("matched_lines"),
            count_distinct("division").alias("matched_divisions"),
            F.min("division").alias("sub_name"),
            F.sum(when(is_first_match, col("line_count"))).alias("won_lines"),
            total(when(is_first_match, col("amount"))).alias("won_amount"),
        )
    )
    flagged = flag_matches(
        rules, find_conflicting_rules(rules).select(*_RULE_KEY), "share_conflict"
    )
    metric_cols = ["matched_lines", "matched_divisions", "won_lines", "won_amount"]
    return (
        flagged.join(coverage, _RULE_KEY, "left")
        .withColumns({name: zero_if_null(name) for name in metric_cols})
        .select(
            *_RULE_KEY, "category", *coverage.drop(*_RULE_KEY).columns, "share_conflict"
        )
    )


def agent_line_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count each club's sale lines by selling agent with a tax ID, to discover tenants."""
    tables = Tables(spark, data_dir)
    sales = skew_aware_join(
        _aggregate_sales_by_product(tables),
        _read_agent_products(tables),
        ["product_id"],
        "inner",
    )
    lines_with_division = when(
        col("division").isNotNull(), col("line_count")
    ).otherwise(0)
    return sales.groupBy("club_id", "agent_name").agg(
        F.sum(lines_with_division).alias("line_count")
    )


def unattributed_agent_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find agent sales that match no tenant rule and are booked as the club's own revenue."""
    tables = Tables(spark, data_dir)
    sales = attribute_revenue(
        _aggregate_sales_by_product(tables),
        tables.read("products"),
        tables.read("tenant_rules"),
    )
    agents = _read_agent_products(tables).select(
        "product_id", "agent_name", "agent_inn"
    )
    return (
        skew_aware_join(sales.filter(~col("is_sub")), agents, ["product_id"], "inner")
        .groupBy("club_id", "agent_name", "agent_inn", "category")
        .agg(F.sum("line_count").alias("line_count"), total("amount").alias("amount"))
    )


def _aggregate_sales_by_product(tables: Tables) -> DataFrame:
    lines = tables.read("bill_lines").distinct()
    return lines.groupBy("club_id", "product_id").agg(
        count("*").alias("line_count"), total("total_piece").alias("amount")
    )


def _read_agent_products(tables: Tables) -> DataFrame:
    return current_products(tables.read("products")).dropna(
        subset=["agent_name", "agent_inn"]
    )
