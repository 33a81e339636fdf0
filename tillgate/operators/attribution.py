"""Attribute sold and refunded items to a club or one of its tenants.

Tenants sell through the club's point of sale. Each club rule has a regex that is matched against
the product's division, a tenant category and the club's revenue share.

Facts are never cross-joined with rules. Each pattern is evaluated once per product, each club's
rules are collected into one array, and both results are equi-joined to the facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillgate.functions.text import null_if_invalid_regex
from tillgate.operators.keys import skew_aware_join
from tillgate.operators.products import get_current_divisions
from tillgate.schemas import PERCENT
from tillgate.settings import (
    CATEGORY_OVERRIDES,
    TENANT_CATEGORIES,
    UNKNOWN,
    FULL_SHARE_PERCENT,
)


class TenantRules:
    """Tenant attribution rules for all clubs. An invalid pattern matches nothing.

    Rules are maintained manually and do not grow with data volume, so their patterns are inlined
    in the query plan and each is compiled once.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules.withColumn("pattern", null_if_invalid_regex("pattern"))
        valid_patterns = self._rules.select("pattern").dropna().distinct()
        self._patterns = sorted(row.pattern for row in valid_patterns.collect())

    def search(self, products: DataFrame) -> DataFrame:
        """Add ``found``, the patterns that match ``division``, for use with ``attach``."""
        division = col("division")
        matches = array(
            *(when(division.rlike(pattern), pattern) for pattern in self._patterns)
        )
        return products.withColumn(
            "found", array_compact(matches.cast("array<string>"))
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each club's ``rules``, latest first, to rows with the ``search`` results."""
        rule = struct("rule_order", "pattern", "category", "revenue_share")
        rules_by_club = (
            self._rules.groupBy("club_id")
            .agg(sort_array(collect_set(rule), asc=False).alias("rules"))
            .withColumn("patterns", col("rules.pattern"))
            .withColumn("categories", col("rules.category"))
        )
        return skew_aware_join(df, rules_by_club, ["club_id"])


def matching_rules() -> Column:
    """Return the attached rules that match, latest first."""
    return F.filter("rules", lambda rule: array_contains("found", rule["pattern"]))


def winning_rule() -> Column:
    """Return the first of the ``matching_rules``, or null. Avoids lambdas to allow codegen."""
    matches = col("found")
    ordered = when(size(matches) > 1, array_intersect("patterns", matches)).otherwise(
        matches
    )
    return _first_rule_with_value("patterns", get(ordered, 0))


def _first_rule_with_value(array_col: str, value: Column) -> Column:
    return get("rules", array_position(array_col, value).cast("int") - 1)


def with_category(df: DataFrame, rule: Column) -> DataFrame:
    """Add ``category`` and ``is_sub`` from a rule, else use the division as a club category."""
    return (
        df.withColumn("_tenant", rule["category"])
        .withColumns(
            {
                "category": coalesce("_tenant", "division", lit(UNKNOWN)),
                "is_sub": col("_tenant").isNotNull(),
            }
        )
        .drop("_tenant")
    )


def override_category(df: DataFrame) -> DataFrame:
    """Apply chain-wide overrides, which take precedence over club rules."""
    overrides = (
        when(col("division") == src, dst) for src, dst in CATEGORY_OVERRIDES.items()
    )
    is_sub = col("is_sub") | col("category").isin(*TENANT_CATEGORIES)
    return df.withColumn("category", coalesce(*overrides, "category")).withColumn(
        "is_sub", is_sub
    )


def attach_share(df: DataFrame) -> DataFrame:
    """Add ``revenue_share`` from the club's latest rule for the tenant category (default 100)."""
    share = when(
        col("is_sub"),
        _first_rule_with_value("categories", col("category"))["revenue_share"],
    )
    return df.withColumn("revenue_share", share_or_default(share))


def share_or_default(share: Column) -> Column:
    return coalesce(share, lit(FULL_SHARE_PERCENT).cast(PERCENT))


def attribute_revenue(
    df: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add ``division``, ``category``, ``is_sub`` and ``revenue_share`` to sales or refunds.

    ``df`` must have ``club_id`` and ``product_id``. No rows are dropped or duplicated.
    """
    tenant_rules = TenantRules(rules)
    divisions = tenant_rules.search(get_current_divisions(products))
    matched = tenant_rules.attach(skew_aware_join(df, divisions, ["product_id"]))
    categorised = attach_share(
        override_category(with_category(matched, winning_rule()))
    )
    return categorised.select(
        *df.columns, "division", "category", "is_sub", "revenue_share"
    )


def find_conflicting_rules(rules: DataFrame) -> DataFrame:
    """Return the rules for categories with more than one revenue share in the same club."""
    keys = ["club_id", "category"]
    has_conflict = F.min("revenue_share") != F.max("revenue_share")
    conflicts = rules.groupBy(*keys).agg(has_conflict.alias("differ")).filter("differ")
    return rules.join(conflicts, keys, "semi").select(*rules.columns)
