"""Legacy report calculations, including their known bugs.

Kept so that historical figures can be reproduced and restated. Most of the bugs are join fan-outs.
They are modelled here as row weights, so a sale with many headers or a client with many rows
costs no more to process than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    lag,
    lit,
    map_from_entries,
    month,
    struct,
    transform,
    try_element_at,
    when,
)

from tillgate.functions.dates import truncate_to_date
from tillgate.functions.money import zero_if_null, total
from tillgate.operators.attribution import (
    TenantRules,
    attach_share,
    matching_rules,
    override_category,
    share_or_default,
    winning_rule,
    with_category,
)
from tillgate.operators.keys import skew_aware_join
from tillgate.operators.products import normalized_division
from tillgate.operators.revenue import LEDGER_KEY, REPORT_KEY
from tillgate.operators.scorecard import (
    WEEK_KEY,
    club_week_window,
    aggregate_daily_visits,
    format_scorecard,
    aggregate_weekly_hours,
    aggregate_weekly_revenue,
    with_client_base,
)
from tillgate.schemas import PRODUCT_DETAILS, SALE_KEY
from tillgate.settings import SCORECARD_CATEGORIES


def build_weighted_lines(
    lines: DataFrame, bills: DataFrame, products: DataFrame, tenant_rules: TenantRules
) -> DataFrame:
    """Return sale lines for every historical division of their product, weighted by ``copies``.

    Identical lines within a bill are deduplicated, and lines with unknown products are dropped.
    The weight is the number of distinct sale headers times the number of product variants.
    """
    header_counts = bills.distinct().groupBy(*SALE_KEY).agg(count("*").alias("headers"))
    variant_counts = (
        products.withColumn("division", normalized_division())
        .select("product_id", *PRODUCT_DETAILS)
        .distinct()
        .groupBy("product_id", "division")
        .agg(count("*").alias("variants"))
    )
    deduplicated = skew_aware_join(
        lines.drop("line_no").distinct(),
        header_counts.filter(col("headers") > 1),
        SALE_KEY,
    )
    weight = coalesce("headers", lit(1)) * col("variants")
    matched = skew_aware_join(
        deduplicated, tenant_rules.search(variant_counts), ["product_id"], "inner"
    )
    return matched.withColumn("copies", weight)


def categorise(lines: DataFrame, tenant_rules: TenantRules) -> DataFrame:
    """Categorise ``build_weighted_lines`` output, with one row per distinct matching agreement."""
    terms = transform(
        matching_rules(), lambda rule: rule.dropFields("rule_order", "pattern")
    )
    agreement = explode_outer(array_distinct(terms))
    matched = tenant_rules.attach(lines).withColumn("agreement", agreement)
    categorised = override_category(with_category(matched, col("agreement")))
    return categorised.withColumn(
        "revenue_share", share_or_default(col("agreement.revenue_share"))
    )


def aggregate_daily_sales(lines: DataFrame, tenant_rules: TenantRules) -> DataFrame:
    """Aggregate ``build_weighted_lines`` output into ``gross`` by club, date and category."""
    by_division = (
        lines.filter(col("dt").isNotNull())
        .groupBy("club_id", truncate_to_date("dt").alias("date"), "division", "found")
        .agg(total(col("total_piece") * col("copies")).alias("gross"))
    )
    return (
        attach_share(categorise(by_division, tenant_rules))
        .groupBy(*LEDGER_KEY)
        .agg(total("gross").alias("gross"))
    )


def aggregate_daily_refunds(
    refunds: DataFrame, products: DataFrame, tenant_rules: TenantRules
) -> DataFrame:
    """Aggregate the ``refunded`` amount by club, date and category.

    Each line contributes the total of the entire refund, once per catalog row of its product.
    Chain-wide category overrides are not applied.
    """
    product_counts = products.groupBy("product_id", normalized_division()).agg(
        count("*").alias("copies")
    )
    by_product = refunds.groupBy(
        "club_id", truncate_to_date("dt_refund").alias("date"), "product_id"
    ).agg(total("total_payment_amount").alias("amount"))
    matched = tenant_rules.attach(
        tenant_rules.search(skew_aware_join(by_product, product_counts, ["product_id"]))
    )
    weighted_amount = col("amount") * coalesce("copies", lit(1))
    return (
        with_category(matched, winning_rule())
        .groupBy(*REPORT_KEY)
        .agg(total(weighted_amount).alias("refunded"))
    )


def ledger(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build a ledger with month totals from the daily sales and refund aggregates.

    A refund is dropped if its category had no sales that day, and double-counted if the category
    has both own and tenant sales. The month window ignores the year, so different years are
    merged, and only the current day's refunds are deducted from the month total.
    """
    month_window = Window.partitionBy("club_id", "category", "is_sub", month("date"))
    return sales.join(refunds, REPORT_KEY, "left").withColumns(
        {
            "refunded": zero_if_null("refunded"),
            "month_gross": F.sum("gross").over(month_window),
            "month_refunded": zero_if_null("refunded"),
        }
    )


def aggregate_weekly_attendance(visits: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate weekly visits, hours and ``new_clients`` (null for weeks with none).

    Each visit is counted once per matching client row. Visits and client rows containing nulls are
    dropped. ``new_clients`` counts visits rather than distinct clients.
    """
    contact_counts = (
        clients.dropna()
        .groupBy(col("client_id").alias("id_client"), "first_contact")
        .count()
    )
    client_weights = contact_counts.groupBy("id_client").agg(
        F.sum("count").alias("copies"),
        map_from_entries(collect_list(struct("first_contact", "count"))).alias(
            "by_day"
        ),
    )
    complete_visits = visits.dropna(
        subset=["id_client", "nomenklature_name", "nomenklature_id"]
    )
    joined = skew_aware_join(complete_visits, client_weights, ["id_client"], "inner")
    first_day_weight = try_element_at("by_day", truncate_to_date("dt_entry"))
    new_clients = F.sum(col("newcomer") * col("rows"))
    return aggregate_weekly_hours(
        aggregate_daily_visits(joined, col("copies"), first_day_weight), new_clients
    )


def scorecard(daily_ledger: DataFrame, attendance: DataFrame) -> DataFrame:
    """Build the scorecard for weeks with own sales, reproducing the legacy null propagation.

    Visits and the client base are lost for weeks with no new clients, revenue for weeks with no
    tenant sales, and tenant turnover for weeks with no cafe sales.
    """
    has_new_clients = col("new_clients").isNotNull()
    masked_attendance = with_client_base(attendance).withColumns(
        {name: when(has_new_clients, col(name)) for name in ("visits", "client_base")}
    )
    revenue = aggregate_weekly_revenue(daily_ledger).filter(
        col("own_revenue").isNotNull()
    )
    metrics = {
        "total_revenue": col("own_revenue") + col("commission"),
        "client_growth": col("client_base")
        - lag("client_base").over(club_week_window()),
        "tenant_turnover": when(col("turnover_cafe").isNotNull(), col("week_turnover")),
    }
    weekly = revenue.join(masked_attendance, WEEK_KEY, "left").withColumns(metrics)
    return format_scorecard(weekly, SCORECARD_CATEGORIES)
