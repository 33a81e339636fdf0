"""Reports that reproduce the legacy calculations, and the resulting commission restatement.

See ``operators.legacy`` for the differences. Use the regular reports for new figures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.functions.dates import truncate_to_month
from tillgate.functions.money import commission, net_of_refunds, total
from tillgate.operators import legacy, revenue
from tillgate.operators.attribution import TenantRules
from tillgate.operators.keys import repeat_rows, union_all
from tillgate.operators.scorecard import WEEK_KEY
from tillgate.plans.reports.revenue import read_ledger
from tillgate.plans.reports.weekly import read_visits
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables


def attributed_lines_compat(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Return categorised sale lines, repeated as many times as the legacy reports counted them."""
    tables = Tables(spark, data_dir)
    tenant_rules = TenantRules(tables.read("tenant_rules", club))
    lines = legacy.categorise(
        _read_weighted_lines(tables, tenant_rules, club), tenant_rules
    )
    return repeat_rows(lines, "copies", may_be_huge=True).select(
        "club_id",
        "sale_id",
        "dt",
        "product_id",
        "total_piece",
        "division",
        "category",
        "is_sub",
        "revenue_share",
    )


def own_revenue_daily_compat(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
) -> DataFrame:
    """Publish the legacy own revenue report from Parquet or CSV sales tables."""
    store = Store(spark, data_dir, store_dir)
    report = revenue.build_own_report(_build_legacy_ledger(store, club))
    return store.publish(
        store.scoped("own_revenue_compat", club), report, revenue.REPORT_KEY
    )


def tenant_revenue_daily_compat(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
) -> DataFrame:
    """Publish the legacy tenant report from Parquet or CSV sales tables."""
    store = Store(spark, data_dir, store_dir)
    report = revenue.build_tenant_report(_build_legacy_ledger(store, club))
    return store.publish(
        store.scoped("tenant_revenue_compat", club), report, revenue.REPORT_KEY
    )


def weekly_scorecard_compat(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
) -> DataFrame:
    """Publish the legacy weekly scorecard."""
    store = Store(spark, data_dir, store_dir)
    attendance = legacy.aggregate_weekly_attendance(
        read_visits(store, club), store.read("total_clients")
    )
    return store.publish(
        store.scoped("scorecard_compat", club),
        legacy.scorecard(_build_legacy_ledger(store, club), attendance),
        WEEK_KEY,
    )


def commission_restatement(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Compare published and corrected commission by club, month and tenant category."""
    tables = Tables(spark, data_dir)
    net_amount = net_of_refunds("gross", "refunded")
    ledgers = [
        _build_legacy_ledger(tables, club).withColumn("published", net_amount),
        read_ledger(tables, club).withColumn("corrected", net_amount),
    ]
    return (
        union_all(ledgers)
        .filter("is_sub")
        .groupBy(
            "club_id",
            truncate_to_month("date").alias("month"),
            "category",
            "revenue_share",
        )
        .agg(
            total("published").alias("published_turnover"),
            total("corrected").alias("corrected_turnover"),
        )
        .withColumns(
            {
                "published_commission": commission(
                    "published_turnover", "revenue_share"
                ),
                "corrected_commission": commission(
                    "corrected_turnover", "revenue_share"
                ),
                "difference": commission(
                    col("corrected_turnover") - col("published_turnover"),
                    "revenue_share",
                ),
            }
        )
        .drop("revenue_share")
    )


def _read_weighted_lines(
    tables: Tables, tenant_rules: TenantRules, club: str | None
) -> DataFrame:
    lines = tables.read("bill_lines", club)
    bills = tables.read("bills", club)
    return legacy.build_weighted_lines(
        lines, bills, tables.read("products"), tenant_rules
    )


def _build_legacy_ledger(tables: Tables, club: str | None) -> DataFrame:
    tenant_rules = TenantRules(tables.read("tenant_rules", club))
    sales = legacy.aggregate_daily_sales(
        _read_weighted_lines(tables, tenant_rules, club), tenant_rules
    )
    refunds = legacy.aggregate_daily_refunds(
        tables.read("refunds", club), tables.read("products"), tenant_rules
    )
    return legacy.ledger(sales, refunds)
