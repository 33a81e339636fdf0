"""Own revenue and tenant commission reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillgate.functions.dates import truncate_to_month, truncate_to_week
from tillgate.functions.money import commission, net_of_refunds, percentage, total
from tillgate.operators import revenue
from tillgate.operators.attribution import attribute_revenue, find_conflicting_rules
from tillgate.schemas import COMMISSION, MONEY_TOTAL
from tillgate.session import run_concurrently
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store, overwrite_partitions
from tillgate.sources.tables import Folder, Folders, Tables

log = logging.getLogger(__name__)


def attributed_lines(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Attribute every distinct sale line to the club itself or to a tenant category."""
    tables = Tables(spark, data_dir)
    columns = ["club_id", "sale_id", "line_no", "dt", "product_id", "total_piece"]
    lines = tables.read("bill_lines", club).distinct().select(*columns)
    return attribute_revenue(
        lines, tables.read("products"), tables.read("tenant_rules", club)
    )


def attributed_refunds(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Attribute every distinct refund line like a sale, so tenants can review their deductions."""
    tables = Tables(spark, data_dir)
    columns = [
        "club_id",
        "refund_id",
        "sale_id",
        "line_no",
        "dt_refund",
        "product_id",
        "total_piece",
    ]
    lines = tables.read("refunds", club).distinct().select(*columns)
    return attribute_revenue(
        lines, tables.read("products"), tables.read("tenant_rules", club)
    )


def own_revenue_daily(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
) -> DataFrame:
    """Publish each club's own revenue by day and category, net of refunds, with monthly totals.

    The sales tables may be Parquet or CSV with a header row.
    """
    store = Store(spark, data_dir, store_dir)
    return publish_own_revenue(store, read_ledger(store, club), club)


def tenant_revenue_daily(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
) -> DataFrame:
    """Publish the tenants' net turnover and the club's commission by day and category.

    The sales tables may be Parquet or CSV with a header row. If a club's rules conflict on a
    category's revenue share, the latest applies and they are published to ``share_conflicts``.
    """
    store = Store(spark, data_dir, store_dir)
    publish_report = partial(
        publish_tenant_revenue, store, read_ledger(store, club), club
    )
    return run_concurrently(
        spark, [publish_report, partial(report_share_conflicts, store)]
    )[0]


def weekly_tenant_shares(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Return weekly net turnover per tenant category and its share of the club's tenant total."""
    weekly_turnover = (
        read_ledger(Tables(spark, data_dir), club)
        .filter("is_sub")
        .groupBy("club_id", truncate_to_week("date").alias("week"), "category")
        .agg(total(net_of_refunds("gross", "refunded")).alias("turnover"))
    )
    total_turnover = (
        F.sum("turnover").over(Window.partitionBy("club_id", "week")).cast(MONEY_TOTAL)
    )
    return weekly_turnover.withColumn("week_turnover", total_turnover).withColumn(
        "share", percentage("turnover", "week_turnover")
    )


def tenant_monthly_statement(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """Write monthly tenant statements with turnover, refunds, commission and payout.

    Only the month partitions present in the input are overwritten; all others are preserved.
    """
    store = Store(spark, data_dir, store_dir)
    attributed_movements = attribute_revenue(
        read_movements(store), store.read("products"), store.read("tenant_rules")
    )
    net_amount = net_of_refunds("gross", "refunded")
    statements = materialize(
        attributed_movements.filter("is_sub")
        .groupBy("club_id", truncate_to_month("date").alias("month"), "category")
        .agg(
            count_distinct("sale_id").alias("bill_count"),
            *revenue.amount_aggregates(),
            F.max("revenue_share").alias("revenue_share"),
        )
        .withColumn("commission", commission(net_amount, "revenue_share"))
        .withColumn("payout", (net_amount - col("commission")).cast(COMMISSION))
    )
    overwrite_partitions(statements, store.path("tenant_statements"), ["month"])
    return statements


def read_movements(tables: Tables, club: str | None = None) -> DataFrame:
    """Read stored sales and refunds, deduplicating rows appended twice by a restarted load."""
    lines, refunds = (
        tables.read_distinct(name, club) for name in ("bill_lines", "refunds")
    )
    return revenue.build_movements(lines, refunds)


def read_ledger(tables: Tables, club: str | None = None) -> DataFrame:
    rules = tables.read("tenant_rules", club)
    return revenue.build_daily_ledger(
        read_movements(tables, club), tables.read("products"), rules
    )


def publish_own_revenue(
    store: Store, ledger: DataFrame, club: str | None = None
) -> DataFrame:
    report = revenue.build_own_report(revenue.with_month_totals(ledger))
    return store.publish(store.scoped("own_revenue", club), report, revenue.REPORT_KEY)


def publish_tenant_revenue(
    store: Store, ledger: DataFrame, club: str | None = None
) -> DataFrame:
    report = revenue.build_tenant_report(revenue.with_month_totals(ledger))
    return store.publish(
        store.scoped("tenant_revenue", club), report, revenue.REPORT_KEY
    )


def report_share_conflicts(store: Store) -> None:
    conflicts = store.publish(
        "share_conflicts", find_conflicting_rules(store.read("tenant_rules"))
    )
    if not conflicts.isEmpty():
        log.warning(
            "Some tenant rules disagree on a share; see %s",
            store.path("share_conflicts"),
        )
