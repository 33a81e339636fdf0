"""Streaming jobs that read the stored bills, bill lines, payments and refunds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence, when

from tillgate.functions.dates import truncate_to_date
from tillgate.functions.money import commission, net_of_refunds, zero_if_null, total
from tillgate.operators import revenue
from tillgate.operators.intervals import merge_intervals
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.schemas import SALE_KEY
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders
from tillgate.streaming.runner import TriggerConfig, deduplicate_stream, run_stream

# Maximum gap between consecutive bills in the same client session.
SESSION_GAP = timedelta(minutes=60)

# The time within which a bill should be paid.
PAYMENT_TERM = timedelta(minutes=30)


def stream_category_revenue(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain ``live_revenue``: daily in-house and tenant revenue by category, and the club's share.

    Each micro-batch uses the same attribution as the daily reports, with the products and rules
    current at processing time, and is added to the stored daily totals.
    """
    store = Store(spark, data_dir, store_dir)
    key = [*revenue.REPORT_KEY, "is_sub"]
    sources = ["bill_lines", "refunds"]
    lines, refunds = (
        deduplicate_stream(store.stream(name, pace.files_per_batch)) for name in sources
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        ledger = revenue.build_daily_ledger(
            batch, store.read("products"), store.read("tenant_rules")
        )
        club_revenue = commission(net_of_refunds("gross", "refunded"), "revenue_share")
        batch_revenue = store.hold(
            "new-revenue", ledger.withColumn("club_revenue", club_revenue)
        )
        totals = (
            union_all(
                [
                    batch_revenue,
                    store.matching("live_revenue", batch_revenue.select(*key)),
                ]
            )
            .groupBy(*key)
            .agg(
                *revenue.amount_aggregates(),
                F.sum("club_revenue").alias("club_revenue"),
            )
        )
        return [Change("live_revenue", totals, batch_revenue.select(*key))]

    run_stream(
        store,
        sources,
        ["live_revenue"],
        revenue.build_movements(lines, refunds),
        build_changes,
        pace,
    )
    return store.read_or_empty("live_revenue")


def stream_purchase_sessions(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain ``purchase_sessions``: bills sessionized per club and client using ``SESSION_GAP``.

    Each new bill starts as its own session and is merged with nearby stored sessions, so a late
    bill can bridge two sessions and no client history is kept in streaming state.
    """
    store = Store(spark, data_dir, store_dir)
    client_key = ["club_id", "client_id"]
    gap = lit(SESSION_GAP)
    bills = deduplicate_stream(
        store.stream("bills", pace.files_per_batch).dropna(subset=["client_id", "dt"])
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        new_sessions = batch.select(
            *client_key,
            col("dt").alias("first_bill"),
            col("dt").alias("last_bill"),
            lit(1).alias("bill_count"),
            zero_if_null("total_payment_amount").alias("spend"),
        )
        time_bounds = batch.groupBy(*client_key).agg(
            (F.min("dt") - gap).alias("since"), (F.max("dt") + gap).alias("until")
        )
        earliest_date = batch.agg(truncate_to_date(F.min("dt") - gap)).first()[0]
        recent_sessions = store.read_or_empty(
            "purchase_sessions", since=earliest_date or date.max
        )
        nearby_sessions = (
            skew_aware_join(recent_sessions, time_bounds, client_key, "inner")
            .filter(
                (col("last_bill") >= col("since")) & (col("first_bill") <= col("until"))
            )
            .select(*new_sessions.columns)
        )
        sessions = merge_intervals(
            union_all([new_sessions, nearby_sessions]),
            client_key,
            "first_bill",
            "last_bill",
            SESSION_GAP,
        )
        return [
            Change(
                "purchase_sessions",
                sessions,
                nearby_sessions.select(*client_key, "last_bill"),
            )
        ]

    run_stream(store, ["bills"], ["purchase_sessions"], bills, build_changes, pace)
    return store.read_or_empty("purchase_sessions")


def stream_unpaid_bills(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain ``unpaid_bills``: bills that were not paid in full within 30 minutes.

    Bills and payments are stored in ``till_events``, keyed by sale and bill date. Each micro-batch
    recomputes the keys it touches, so bills and payments can arrive in either order and a
    late-arriving record of an on-time payment removes its bill from the table.
    """
    store = Store(spark, data_dir, store_dir)
    sources = ["bills", "payments"]
    events = _union_till_events(
        *(store.stream(name, pace.files_per_batch) for name in sources)
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        affected_events = union_all(
            [batch, store.matching("till_events", batch.select(*SALE_KEY, "day"))]
        )
        reconciled = store.hold(
            "settled-bills", _aggregate_on_time_payments(affected_events)
        )
        unpaid = reconciled.filter(col("paid") < col("total_payment_amount"))
        return [
            Change("till_events", batch),
            Change("unpaid_bills", unpaid, reconciled.select(*SALE_KEY, "dt")),
        ]

    run_stream(
        store, sources, ["unpaid_bills", "till_events"], events, build_changes, pace
    )
    return store.read_or_empty("unpaid_bills")


def _union_till_events(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate and union the bill and payment streams.

    A payment just after midnight may cover the previous day's bill, so it is emitted for both days.
    """
    valid_bills = bills.select(
        *SALE_KEY, "dt", col("total_payment_amount").alias("amount")
    ).dropna()
    bill_events = deduplicate_stream(valid_bills).withColumns(
        {"day": truncate_to_date("dt"), "is_bill": lit(True)}
    )

    paid_at = col("dt_payment")
    payment_events = deduplicate_stream(payments.filter(paid_at.isNotNull())).select(
        *SALE_KEY,
        paid_at.alias("dt"),
        col("payment_amount").alias("amount"),
        explode(
            sequence(
                truncate_to_date(paid_at - lit(PAYMENT_TERM)), truncate_to_date(paid_at)
            )
        ).alias("day"),
        lit(False).alias("is_bill"),
    )
    return union_all([bill_events, payment_events])


def _aggregate_on_time_payments(events: DataFrame) -> DataFrame:
    """Count and sum each bill's on-time payments without a range join.

    A payment at time ``t`` applies to bills issued in ``[t - PAYMENT_TERM, t]``, so it is added to
    a running sum at the start of that interval and subtracted just after the end.
    """
    partition_key = [*SALE_KEY, "day"]
    payments = (
        events.filter(~col("is_bill"))
        .groupBy(*partition_key, "dt")
        .agg(count("*").alias("payments"), total("amount").alias("amount"))
        .withColumn("step", explode(lit([1, -1])))
    )
    bills = events.filter("is_bill").withColumns({"payments": lit(0), "step": lit(0)})
    effective_time = when(col("step") == 1, col("dt") - lit(PAYMENT_TERM)).otherwise(
        col("dt")
    )
    running_window = Window.partitionBy(*partition_key).orderBy(
        effective_time, desc("step")
    )
    metrics = {
        "total_payment_amount": col("amount"),
        "payment_count": F.sum(col("step") * col("payments")).over(running_window),
        "paid": F.sum(col("step") * col("amount")).over(running_window),
    }
    return union_all([bills, payments]).withColumns(metrics).filter("is_bill")
