"""Incrementally maintained daily summary tables that let reports avoid a full history scan.

``ledger`` holds revenue and ``attendance`` holds visits. ``ledger_products`` records the products
of each club and month with the division they were booked under. It identifies the months to
recompute when a product's division changes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tillgate.functions.dates import truncate_to_month
from tillgate.operators import revenue, scorecard
from tillgate.operators.clients import get_first_contacts
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.products import get_current_divisions
from tillgate.plans.reports.revenue import read_ledger, read_movements
from tillgate.plans.reports.weekly import read_attendance, read_visits
from tillgate.schemas import VISIT_TABLES
from tillgate.session import run_concurrently
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store, build_load_label

_FACT_TABLES = ("bill_lines", "refunds")
_CLUB_MONTH_KEY = ["club_id", "month"]


def current_ledger(store: Store) -> DataFrame:
    """Refresh the stored ledger and return it.

    Recomputes only the months loaded since the last refresh and the club-months with a product
    whose division changed. A rule change or a source table rebuild triggers a full refresh.
    """
    if not all(map(store.holds, _FACT_TABLES)):
        return materialize(read_ledger(store))
    with _track_changed_months(store, "ledger", _FACT_TABLES, "tenant_rules") as months:
        if months is None:
            tables = _build_ledger_tables(store, read_movements(store))
            run_concurrently(
                store.spark,
                [partial(store.rebuild, *table) for table in tables.items()],
            )
        else:
            _refresh_ledger(store, months)
    return store.read("ledger")


def current_attendance(store: Store) -> DataFrame:
    """Refresh the stored daily attendance and return it aggregated by week.

    Recomputes only the months with new visits or clients, or with a new client whose first contact
    was backdated. A club registry change or a source table rebuild triggers a full refresh.
    """
    if not all(map(store.holds, VISIT_TABLES)):
        return read_attendance(store)
    with _track_changed_months(store, "attendance", VISIT_TABLES, "clubs") as months:
        if months is None:
            clients = store.read("total_clients")
            store.rebuild(
                "attendance",
                scorecard.aggregate_daily_attendance(read_visits(store), clients),
            )
        else:
            _refresh_attendance(store, months)
    return scorecard.aggregate_weekly_attendance(store.read("attendance"))


@contextmanager
def _track_changed_months(
    store: Store, summary: str, sources: Sequence[str], settings: str
) -> Iterator[set[str] | None]:
    """Yield the source months changed since the last refresh, or None if a full refresh is needed.

    The summary is marked as up to date when the ``with`` block exits successfully.
    """
    states = {name: store.state(name) for name in sources}
    digest = store.digest(settings)
    checkpoint = store.notes.read(summary)
    last_versions = (
        checkpoint["versions"]
        if checkpoint and checkpoint["settings"] == digest
        else {}
    )
    if last_versions and all(
        states[name].rebuilt <= last_versions[name] for name in sources
    ):
        yield set().union(
            *(states[name].changed_since(last_versions[name]) for name in sources)
        )
    else:
        if checkpoint:
            store.notes.write(summary, None)
        yield None
    versions = {name: state.version for name, state in states.items()}
    store.notes.write(summary, {"settings": digest, "versions": versions})


def _refresh_attendance(store: Store, loaded_months: set[str]) -> None:
    clients = store.read("total_clients")
    join_keys = ["newcomer", "date"]
    new_client_rows = store.partitioned("attendance").filter(isnotnull("newcomer"))
    stale_rows = skew_aware_join(
        new_client_rows, get_first_contacts(clients).toDF(*join_keys), join_keys, "anti"
    )
    if months := sorted(loaded_months | _collect_months(stale_rows)):
        visits = store.partitioned("total_visits").filter(col("month").isin(months))
        reported_visits = scorecard.select_reported_visits(visits, store.read("clubs"))
        attendance = scorecard.aggregate_daily_attendance(reported_visits, clients)
        _replace_months(store, months, {"attendance": attendance})


def _refresh_ledger(store: Store, loaded_months: set[str]) -> None:
    current_divisions = get_current_divisions(store.read("products")).toDF(
        "product_id", "division_now"
    )
    ledger_products = skew_aware_join(
        store.partitioned("ledger_products"), current_divisions, ["product_id"]
    )
    division_changed = ~col("division").eqNullSafe(col("division_now"))
    stale_club_months = materialize(
        ledger_products.filter(division_changed).select(*_CLUB_MONTH_KEY).distinct()
    )
    months = sorted(loaded_months | _collect_months(stale_club_months))
    if not months:
        return
    is_loaded_month = col("month").isin(sorted(loaded_months))

    def read_reclassified_months(name: str, join_type: str) -> DataFrame:
        df = store.partitioned(name).filter(
            col("month").isin(months) & ~is_loaded_month
        )
        return skew_aware_join(df, stale_club_months, _CLUB_MONTH_KEY, join_type)

    def read_affected_rows(name: str) -> DataFrame:
        dfs = [
            store.partitioned(name).filter(is_loaded_month),
            read_reclassified_months(name, "semi"),
        ]
        return union_all(dfs).drop("month", "load").distinct()

    recomputed_tables = _build_ledger_tables(
        store, revenue.build_movements(*map(read_affected_rows, _FACT_TABLES))
    )
    merged_tables = {
        name: union_all([df, read_reclassified_months(name, "anti")])
        for name, df in recomputed_tables.items()
    }
    _replace_months(store, months, merged_tables)


def _collect_months(df: DataFrame) -> set[str]:
    return {row.month for row in df.select("month").distinct().collect()}


def _replace_months(
    store: Store, months: list[str], tables: dict[str, DataFrame]
) -> None:
    changes = [Change(name, df, sections=months) for name, df in tables.items()]
    store.load(build_load_label("refresh", uuid4().hex), lambda: changes)


def _build_ledger_tables(store: Store, movements: DataFrame) -> dict[str, DataFrame]:
    products = store.read("products")
    rules = store.read("tenant_rules")
    product_totals = materialize(
        revenue.aggregate_by_product(movements, products, rules)
    )
    month_start = truncate_to_month("date").alias("first_day")
    return {
        "ledger": revenue.aggregate_ledger(product_totals),
        "ledger_products": product_totals.select(
            "club_id", month_start, "product_id", "division"
        ).distinct(),
    }
