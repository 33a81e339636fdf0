"""The weekly scorecard and its underlying visit metrics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.functions.dates import truncate_to_date
from tillgate.operators import scorecard
from tillgate.operators.clients import get_first_contacts
from tillgate.operators.keys import skew_aware_join
from tillgate.plans.reports.revenue import read_ledger
from tillgate.settings import FIRST_REPORTED_DAY, SCORECARD_CATEGORIES
from tillgate.sources.csv_files import write_sheets
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables


def weekly_scorecard(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
    categories: Mapping[str, str] = SCORECARD_CATEGORIES,
) -> DataFrame:
    """Publish revenue, average bill, visits, client growth, hours and tenant shares by week.

    ``categories`` lists the tenant categories that get dedicated columns, keyed by column suffix.
    """
    store = Store(spark, data_dir, store_dir)
    ledger = read_ledger(store, club)
    attendance = read_attendance(store, club)
    return publish_scorecard(store, ledger, attendance, club, categories)


def scorecard_matrix(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    club: str | None = None,
    categories: Mapping[str, str] = SCORECARD_CATEGORIES,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the scorecard as one CSV sheet per club, with metrics as rows and weeks as columns.

    ``labels`` maps metric names and 'week_label' to display names. Returns one row per cell.
    """
    store = Store(spark, data_dir, store_dir)
    scorecard_df = scorecard.scorecard(
        read_ledger(store, club), read_attendance(store, club), categories
    )
    cells = scorecard.unpivot_scorecard(materialize(scorecard_df))
    write_sheets(
        scorecard.build_sheet_rows(cells, labels or {}),
        f"{store.root}/scorecard_sheets",
        "club_id",
    )
    return cells.filter(col("row_no") > 0).select(
        "club_id", "row_no", "metric", "column_no", "week_label", "value"
    )


def weekly_visit_metrics(
    spark: SparkSession, data_dir: Folders, *, club: str | None = None
) -> DataFrame:
    """Return each club's weekly visits, hours by ticket type, new clients and client base size."""
    return scorecard.with_client_base(read_attendance(Tables(spark, data_dir), club))


def club_visits_with_clients(
    spark: SparkSession,
    data_dir: Folders,
    *,
    name_part: str = "упальн",
    since: date = FIRST_REPORTED_DAY,
) -> DataFrame:
    """Return visits with the client's first contact date, a first-visit flag and the ticket type.

    Only clubs whose name contains ``name_part`` are included; the default matches the bathhouses.
    """
    tables = Tables(spark, data_dir)
    clubs = tables.read("clubs").filter(col("club_name").contains(name_part))
    visits = scorecard.select_reported_visits(tables.read("total_visits"), clubs, since)
    return skew_aware_join(
        visits, get_first_contacts(tables.read("total_clients")), ["id_client"]
    ).select(
        "visit_id",
        "id_club",
        "club_name",
        "id_client",
        "dt_entry",
        "duration",
        "week",
        "first_contact",
        truncate_to_date("dt_entry").eqNullSafe(col("first_contact")).alias("is_first"),
        "type_visit",
    )


def read_visits(tables: Tables, club: str | None = None) -> DataFrame:
    return scorecard.select_reported_visits(
        tables.read("total_visits", club), tables.read("clubs")
    )


def read_attendance(tables: Tables, club: str | None = None) -> DataFrame:
    daily_attendance = scorecard.aggregate_daily_attendance(
        read_visits(tables, club), tables.read("total_clients")
    )
    return scorecard.aggregate_weekly_attendance(daily_attendance)


def publish_scorecard(
    store: Store,
    ledger: DataFrame,
    attendance: DataFrame,
    club: str | None = None,
    categories: Mapping[str, str] = SCORECARD_CATEGORIES,
) -> DataFrame:
    scorecard_df = scorecard.scorecard(ledger, attendance, categories)
    return store.publish(
        store.scoped("scorecard", club), scorecard_df, scorecard.WEEK_KEY
    )
