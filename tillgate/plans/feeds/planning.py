"""Resume points and request planning for incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode, greatest, lit, when

from tillgate.operators.keys import union_all
from tillgate.operators.replies import (
    REQUEST_KEY,
    inspect_replies,
    find_problem_replies,
)
from tillgate.operators.resume import (
    explode_periods_to_days,
    days_due,
    get_sales_resume_points,
    get_visit_resume_points,
)
from tillgate.settings import RUN_DATE
from tillgate.sources.club_api import describe_requests
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders, Tables


def resume_points(
    spark: SparkSession, data_dir: Folders, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the resume date and lag in days of each club's visit and sales loads."""
    lag_days = greatest(datediff(lit(run_date), "resume_day"), lit(0))
    return _read_resume_points(Tables(spark, data_dir)).select(
        "club_id",
        "feed",
        col("loaded_through").alias("last_day"),
        "resume_day",
        lag_days.alias("days_due"),
    )


def request_windows(
    spark: SparkSession, data_dir: Folders, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Plan one request per club, feed and pending day, through the day before ``run_date``."""
    return describe_requests(plan_due_requests(Tables(spark, data_dir), run_date))


def fetch_gaps(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """List failed, malformed and unexpectedly empty responses, and whether a retry succeeded.

    Days with no successful retry are published as ``days_to_ask_again``.
    """
    store = Store(spark, data_dir, store_dir)
    gaps = find_problem_replies(materialize(inspect_replies(store.read("api_replies"))))
    store.publish(
        "days_to_ask_again",
        gaps.filter(~col("recovered")).select(*REQUEST_KEY).distinct(),
    )
    return gaps


def plan_due_requests(
    tables: Tables, run_date: date, club: str | None = None
) -> DataFrame:
    """Return each club, feed and day not yet loaded. Refunds share the sales resume point."""
    days = explode_periods_to_days(
        days_due(_read_resume_points(tables, club), run_date)
    )
    feeds = when(col("feed") == "sales", lit(["sales", "refunds"])).otherwise(
        array("feed")
    )
    return days.select("club_id", explode(feeds).alias("feed"), "day")


def _read_resume_points(tables: Tables, club: str | None = None) -> DataFrame:
    clubs = tables.read("clubs", club)
    points_by_feed = {
        "visits": get_visit_resume_points(tables.last_days("total_visits"), clubs),
        "sales": get_sales_resume_points(tables.last_days("payments"), clubs),
    }
    return union_all(
        df.withColumn("feed", lit(feed)) for feed, df in points_by_feed.items()
    )
