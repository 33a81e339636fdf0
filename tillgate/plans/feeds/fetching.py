"""Feed ingestion into the landing zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by

from tillgate.functions.dates import truncate_to_date
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.replies import FEEDS, REQUEST_KEY, inspect_replies
from tillgate.operators.resume import (
    explode_periods_to_days,
    build_full_history_periods,
)
from tillgate.plans.feeds.landing import build_feed_load_label, get_last_reply_id
from tillgate.plans.feeds.planning import plan_due_requests
from tillgate.settings import RUN_DATE
from tillgate.sources.club_api import ClubApi, fetch_replies
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders


def feed_fetch_live(
    spark: SparkSession,
    data_dir: Folders,
    *,
    api: ClubApi,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
    from_opening: bool = False,
) -> DataFrame:
    """Fetch due and previously failed days from the club servers into the landing zone.

    ``from_opening`` backfills from each club's opening date. Days with a valid response are
    skipped, so a rerun only retries failures. Earlier request outcomes are stored in
    ``reply_log`` to avoid reparsing old response bodies. Returns the new responses without
    their bodies, with the record count in ``records`` and any error in ``trouble``.
    """
    store = Store(spark, data_dir, store_dir)
    clubs = store.read("clubs", club)
    if unconfigured := clubs.filter(~col("club_id").isin(list(api.servers))).take(10):
        raise ValueError(
            f"No server is given for {', '.join(c.club_name for c in unconfigured)}"
        )

    def build_changes() -> list[Change]:
        if from_opening:
            days = explode_periods_to_days(build_full_history_periods(clubs, run_date))
            due = days.withColumn("feed", explode(lit(list(FEEDS))))
        else:
            due = plan_due_requests(store, run_date, club)
        logged = store.read_or_empty("reply_log")
        landed = store.read_or_empty("api_replies")
        if (last_logged_id := logged.agg(F.max("reply_id")).first()[0]) is not None:
            landed = landed.filter(col("reply_id") > last_logged_id)
        unlogged = materialize(inspect_replies(landed))
        past_day_replies = union_all([logged, unlogged]).filter(col("day") < run_date)
        replies = skew_aware_join(past_day_replies, clubs, ["club_id"], "semi")
        fetched = materialize(
            fetch_replies(
                find_unanswered_days(due, replies), api, get_last_reply_id(store) + 1
            )
        )
        return [Change("api_replies", fetched), Change("reply_log", unlogged)]

    label = build_feed_load_label(
        store, "fetch-all" if from_opening else "fetch", run_date, club
    )
    store.load(label, build_changes)
    return inspect_replies(store.added_by(label, "api_replies")).drop("fetched_at")


def find_unanswered_days(due_requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the feed, club and day of due or previously sent requests with no final response.

    A response is final if it is the latest for its request, is valid and was fetched after the
    requested day. Days with no sales or refunds are retried however often they come back empty.
    """
    is_final = col("trouble").isNull() & (truncate_to_date("fetched_at") > col("day"))
    return (
        union_all([due_requests.select(*REQUEST_KEY), replies])
        .groupBy(*REQUEST_KEY)
        .agg(max_by(is_final, "reply_id").alias("settled"))
        .filter(~col("settled").eqNullSafe(True))
        .select(*REQUEST_KEY)
    )
