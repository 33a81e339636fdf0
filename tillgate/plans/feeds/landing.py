"""Shared helpers for loads that read the landing zone, the table of raw API responses."""

import hashlib
import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillgate.functions.dates import start_of_day
from tillgate.operators.keys import filter_new_keys
from tillgate.operators.replies import is_first_row_of_reply, find_problem_replies
from tillgate.operators.resume import (
    filter_replies_by_period,
    build_full_history_periods,
)
from tillgate.schemas import SALES_TABLES, VISIT_TABLES
from tillgate.sources import files
from tillgate.sources.store import Change, Store, build_load_label
from tillgate.sources.tables import Tables


def get_last_reply_id(tables: Tables) -> int:
    return tables.read_or_empty("api_replies").agg(F.max("reply_id")).first()[0] or 0


def build_feed_load_label(
    store: Store,
    job: str,
    run_date: date,
    club: str | None = None,
    corrects: bool = False,
) -> str:
    """Build a load label that fingerprints the load's inputs and serves as its idempotency key.

    The label changes when new responses land, the club registry changes or stored rows are
    deleted, which may rewind a resume point. A job with ``corrects`` set deletes rows itself,
    so its label tracks rebuilds instead of deletions.
    """
    scope = store.club_id(club) if club else "all"
    replies_path = store.locate("api_replies")
    states = map(store.notes.state, (*VISIT_TABLES, *SALES_TABLES))
    inputs = [
        replies_path and files.get_file_count_and_size(store.spark, replies_path),
        store.digest("clubs"),
        [state.rebuilt if corrects else state.corrected for state in states],
    ]
    return build_load_label(
        job, run_date, scope, hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    )


def read_all_replies(
    tables: Tables,
    feed: str,
    run_date: date,
    landed_since: date | None = None,
    club: str | None = None,
) -> DataFrame:
    """Read a feed's responses from each club's opening date through the day before ``run_date``.

    If ``landed_since`` is set, responses fetched before that date are excluded.
    """
    replies = tables.read("api_replies", club)
    if landed_since:
        replies = replies.filter(col("fetched_at") >= start_of_day(landed_since))
    return filter_replies_by_period(
        replies, [feed], build_full_history_periods(tables.read("clubs"), run_date)
    )


def read_due_replies(
    tables: Tables, feeds: Sequence[str], periods: DataFrame
) -> DataFrame:
    """Read the responses within ``periods``, which holds one date range per club.

    Months before the earliest period are pruned, and per-club date filters are pushed down.
    """
    nonempty_periods = periods.filter(col("first_day") <= col("last_day")).collect()
    clubs_by_range: dict[tuple[date, date], list[str]] = {}
    for period in nonempty_periods:
        clubs_by_range.setdefault((period.first_day, period.last_day), []).append(
            period.club_id
        )
    predicates = (
        col("club_id").isin(club_ids) & col("day").between(*date_range)
        for date_range, club_ids in clubs_by_range.items()
    )
    start_date = min((period.first_day for period in nonempty_periods), default=None)
    replies = tables.read("api_replies", since=start_date).filter(
        col("feed").isin(*feeds)
    )
    return replies.filter(reduce(operator.or_, predicates, lit(False)))


def find_reply_gaps(decoded: DataFrame) -> DataFrame:
    """Return the failed, malformed or unexpectedly empty responses among those a load decoded."""
    return find_problem_replies(decoded.filter(is_first_row_of_reply()))


def build_idempotent_log_append(
    tables: Tables, log_table: str, df: DataFrame
) -> Change:
    """Build a change that appends rows to a log table, skipping reply IDs already logged."""
    return Change(
        log_table, filter_new_keys(df, tables.read_or_empty(log_table), ["reply_id"])
    )
