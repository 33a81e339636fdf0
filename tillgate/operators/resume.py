"""Determine the date range a job needs to fetch or load for each club.

A *period* is a row of ``club_id``, ``first_day`` and ``last_day``, with inclusive bounds.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    from_json,
    lit,
    sequence,
    try_element_at,
)

from tillgate.functions.dates import DAY
from tillgate.settings import FIRST_SALES_DAY


def get_visit_resume_points(
    last_entry_dates: Mapping[str, str], clubs: DataFrame
) -> DataFrame:
    """Return each club's ``loaded_through`` and ``resume_day`` from its last stored entry date.

    A new club starts on its opening day.
    """
    return _compute_resume_points(last_entry_dates, clubs, col("dt_open"))


def get_sales_resume_points(
    last_payment_dates: Mapping[str, str], clubs: DataFrame, from_opening: bool = False
) -> DataFrame:
    """Return each club's sales and refund resume point from its last stored payment date.

    A club with no payments starts on ``FIRST_SALES_DAY``, or its opening day if ``from_opening``.
    """
    default_start = col("dt_open") if from_opening else lit(FIRST_SALES_DAY)
    return _compute_resume_points(last_payment_dates, clubs, default_start)


def _compute_resume_points(
    watermarks: Mapping[str, str], clubs: DataFrame, default_start: Column
) -> DataFrame:
    watermark_map = from_json(lit(json.dumps(watermarks)), "map<string, string>")
    watermark = try_element_at(watermark_map, "club_id").cast("date")
    resume_day = coalesce(date_add(watermark, 1), default_start)
    return clubs.select(
        "club_id", watermark.alias("loaded_through"), resume_day.alias("resume_day")
    )


def build_periods_through_yesterday(
    clubs: DataFrame, first_day: Column, run_date: date
) -> DataFrame:
    """Build a period for each club from ``first_day`` through the day before ``run_date``."""
    return clubs.withColumns({"first_day": first_day, "last_day": lit(run_date - DAY)})


def build_full_history_periods(clubs: DataFrame, run_date: date) -> DataFrame:
    return build_periods_through_yesterday(clubs, col("dt_open"), run_date)


def days_due(resume_points: DataFrame, run_date: date) -> DataFrame:
    return build_periods_through_yesterday(resume_points, col("resume_day"), run_date)


def explode_periods_to_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``day``, dropping periods that end before they start."""
    valid_periods = periods.filter(col("first_day") <= col("last_day"))
    return valid_periods.withColumn("day", explode(sequence("first_day", "last_day")))


def filter_replies_by_period(
    replies: DataFrame, feeds: Sequence[str], periods: DataFrame
) -> DataFrame:
    """Return the replies from ``feeds`` whose ``day`` falls within their club's period."""
    return (
        replies.filter(col("feed").isin(*feeds))
        .join(periods.select("club_id", "first_day", "last_day"), "club_id")
        .filter(col("day").between(col("first_day"), col("last_day")))
        .select(*replies.columns)
    )
