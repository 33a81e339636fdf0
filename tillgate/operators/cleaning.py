"""Validate and clean raw visits.

Validation steps never drop rows. Each sets ``reason`` on the rows it rejects, unless an earlier
step did, so one pass yields both the valid visits and a complete quarantine. Raw columns are never
modified; results are written to ``dt_entry``, ``dt_exit``, ``duration`` and ``visit_day``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, max_by, when

from tillgate.functions.dates import (
    closing_time,
    duration_minutes,
    start_of_day,
    parse_dayfirst_date,
    parse_visit_time,
)
from tillgate.functions.text import contains_ci
from tillgate.operators.keys import flag_matches, skew_aware_join
from tillgate.schemas import TABLES
from tillgate.settings import CHECK_OUT_GRACE, MAX_STAY_MINUTES, TEST_SURNAME_MARKERS

VISIT_KEY = ["club_id", "visit_id"]


def clean_batch(
    raw: DataFrame,
    clubs: DataFrame,
    corrections: DataFrame | None = None,
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Apply all rules. Test phones and outliers also invalidate related rows in the same batch.

    Pass materialized ``find_suspect_visits`` output as ``suspects`` to scan ``raw`` only once more.
    """
    suspects = find_suspect_visits(raw) if suspects is None else suspects
    visits, suspects = (
        reject_unnamed(
            reject_test_phones(reject_test_surnames(attach_club(df, clubs)), suspects)
        )
        for df in (raw, suspects)
    )
    visits = reject_outlier_duplicates(visits, suspects)
    arrival = col("date_of_arrival")
    if corrections is not None:
        visits = attach_corrections(visits, corrections)
        arrival = coalesce("correction", arrival)
    return reject_unparsable(repair_departure(parse_arrival(visits, arrival)))


def find_suspect_visits(raw: DataFrame) -> DataFrame:
    """Return the few rows that may invalidate others, with the columns those checks need."""
    suspects = raw.filter(is_test_surname() | is_duration_outlier())
    return suspects.select(*VISIT_KEY, "surname", "name", "phone", "duration_min")


def apply_row_level_rules(raw: DataFrame, clubs: DataFrame) -> DataFrame:
    """Apply only the row-level rules, whose results do not depend on how a stream is batched."""
    visits = reject_unnamed(reject_test_surnames(attach_club(raw, clubs)))
    return reject_unparsable(
        repair_departure(parse_arrival(visits, col("date_of_arrival")))
    )


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    return visits.filter(col("reason").isNull())


def rejected(visits: DataFrame) -> DataFrame:
    return visits.filter(col("reason").isNotNull())


def is_test_surname() -> Column:
    return contains_ci("surname", *TEST_SURNAME_MARKERS)


def is_duration_outlier(minutes_col: str = "duration_min") -> Column:
    """Return whether a duration is outside the valid range. Null and NaN are not outliers."""
    value = col(minutes_col)
    return (
        value.isNotNull() & ~isnan(value) & ((value <= 0) | (value > MAX_STAY_MINUTES))
    )


def attach_club(raw: DataFrame, clubs: DataFrame) -> DataFrame:
    """Add the club's closing time and reject visits to unknown clubs."""
    visits = skew_aware_join(raw, clubs.select("club_id", "time_close"), ["club_id"])
    return visits.withColumn("reason", when(col("time_close").isNull(), "unknown_club"))


def reject_test_surnames(visits: DataFrame) -> DataFrame:
    return _reject(visits, test_account=is_test_surname())


def reject_test_phones(visits: DataFrame, suspects: DataFrame) -> DataFrame:
    """Reject visits that share a phone number with a test account at the same club."""
    phones = suspects.filter(is_test_surname() & (col("phone") != "")).select(
        "club_id", "phone"
    )
    flagged = flag_matches(visits, phones, "_test_phone")
    return _reject(flagged, test_account=col("_test_phone")).drop("_test_phone")


def reject_unnamed(visits: DataFrame) -> DataFrame:
    return _reject(visits, unnamed=col("surname").isNull() | col("name").isNull())


def reject_outlier_duplicates(visits: DataFrame, suspects: DataFrame) -> DataFrame:
    """Reject non-outlier duplicates of an outlier visit. The outlier is kept and repaired."""
    outliers = (
        filter_valid_visits(suspects).filter(is_duration_outlier()).select(*VISIT_KEY)
    )
    flagged = flag_matches(visits, outliers, "_has_outlier")
    is_duplicate = col("_has_outlier") & ~is_duration_outlier()
    return _reject(flagged, outlier_twin=is_duplicate).drop("_has_outlier")


def attach_corrections(visits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``correction``: the visit's latest manually corrected arrival time, if any."""
    latest = corrections.groupBy(*VISIT_KEY).agg(
        max_by("date_of_arrival", "seq").alias("correction")
    )
    return skew_aware_join(visits, latest, VISIT_KEY)


def parse_arrival(visits: DataFrame, raw_arrival: Column) -> DataFrame:
    return visits.withColumn("dt_entry", parse_visit_time(raw_arrival))


def repair_departure(visits: DataFrame) -> DataFrame:
    """Set ``dt_exit`` and ``duration``, imputing closing time as the exit for duration outliers."""
    imputed_exit = when(is_duration_outlier(), closing_time("dt_entry", "time_close"))
    return visits.withColumn(
        "dt_exit", imputed_exit.otherwise(parse_visit_time("date_of_departure"))
    ).withColumn("duration", duration_minutes("dt_entry", "dt_exit"))


def reject_unparsable(visits: DataFrame) -> DataFrame:
    return _reject(
        visits.withColumn("visit_day", parse_dayfirst_date("visit_date")),
        bad_entry=col("dt_entry").isNull(),
        bad_exit=col("dt_exit").isNull(),
        bad_visit_date=col("visit_day").isNull(),
    )


def reject_future_visits(visits: DataFrame, run_date: date | Column) -> DataFrame:
    return _reject(visits, future=col("dt_entry") > start_of_day(run_date))


def filter_closed_days(visits: DataFrame, run_date: date) -> DataFrame:
    """Keep visits that began before ``run_date`` and ended within the overnight grace period."""
    today = start_of_day(run_date)
    return visits.filter(
        (col("dt_entry") < today) & (col("dt_exit") < today + lit(CHECK_OUT_GRACE))
    )


def filter_since_last_load(visits: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep visits that began on or after their club's last loaded date."""
    joined = visits.join(watermarks.select("club_id", "loaded_through"), "club_id")
    is_new = col("loaded_through").isNull() | (
        col("dt_entry") >= start_of_day("loaded_through")
    )
    return joined.filter(is_new).drop("loaded_through")


def to_warehouse_schema(visits: DataFrame) -> DataFrame:
    """Conform cleaned visits to the ``total_visits`` schema, dropping personal details."""
    renamed = visits.withColumnsRenamed(
        {"club_id": "id_club", "client_id": "id_client"}
    )
    return TABLES["total_visits"].conform(renamed)


def _reject(visits: DataFrame, **rules: Column) -> DataFrame:
    reasons = (when(condition, reason) for reason, condition in rules.items())
    return visits.withColumn("reason", coalesce("reason", *reasons))
