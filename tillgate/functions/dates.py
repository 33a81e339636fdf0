"""Column expressions for dates and the clubs' local timestamps.

All timestamps are ``timestamp_ntz`` and are never converted to instants here, so results do not
depend on the session time zone or its daylight-saving gaps.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_add,
    date_format,
    dayofmonth,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_replace,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

from tillgate.functions import ColumnOrName, column
from tillgate.schemas import TIME

NO_MONTH = "none"

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The visit feed uses day.month.year hour:minute:second, not always zero-padded.
_DAY_FIRST_DATE_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(?!0000)(\d{4})"
_TIME_OF_DAY_PATTERN = r"( \d{1,2}:\d{1,2}:\d{1,2})"

# The sales feeds use ISO 8601, some with a space instead of the T or with a UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)


def _parse_day_first(text: ColumnOrName, pattern: str) -> Column:
    iso_text = regexp_replace(text, pattern, "$3-$2-$1$4")
    return when(column(text).rlike(pattern), iso_text).try_cast(TIME)


def parse_visit_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like '2.06.2025 9:05:00'; null for other formats or invalid values."""
    return _parse_day_first(text, rf"{_DAY_FIRST_DATE_PATTERN}{_TIME_OF_DAY_PATTERN}\z")


def parse_dayfirst_date(text: ColumnOrName) -> Column:
    """Parse a date like '2.06.2025' with an optional time; null if either part is invalid."""
    return truncate_to_date(
        _parse_day_first(text, rf"{_DAY_FIRST_DATE_PATTERN}{_TIME_OF_DAY_PATTERN}?\z")
    )


def parse_birth_date(text: ColumnOrName) -> Column:
    """Parse a leading zero-padded 'dd.MM.yyyy' date, ignoring any trailing text."""
    return parse_dayfirst_date(regexp_extract(text, r"^\d{2}\.\d{2}\.\d{4}", 0))


def parse_document_time(text: ColumnOrName) -> Column:
    """Parse a point-of-sale timestamp, dropping any UTC offset to keep the sale's local date."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(TIME)


def truncate_to_date(ts: ColumnOrName) -> Column:
    return column(ts).cast("date")


def truncate_to_week(ts: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return trunc(truncate_to_date(ts), "week")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_date(ts), "month")


def start_of_day(ts: ColumnOrName | date) -> Column:
    """Return the timestamp at 00:00 on the same date."""
    return (lit(ts) if isinstance(ts, date) else truncate_to_date(ts)).cast(TIME)


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return start_of_day(ts) + make_dt_interval(hours=hour(ts))


def is_weekend(ts: ColumnOrName) -> Column:
    return weekday(truncate_to_date(ts)) >= 5


def month_name(ts: ColumnOrName) -> Column:
    """Return the full English month name, such as 'June'."""
    return date_format(truncate_to_month(ts), "MMMM")


def month_label(ts: ColumnOrName) -> Column:
    """Format the month as 'yyyy-MM', or return 'none' for a null timestamp."""
    return coalesce(
        substring_index(truncate_to_date(ts).cast("string"), "-", 2), lit(NO_MONTH)
    )


def week_label(monday: ColumnOrName) -> Column:
    """'2025-06-02/2025-06-08'."""
    return concat_ws(
        "/", column(monday).cast("string"), date_add(monday, 6).cast("string")
    )


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the units elapsed, truncated toward zero; negative if ``end`` precedes ``start``."""
    return call_function("div", column(end) - column(start), lit(unit))


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    return elapsed_units(start, end, MINUTE)


def completed_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age on a date. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(value: ColumnOrName) -> Column:
        return year(value) * 10000 + month(value) * 100 + dayofmonth(value)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10000)


def closing_time(arrival: ColumnOrName, time_close: ColumnOrName) -> Column:
    """Return the club's closing timestamp on the arrival date; '00:00' means end of day."""
    time_of_day = when(column(time_close) == "00:00", "24:00").otherwise(
        column(time_close)
    )
    return start_of_day(arrival) + time_of_day.try_cast("interval hour to minute")
