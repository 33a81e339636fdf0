"""Unit tests for column expressions, evaluated on single values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import at, day
from tillgate.functions import dates, money, text
from tillgate.functions.tickets import ticket_type


@pytest.fixture
def value(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def timestamp_lit(iso: str):
    return lit(iso).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("02.06.2025 10:00:09", at("2025-06-02 10:00:09")),
        ("2.6.2025 6:0:0", at("2025-06-02 06:00")),
        ("09.03.2025 02:30:00", at("2025-03-09 02:30")),
        ("29.02.2025 10:00:00", None),
        ("02.06.2025 10:00:60", None),
        ("02.06.0000 10:00:00", None),
        ("02.06.2025 10:00:00\n", None),
        ("2025-06-02 10:00:00", None),
        ("02.06.2025", None),
    ],
)
def test_parse_visit_time_is_strict(value, written, expected):
    assert value(dates.parse_visit_time(lit(written))) == expected


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("2025-06-02T00:30:00+07:00", at("2025-06-02 00:30")),
        ("2025-06-02 00:30:00", at("2025-06-02 00:30")),
        ("2025-06-02", None),
        ("2025-13-02T00:30:00", None),
    ],
)
def test_parse_document_time_preserves_local_time(value, written, expected):
    assert value(dates.parse_document_time(lit(written))) == expected


def test_duration_minutes_truncates_toward_zero(value):
    start = timestamp_lit("2025-06-02 10:00:00")
    end = timestamp_lit("2025-06-02 10:30:59")
    assert value(dates.duration_minutes(start, end)) == 30
    assert value(dates.duration_minutes(end, start)) == -30


def test_week_label_spans_year_boundary(value):
    assert (
        value(
            dates.week_label(
                dates.truncate_to_week(timestamp_lit("2025-01-05 23:59:59"))
            )
        )
        == "2024-12-30/2025-01-05"
    )


@pytest.mark.parametrize(
    ("on", "age"), [("2022-02-28", 17), ("2022-03-01", 18), ("2004-02-28", -1)]
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(value, on, age):
    assert value(dates.completed_years(lit(day("2004-02-29")), lit(day(on)))) == age


@pytest.mark.parametrize(
    ("amount", "count", "expected"),
    [("7.5", 2, 3), ("-0.000001", 3, -1), ("-6", 3, -2), ("5", 0, None)],
)
def test_floor_division(value, amount, count, expected):
    assert (
        value(money.floor_divide(lit(Decimal(amount)), col("id") + count)) == expected
    )


def test_commission_is_not_rounded(value):
    commission = money.commission(lit(Decimal("0.01")), lit(Decimal("12.25")))
    assert value(commission) == Decimal("0.001225")


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("Абонемент «ПОЛНЫЙ ДЕНЬ»", "full"),
        ("АБОНЕМЕНТ", "season"),
        ("Полный\xa0день", "hours"),
        (None, "hours"),
    ],
)
def test_ticket_types(value, name, kind):
    assert value(ticket_type(lit(name).cast("string"))) == kind


# The phone numbers are fake.
@pytest.mark.parametrize(
    ("phone", "key"),
    [("+7 (000) 111-22-33", "0001112233"), ("70000000000", None), ("123456789", None)],
)
def test_normalize_phone(value, phone, key):
    assert value(text.normalize_phone(lit(phone))) == key
