"""Exact decimal arithmetic on monetary amounts, and derived ratios for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from tillgate.functions import ColumnOrName, column
from tillgate.schemas import COMMISSION, MONEY_TOTAL, PERCENT


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts across rows, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def array_total(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    zero = lit(0).cast(MONEY_TOTAL)
    array_sum = aggregate(
        amounts, zero, lambda acc, x: (acc + zero_if_null(x)).cast(MONEY_TOTAL)
    )
    return coalesce(array_sum, zero)


def net_of_refunds(gross: ColumnOrName, refunded: ColumnOrName) -> Column:
    return (column(gross) - column(refunded)).cast(MONEY_TOTAL)


def commission(net: ColumnOrName, share_pct: ColumnOrName) -> Column:
    """Return ``share_pct`` percent of ``net``. A decimal scale of 6 keeps the result exact."""
    product = column(net).cast(MONEY_TOTAL) * column(share_pct).cast(PERCENT)
    return (product * lit(Decimal("0.01"))).cast(COMMISSION)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    # Adding 0.0 normalizes the -0.0 that results from dividing zero by a negative number.
    return (
        try_divide(column(numerator).cast("double"), column(denominator).cast("double"))
        + 0.0
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return safe_divide(column(numerator) * 100, denominator)


def floor_divide(amount: ColumnOrName, count: Column) -> Column:
    """Integer-divide by a count, rounding toward negative infinity; null if the count is 0."""
    dividend = floor(amount).cast("bigint")
    return when(
        count > 0, call_function("div", dividend - pmod(dividend, count), count)
    )
