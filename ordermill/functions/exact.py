"""Exact arithmetic for monetary amounts, scores and rates.

Sums of doubles depend on task order, and a double cannot exactly represent a midpoint such as 1.005. Amounts are
therefore summed as integer cents and divided as decimals, rounding half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rint, try_divide


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return try_divide(
        _to_column(dividend).cast("decimal(19,0)"),
        _to_column(divisor).cast("decimal(19,0)"),
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return rint(_to_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents back to an amount as a double."""
    return _to_column(cents) / 100


def rounded_mean(total: Column | str, count: Column | str, scale: int) -> Column:
    """Return the mean from an integer total, rounded to ``scale`` decimal places; null if ``count`` is 0."""
    return F.round(_safe_divide(total, count), scale).cast("double")


def mean_of_cents(total_cents: Column | str, count: Column | str) -> Column:
    """Return the mean amount from a total in cents, rounded to two decimal places; null if ``count`` is 0."""
    return from_cents(rounded_mean(total_cents, count, 0))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio of integers as a percentage with two decimal places; null if ``denominator`` is 0."""
    return (F.round(_safe_divide(numerator, denominator), 4) * 100).cast("double")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded percentage; null if ``denominator`` is 0."""
    return try_divide(_to_column(numerator) * 100.0, _to_column(denominator))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def percent_true(flag: Column | str) -> Column:
    """Aggregate function: return the unrounded percentage of non-null values that are true."""
    return percent(count_if(flag), F.count(flag))
