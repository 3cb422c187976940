"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, to_date, trunc, year

TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def parse_time_sql(column: str) -> str:
    """Build a SQL expression that parses ``YYYY-MM-DD[ HH:MM:SS]`` and raises on any other string.

    A plain cast would accept truncated timestamps or ones with a time zone, and would silently turn
    malformed strings into null outside ANSI mode.
    """
    parse_sql = f"if({column} RLIKE '(?s)^{TIME_PATTERN}(?!.)', try_cast({column} AS timestamp_ntz), NULL)"
    error_sql = (
        f"raise_error(concat('{column} holds text that is no time: ', {column}))"
    )
    return f"coalesce({parse_sql}, if({column} IS NULL, NULL, {error_sql}))"


def timestamp_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(to_date(timestamp), "month").cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_date(timestamp), "week")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds between two timestamp columns; negative if the end precedes the start."""
    return (col(end_col) - col(start_col)).cast("long")
