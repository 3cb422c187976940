"""Expressions for parsing CSV stored in a string column, where Spark's file reader cannot be used.

The patterns use possessive quantifiers, which Java matches in linear time and without recursion,
so a field may be of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LINE = r"(?:[^\r\n]++|\r(?!\n))++"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'
_FIELD_AND_COMMA = r'((?:[^",]++|"[^"]*+"|")*+),'


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def first_line(text: Column) -> Column:
    """Return the first non-empty line without its BOM or line terminator, or null if there is none."""
    return _strip_bom(regexp_substr(_strip_bom(text), lit(_LINE)))


def split_records(text: Column) -> Column:
    """Split text into records on unquoted LF or CRLF, skipping empty lines."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def parse_field(field: Column) -> Column:
    """Unquote a field, returning null for both quoted and unquoted empty values."""
    return when(~field.isin("", '""'), unquote(field))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strict_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer; null if malformed or out of range."""
    return when(matches(text, "-?[0-9]++"), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double; null if malformed."""
    return when(matches(text, r"-?[0-9]++(?:\.[0-9]++)?"), text.try_cast("double"))
