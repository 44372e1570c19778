"""Strict parsers for CSV lines and field values.

Spark's CSV reader applies one header to all files and tolerates malformed quoting; its casts
accept tabs, ``NaN`` and ``1d`` in numeric input. These expressions return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)

from tallyreel.functions.scores import finite_or_null

# An RFC 4180 field. Possessive quantifiers keep matching time linear in the line length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as BIGINT. Return null on invalid input or overflow."""
    return when(trim(text).rlike(_INTEGER), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal number as DOUBLE. Return null if it is invalid or non-finite."""
    return finite_or_null(when(trim(text).rlike(_DECIMAL), text).try_cast("double"))


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return nullif(text, lit(""))
