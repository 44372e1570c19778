"""UTC calendar arithmetic on Unix seconds, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    hour,
    minute,
    second,
    trunc,
    unix_date,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 31_557_600

_EPOCH = date(1970, 1, 1)


def in_years(ts: str, first_year: int = 1, last_year: int = 9999) -> Column:
    """Check whether a Unix timestamp falls within an inclusive range of UTC years.

    Present-day timestamps given in milliseconds fall outside the range.
    """
    start = (date(first_year, 1, 1) - _EPOCH).days * SECONDS_PER_DAY
    end = ((date(last_year, 12, 31) - _EPOCH).days + 1) * SECONDS_PER_DAY
    return col(ts).between(start, end - 1)


def utc_day(ts: str) -> Column:
    """Return the days since 1970-01-01, or null outside the years 1 to 9999."""
    return when(in_years(ts), floor(col(ts) / SECONDS_PER_DAY)).cast("int")


def utc_date(ts: str) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    return date_from_unix_date(utc_day(ts))


def utc_month(ts: str) -> Column:
    """Return the first day of the UTC month, or null outside the years 1 to 9999."""
    return trunc(utc_date(ts), "month")


def utc_year(ts: str) -> Column:
    """Return the UTC year, or null outside the years 1 to 9999."""
    return year(utc_date(ts))


def to_unix_seconds(ts_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to Unix seconds, dropping fractional seconds."""
    days = unix_date(col(ts_ntz).cast("date")).cast("bigint")
    second_of_day = hour(ts_ntz) * 3600 + minute(ts_ntz) * 60 + second(ts_ntz)
    return days * SECONDS_PER_DAY + second_of_day
