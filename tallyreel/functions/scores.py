"""Column expressions for validating, bucketing and rounding scores."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_number, rint, struct, when

# The inclusive high-score threshold, the score bucket width, and the valid rating values.
HIGH_SCORE = 3.5
BUCKET_WIDTH = 0.5
HALF_STAR_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Computed values are rounded to this many places before ranking, so that floating-point noise
# does not break true ties.
TIE_DECIMALS = 10

# Doubles of at least this magnitude are integers and may overflow the BIGINT that floor() returns.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN or infinity, null for null.

    Uses a range predicate so that it can be pushed down to Parquet.
    """
    return _to_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def truncate_score(score: Column | str) -> Column:
    """Truncate the score toward zero, keeping it as a double."""
    return _to_column(score) - _to_column(score) % 1


def score_bucket(score: Column | str, width: float = BUCKET_WIDTH) -> Column:
    """Round the score down to a multiple of ``width``."""
    scaled = _to_column(score) / width
    return when(
        F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, floor(scaled) * width
    ).otherwise(_to_column(score))


def bucket_label(bucket: Column | str, decimals: int = 1) -> Column:
    """Format a bucket as a string, such as ``3.5`` or ``1,000.0``."""
    return format_number(bucket, decimals)


def round_for_ranking(value: Column | str) -> Column:
    """Round a value so that results differing only by floating-point noise compare equal."""
    # Avoid round(), which converts through a decimal string for every row.
    return rint(_to_column(value) * 10.0**TIE_DECIMALS) / 10.0**TIE_DECIMALS + 0.0


def rating_pair(user_id: Column | str, rating: Column | str) -> Column:
    """Build a (user_id, rating) struct. Unlike an array, it preserves all 64 bits of the id."""
    return struct(
        _to_column(user_id).alias("user_id"), _to_column(rating).alias("rating")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
