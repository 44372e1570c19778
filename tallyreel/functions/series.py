"""Column expressions for evenly spaced grids and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def grid_x(
    index: Column, lo: Column | float, hi: Column | float, n_points: Column | int
) -> Column:
    """Return the coordinate at zero-based ``index`` on a uniform grid including both endpoints."""
    return lo + index.cast("double") * (hi - lo) / greatest(lit(n_points) - 1, lit(1))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, where Spark's ``corr`` would fail under ANSI mode.
    """
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    xs = when(is_complete, col(x))
    ys = when(is_complete, col(y))
    correlation = try_divide(covar_pop(xs, ys), stddev_pop(xs) * stddev_pop(ys))
    return when(has_multiple_values(xs) & has_multiple_values(ys), correlation)
