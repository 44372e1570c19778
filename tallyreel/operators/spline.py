"""Resample many short series onto uniform grids using cubic spline interpolation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from tallyreel.functions.series import grid_x


def smooth_series(
    knots: DataFrame,
    x: str,
    ys: Sequence[str],
    by: Sequence[str] = (),
    points: int | Column = 500,
    non_negative: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each series' not-a-knot cubic spline from its first knot to its last.

    Three knots give a parabola, two a line and one a constant. Knots containing nulls are dropped;
    a duplicate x is an error. ``points`` may be an expression over ``by`` or an aggregate of the
    knots. A spline can overshoot, so the columns in ``non_negative`` are clamped at 0.

    The work scales with the number of series. Each series is collected into one row, so its knots
    should be aggregated over a low-cardinality axis, such as years or score buckets.

    Returns ``by``, point (0-based), x and ``ys``.
    """
    knot = struct(*[col(name).cast("double").alias(name) for name in (x, *ys)])
    series = (
        knots.dropna(subset=[x, *ys])
        .groupBy(*by)
        .agg(sort_array(collect_list(knot)).alias("knots"), lit(points).alias("points"))
        .filter(size("knots") > 0)
    )
    second_derivs_udf = arrow_udf(_second_derivatives, ArrayType(DoubleType()))
    second_derivs = arrays_zip(
        *[second_derivs_udf(f"knots.{x}", f"knots.{y}").alias(y) for y in ys]
    )
    grid = _grid_points(series.withColumn("bends", second_derivs), x, by)
    interpolated = {y: _evaluate_cubic(x, y) for y in ys}
    interpolated.update({y: greatest(interpolated[y], lit(0.0)) for y in non_negative})
    return grid.select(
        *by, "point", "x", *[value.alias(y) for y, value in interpolated.items()]
    )


def _grid_points(series: DataFrame, x: str, by: Sequence[str]) -> DataFrame:
    """Return one row per grid point, with the knots and second derivatives on either side."""
    knots = col("knots")
    second_derivs = col("bends")
    segment = col("segment")
    last_knot = size(knots) - 1
    segment_end = least(segment + 1, last_knot)
    segments = series.withColumn(
        "segment", explode(sequence(lit(0), greatest(last_knot - 1, lit(0))))
    ).select(
        *by,
        "points",
        knots[0][x].alias("lo"),
        knots[last_knot][x].alias("hi"),
        knots[segment].alias("left"),
        knots[segment_end].alias("right"),
        second_derivs[segment].alias("left_bend"),
        second_derivs[segment_end].alias("right_bend"),
    )
    lo = col("lo")
    hi = col("hi")
    points = col("points")

    def ceil_to_grid_index(position: Column) -> Column:
        fraction = coalesce(try_divide(position - lo, hi - lo), lit(0.0))
        return ceil(fraction * (points - 1)).cast("int")

    right_x = col("right")[x]
    first_idx = ceil_to_grid_index(col("left")[x])
    last_idx = when(right_x == hi, points).otherwise(ceil_to_grid_index(right_x)) - 1
    return segments.withColumn(
        "point", explode(when(first_idx <= last_idx, sequence(first_idx, last_idx)))
    ).withColumn("x", grid_x(col("point"), lo, hi, points))


def _evaluate_cubic(x: str, y: str) -> Column:
    """Evaluate the cubic between two knots from their y values and second derivatives."""
    width = col("right")[x] - col("left")[x]
    t = coalesce(try_divide(col("x") - col("left")[x], width), lit(0.0))
    linear_term = col("left")[y] * (1 - t) + col("right")[y] * t
    curvature_term = col("left_bend")[y] * (2 - t) + col("right_bend")[y] * (1 + t)
    return linear_term - t * (1 - t) * curvature_term * width * width / 6


def _second_derivatives(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Compute second derivatives at the knots of a batch, solving equal-length series together."""
    lengths = xs.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    x = xs.flatten().to_numpy()
    y = ys.flatten().to_numpy()
    second_derivs = np.zeros(len(x))
    for length in np.unique(lengths[lengths > 1]):
        indices = offsets[:-1][lengths == length] + np.arange(length)[:, None]
        second_derivs[indices] = _solve_not_a_knot(x[indices], y[indices])
    return pa.ListArray.from_arrays(offsets, second_derivs)


def _solve_not_a_knot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve for second derivatives, one series per column (de Boor, A Practical Guide to Splines)."""
    dx = np.diff(x, axis=0)
    if (dx <= 0).any():
        raise ValueError("A series has two knots at the same x.")
    if len(x) == 2:
        return np.zeros_like(x)
    interior = 6 * np.diff(np.diff(y, axis=0) / dx, axis=0)
    if len(x) == 3:
        return np.repeat(interior / (3 * (dx[0] + dx[1])), 3, axis=0)

    # Each endpoint's second derivative is a linear extrapolation of its two neighbours. Substituting
    # it gives a diagonally dominant tridiagonal system, so the Thomas algorithm needs no pivoting.
    left_ratio = dx[0] / dx[1]
    right_ratio = dx[-1] / dx[-2]
    lower = dx[:-1].copy()
    diagonal = 2 * (dx[:-1] + dx[1:])
    upper = dx[1:].copy()
    diagonal[0] += dx[0] * (1 + left_ratio)
    upper[0] -= dx[0] * left_ratio
    diagonal[-1] += dx[-1] * (1 + right_ratio)
    lower[-1] -= dx[-1] * right_ratio
    for i in range(1, len(interior)):
        factor = lower[i] / diagonal[i - 1]
        diagonal[i] -= factor * upper[i - 1]
        interior[i] -= factor * interior[i - 1]
    interior[-1] /= diagonal[-1]
    for i in reversed(range(len(interior) - 1)):
        interior[i] = (interior[i] - upper[i] * interior[i + 1]) / diagonal[i]
    first = interior[0] + left_ratio * (interior[0] - interior[1])
    last = interior[-1] + right_ratio * (interior[-1] - interior[-2])
    return np.vstack([first, interior, last])
