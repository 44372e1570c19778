"""Gaussian kernel density estimation for a column of counts, on an evenly spaced grid."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from tallyreel.functions.series import grid_x, has_multiple_values
from tallyreel.operators.frames import with_summary

# Beyond this many bandwidths the kernel underflows to exactly 0, so truncating it is lossless.
_KERNEL_CUTOFF = 39


def kernel_density(
    df: DataFrame,
    value_col: str,
    lo: float,
    hi: float,
    n_points: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate each group's density at ``n_points`` grid points from ``lo`` to ``hi``.

    The bandwidth follows Scott's rule; bandwidth and density are null unless the values vary.
    Equal values share one weighted kernel, and counts that sum to N have at most sqrt(2N)
    distinct values, so the kernel sums stay cheap even for large inputs.

    Returns ``by``, point, x, density, and the group's n_values, total, mean and bandwidth.
    """
    scott_bandwidth = stddev_samp(value_col) * F.pow(count(value_col), -1 / 5)
    summary = df.groupBy(*by).agg(
        count(value_col).alias("n_values"),
        F.sum(value_col).alias("total"),
        avg(value_col).alias("mean"),
        when(has_multiple_values(value_col), scott_bandwidth).alias("bandwidth"),
    )
    kernels = df.groupBy(*by, col(value_col).alias("centre")).agg(
        count("*").alias("weight")
    )

    centre = col("centre")
    bandwidth = col("bandwidth")
    x = grid_x(col("point"), lo, hi, n_points)
    step = (hi - lo) / max(n_points - 1, 1)
    first = greatest(floor((centre - _KERNEL_CUTOFF * bandwidth - lo) / step), lit(0))
    last = least(
        ceil((centre + _KERNEL_CUTOFF * bandwidth - lo) / step), lit(n_points - 1)
    )
    distance = (x - centre) / bandwidth
    kernel_sums = (
        with_summary(kernels, summary.select(*by, "bandwidth"), by)
        .filter(bandwidth.isNotNull() & (first <= last))
        .withColumn("point", explode(sequence(first.cast("int"), last.cast("int"))))
        .groupBy(*by, "point")
        .agg(F.sum(col("weight") * exp(-distance * distance / 2)).alias("height"))
    )
    normalizer = col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    return (
        summary.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .join(kernel_sums, [*by, "point"], "left")
        .withColumns({"x": x, "density": coalesce("height", lit(0.0)) / normalizer})
        .drop("height")
    )
