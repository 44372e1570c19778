"""Percentile bootstrap intervals for a mean and for Pearson's and Kendall's correlation.

Units are hashed into buckets of bounded size. A replicate's draws are allocated across buckets by
one multinomial, seeded identically in every task, and within each bucket by another. This is
equivalent to sampling all units with replacement, and tasks emit only aggregates. Tau is not a sum
over units, so a replicate's shift in tau is approximated by the weighted mean of the per-bucket
shifts, which is accurate to first order.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, struct, xxhash64

from tallyreel.operators.kendall import weighted_tau
from tallyreel.session import shuffle_partitions

_REPLICATES_PER_TASK = 250
# Statistics computed per bucket and replicate, mapped to the aggregate that merges them.
_STAT_AGGREGATIONS = {
    **dict.fromkeys(
        ("n", "x", "y", "xx", "yy", "xy", "tau_shift", "tau_weight"), "sum"
    ),
    **{f"{agg}_{axis}": agg for axis in "xy" for agg in ("min", "max")},
}
_PEARSON = "try_divide(n * xy - x * y, sqrt((n * xx - x * x) * (n * yy - y * y)))"


def bootstrap_intervals(
    units: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1500,
    seed: int = 0,
    bucket_units: int = 100_000,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each ``sample``.

    ``units`` is a materialized DataFrame of (sample, unit, x, y) with few distinct sample names.

    Returns per-sample ``low`` and ``high`` bounds for ``mean`` (of y), ``pearson`` and
    ``tau_shift`` (to be added to tau). Each statistic ignores replicates in which it is undefined.
    """
    n_buckets = max(math.ceil(units.count() / bucket_units), 1)
    bucketed = units.withColumn("bucket", pmod(xxhash64("unit"), n_buckets))
    sizes = {}
    for sample, bucket, size in bucketed.groupBy("sample", "bucket").count().collect():
        sizes.setdefault(sample, np.zeros(n_buckets, np.int64))[bucket] = size

    def resample(key: tuple, table: pa.Table) -> pa.Table:
        sample, bucket, start = (part.as_py() for part in key)
        n = sizes[sample].sum()
        bucket_probs = sizes[sample] / sizes[sample].sum()
        points = _WeightedPoints(table["x"].to_numpy(), table["y"].to_numpy())
        rows = []
        for replicate in range(start, min(start + _REPLICATES_PER_TASK, replicates)):
            n_draws = np.random.default_rng([seed, replicate]).multinomial(
                n, bucket_probs
            )[bucket]
            stats = points.resample(
                np.random.default_rng([seed, replicate, 1 + bucket]), n_draws
            )
            rows.append({"sample": sample, "replicate": replicate} | stats)
        return pa.Table.from_pylist(rows)

    batch_starts = sequence(lit(0), lit(replicates - 1), lit(_REPLICATES_PER_TASK))
    stats_schema = ", ".join(f"{name} DOUBLE" for name in _STAT_AGGREGATIONS)
    agg_exprs = [f"{agg}({name}) AS {name}" for name, agg in _STAT_AGGREGATIONS.items()]
    return (
        bucketed.withColumn("first", explode(batch_starts))
        .repartition(
            shuffle_partitions(units.sparkSession), "sample", "bucket", "first"
        )
        .groupBy("sample", "bucket", "first")
        .applyInArrow(resample, f"sample STRING, replicate BIGINT, {stats_schema}")
        .groupBy("sample", "replicate")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "sample",
            "y / n AS mean",
            f"CASE WHEN min_x < max_x AND min_y < max_y THEN {_PEARSON} END AS pearson",
            "try_divide(tau_shift, tau_weight) AS tau_shift",
        )
        .groupBy("sample")
        .agg(
            *[
                _confidence_interval(stat, confidence)
                for stat in ("mean", "pearson", "tau_shift")
            ]
        )
    )


def _confidence_interval(stat: str, confidence: float) -> Column:
    bounds = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
    order = f"WITHIN GROUP (ORDER BY {stat})"
    quantiles = [
        f"percentile_disc({q}) {order} AS {bound}" for bound, q in bounds.items()
    ]
    return struct(*map(expr, quantiles)).alias(stat)


class _WeightedPoints:
    """A bucket's distinct points. Sampling a unit only increments the weight of its point."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        points, self._counts = np.unique(
            np.column_stack([x, y]), axis=0, return_counts=True
        )
        self._x, self._y = points.T
        self._ranks = [np.unique(axis, return_inverse=True)[1] for axis in points.T]
        self._tau = weighted_tau(*self._ranks, self._counts)

    def resample(self, rng: np.random.Generator, n_draws: int) -> dict[str, float]:
        weights = rng.multinomial(n_draws, self._counts / self._counts.sum())
        is_sampled = weights > 0
        x, y, weights = self._x[is_sampled], self._y[is_sampled], weights[is_sampled]
        shift = (
            weighted_tau(*[rank[is_sampled] for rank in self._ranks], weights)
            - self._tau
        )
        stats = [n_draws, *(weights @ term for term in (x, y, x * x, y * y, x * y))]
        stats += [0, 0] if math.isnan(shift) else [n_draws * shift, n_draws]
        for axis in (x, y):
            stats += [axis.min(initial=np.inf), axis.max(initial=-np.inf)]
        return dict(zip(_STAT_AGGREGATIONS, map(float, stats)))
