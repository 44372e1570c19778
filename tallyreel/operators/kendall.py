"""Exact Kendall's tau-b per group, without enumerating pairs.

Tau is derived from the tie sizes and the number of discordant pairs, which a task can count in
O(n log n). Regular groups are processed unsplit, many per task. A hot group is range-partitioned
into stripes twice, once by x and once by y. Any two of its points then share an x stripe, share
only a y stripe, or share neither, in which case their stripe IDs determine their order.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyreel.operators.frames import union_all
from tallyreel.operators.skew import find_hot_keys
from tallyreel.session import estimate_tasks
from tallyreel.sources.scratch import materialize

_POINTS_PER_TASK = 2_000_000
_GRID_CELLS_PER_TASK = 1_000_000
# A task can count this many points in the time it takes to stripe one.
_POINTS_PER_ROW = 5

# Each ``*_ties`` count is the sum of squared sizes of the tie groups on those columns.
_TIES = {"x_ties": ["x"], "y_ties": ["y"], "xy_ties": ["x", "y"]}
_COUNTS = ("n", "discordant", *_TIES)


def drop_incomplete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Drop rows where ``x`` or ``y`` is null or NaN."""
    return df.dropna(subset=[x, y])


def kendall_tau(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute tau-b for two numeric columns of a materialized DataFrame, overall or per group.

    ``weight`` names a column with the number of observations that each row represents.

    Returns ``by``, n, concordant, discordant (both DECIMAL, as pair counts can overflow BIGINT)
    and tau_b, which is null if either column is constant.
    """
    group_cols = list(by) or ["_whole"]
    points = drop_incomplete_pairs(df, x, y).select(
        *(by or [lit(0).alias("_whole")]),
        col(x).alias("x"),
        col(y).alias("y"),
        (col(weight) if weight else lit(1)).cast("bigint").alias("weight"),
    )
    n_rows = df.count()
    estimated_tasks = estimate_tasks(df.sparkSession, n_rows // _POINTS_PER_ROW)
    n_tasks = max(estimated_tasks, math.ceil(n_rows / _POINTS_PER_TASK))
    if n_tasks == 1:
        partial_counts = [_count_unsplit_groups(points, group_cols, n_tasks)]
    elif not by:
        partial_counts = _count_hot_groups(points, group_cols, n_tasks)
    else:
        hot_keys = find_hot_keys(points, group_cols, n_tasks)
        partial_counts = [
            _count_unsplit_groups(points.filter(~hot_keys.is_hot), group_cols, n_tasks)
        ]
        if hot_keys:
            partial_counts += _count_hot_groups(
                points.filter(hot_keys.is_hot), group_cols, n_tasks
            )

    totals = (
        union_all(partial_counts)
        .groupBy(*by)
        .agg(*[zeroifnull(F.sum(c)).alias(c) for c in _COUNTS])
    )
    untied_x, untied_y = (
        _square(col("n")) - col(ties) for ties in ("x_ties", "y_ties")
    )
    untied_in_both = (untied_x - col("y_ties") + col("xy_ties")) / 2
    concordant = untied_in_both.cast("decimal(38, 0)") - col("discordant")
    tau_b = try_divide(
        2 * (concordant - col("discordant")).cast("double"),
        sqrt(untied_x.cast("double") * untied_y.cast("double")),
    )
    return totals.select(
        *by,
        col("n").cast("bigint"),
        concordant.alias("concordant"),
        "discordant",
        tau_b.alias("tau_b"),
    )


def weighted_tau(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """Compute tau-b in memory for distinct points given as ranks. Returns NaN if undefined."""
    n_pairs = float(weight.sum()) ** 2
    x_ties, y_ties = ((np.bincount(axis, weight) ** 2).sum() for axis in (x, y))
    if n_pairs in (x_ties, y_ties):
        return math.nan
    discordant = weight @ _count_weighted_inversions(np.zeros_like(x), x, y, weight)
    untied = n_pairs - x_ties - y_ties + weight @ weight
    return (untied - 4 * discordant) / math.sqrt(
        (n_pairs - x_ties) * (n_pairs - y_ties)
    )


def _count_hot_groups(
    points: DataFrame, group_cols: list[str], n_tasks: int
) -> list[DataFrame]:
    """Return DataFrames of partial counts for groups too large for a single task."""
    distinct = points.groupBy(*group_cols, "x", "y").agg(
        F.sum("weight").alias("weight")
    )
    striped = _assign_stripes(distinct, group_cols, n_tasks)
    weight = col("weight")
    return [
        _count_in_stripes(striped, group_cols, n_tasks).select(
            *group_cols, "discordant"
        ),
        striped.groupBy(*group_cols, "x").agg(_square(F.sum(weight)).alias("x_ties")),
        striped.groupBy(*group_cols, "y").agg(_square(F.sum(weight)).alias("y_ties")),
        striped.select(
            *group_cols, weight.alias("n"), _square(weight).alias("xy_ties")
        ),
    ]


def _assign_stripes(
    points: DataFrame, group_cols: list[str], n_tasks: int
) -> DataFrame:
    # Break ties by the other axis so a tied pair is not counted as discordant across stripes.
    for stripe_col, sort_cols in (("x_stripe", ["x", "y"]), ("y_stripe", ["y", "x"])):
        partitioned = points.repartitionByRange(n_tasks, *group_cols, *sort_cols)
        points = materialize(partitioned.withColumn(stripe_col, spark_partition_id()))
    return points


def _count_in_stripes(
    striped: DataFrame, group_cols: list[str], n_tasks: int
) -> DataFrame:
    """Return partial ``discordant`` counts: same x stripe, same y stripe only, and neither."""
    same_x = _count_in_tasks(striped, group_cols, "x_stripe", n_tasks)
    same_y = _count_in_tasks(
        striped.withColumn("x", col("x_stripe")), group_cols, "y_stripe", n_tasks
    )
    cell = (col("x_stripe").alias("x"), col("y_stripe").alias("y"))
    grid = striped.groupBy(*group_cols, *cell).agg(F.sum("weight").alias("weight"))
    # With thousands of stripes the grid itself is too large for one task, so stripe it recursively.
    n_grid_tasks = min(math.ceil(n_tasks**2 / _GRID_CELLS_PER_TASK), n_tasks // 2)
    if n_grid_tasks > 1:
        cross_stripe = _count_in_stripes(
            _assign_stripes(grid, group_cols, n_grid_tasks), group_cols, n_grid_tasks
        )
    else:
        cross_stripe = _count_unsplit_groups(grid, group_cols, 1)
    return union_all([same_x, same_y, cross_stripe])


def _count_unsplit_groups(
    points: DataFrame, group_cols: list[str], n_tasks: int
) -> DataFrame:
    task_id = pmod(xxhash64(*group_cols), n_tasks)
    return _count_in_tasks(
        points.withColumn("task", task_id), group_cols, "task", n_tasks
    )


def _square(count: Column) -> Column:
    return count.cast("decimal(18, 0)") * count.cast("decimal(18, 0)")


def _count_in_tasks(
    points: DataFrame, group_cols: list[str], task_col: str, n_tasks: int
) -> DataFrame:
    """Compute per-group counts within each task; ``task_col`` holds the zero-based partition ID."""

    def count_partition(batch: pa.Table) -> pa.Table:
        return _count_batch(batch, group_cols)

    counts_schema = ", ".join(f"{name} DECIMAL(38, 0)" for name in _COUNTS)
    return (
        points.select(
            *group_cols, "x", "y", "weight", col(task_col).cast("int").alias("task")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            count_partition,
            f"{points.select(*group_cols).schema.toDDL()}, {counts_schema}",
        )
    )


def _count_batch(batch: pa.Table, group_cols: list[str]) -> pa.Table:
    codes = [
        batch[name].combine_chunks().dictionary_encode("encode").indices
        for name in group_cols
    ]
    group_ids = _dense_rank(*[code.to_numpy() for code in codes])
    ranks = {name: _dense_rank(batch[name].to_numpy()) for name in ("x", "y")}
    weight = batch["weight"].to_numpy()
    if int(weight.sum()) ** 2 >= 2**63:
        weight = weight.astype(object)

    inversions = _count_weighted_inversions(group_ids, ranks["x"], ranks["y"], weight)
    counts = {"n": weight, "discordant": weight * inversions}
    for name, columns in _TIES.items():
        tie_ids = _dense_rank(group_ids, *[ranks[column] for column in columns])
        counts[name] = weight * _sum_by(tie_ids, weight)[tie_ids]

    result = batch.select(group_cols).take(np.unique(group_ids, return_index=True)[1])
    for name in _COUNTS:
        totals = pa.array(
            _sum_by(group_ids, counts[name]).tolist(), pa.decimal128(38, 0)
        )
        result = result.append_column(name, totals)
    return result


def _count_weighted_inversions(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """For each point, sum the weights of the points in its group with smaller x and greater y.

    Two distinct y ranks have exactly one most significant differing bit. So for each bit, points
    that share the higher bits are scanned in x order, and each point with a 0 bit accumulates the
    weights of the preceding points with a 1 bit.
    """
    order = np.lexsort((y, x, group_ids))
    inversions = np.zeros_like(weight)
    for bit in reversed(range(int(y.max()).bit_length())):
        is_one = (y[order] >> bit) & 1
        prefix = y[order] >> (bit + 1)
        is_run_start = (np.diff(prefix, prepend=-1) != 0) | (
            np.diff(group_ids[order], prepend=-1) != 0
        )
        one_weights = weight[order] * is_one
        preceding = np.cumsum(one_weights) - one_weights
        inversions[order] += (
            preceding - preceding[is_run_start][np.cumsum(is_run_start) - 1]
        ) * (1 - is_one)
        order = np.concatenate([order[is_one == 0], order[is_one == 1]])
    return inversions


def _dense_rank(values: np.ndarray, *tiebreak_ranks: np.ndarray) -> np.ndarray:
    """Return zero-based, ascending dense ranks of the values or value combinations."""
    rank = np.unique(values, return_inverse=True)[1]
    for tiebreak in tiebreak_ranks:
        rank = np.unique(rank * len(tiebreak) + tiebreak, return_inverse=True)[1]
    return rank


def _sum_by(rank: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(rank.max() + 1, dtype=values.dtype)
    np.add.at(totals, rank, values)
    return totals
