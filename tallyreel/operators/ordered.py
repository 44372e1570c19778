"""Skew-aware ordered window functions that split large groups across tasks.

Regular groups use a standard window. Hot groups are range-partitioned into consecutive slices;
each slice is windowed independently and then corrected using aggregates of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallyreel.operators.skew import HotKeys, find_hot_keys
from tallyreel.session import estimate_tasks
from tallyreel.sources.scratch import materialize

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be computed per slice.

    ``within_slice`` is the standard window function. ``slice_summary`` aggregates a slice, given
    its sort key. ``from_other_slices`` derives each slice's correction from those aggregates, over
    a window of the group's slices. ``combine`` applies the correction to the slice-local value.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as BIGINT."""
    return running_sum(lit(1))


def running_sum(column: Column | str) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return _sum_measure(
        column,
        0,
        lambda total, slices_window: F.sum(total).over(
            slices_window.rowsBetween(_FIRST, -1)
        ),
    )


def group_sum(column: Column | str) -> WindowMeasure:
    """Return the sum over the entire group, treating nulls as 0."""
    return _sum_measure(
        column,
        _LAST,
        lambda total, slices_window: F.sum(total).over(
            slices_window.rowsBetween(_FIRST, _LAST)
        )
        - total,
    )


def lag(column: str) -> WindowMeasure:
    """Return the previous value of a non-null column, or null for a group's first row."""
    return WindowMeasure(
        lambda window: F.lag(column).over(window),
        lambda sort_key: max_by(column, sort_key),
        lambda last_value, slices_window: F.lag(last_value).over(slices_window),
        coalesce,
    )


def lead(column: str) -> WindowMeasure:
    """Return the next value of a non-null column, or null for a group's last row."""
    return WindowMeasure(
        lambda window: F.lead(column).over(window),
        lambda sort_key: min_by(column, sort_key),
        lambda first_value, slices_window: F.lead(first_value).over(slices_window),
        coalesce,
    )


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, windowed by ``partition_by`` and ascending ``order_by``, nulls first.

    If ``partition_by`` is empty, ``df`` is a single group and should already be materialized.
    ``hot_keys`` may be precomputed from a table that is cheaper to count than ``df``.
    """
    if not partition_by:
        single_group = df.withColumn("_whole", lit(0))
        return _over_slices(
            single_group, ["_whole"], order_by, measures, df.count()
        ).drop("_whole")
    if hot_keys is None:
        hot_keys = find_hot_keys(df, partition_by)
    if not hot_keys:
        return _over_groups(df, partition_by, order_by, measures)
    regular_groups = _over_groups(
        df.filter(~hot_keys.is_hot), partition_by, order_by, measures
    )
    return regular_groups.unionByName(
        _over_slices(
            df.filter(hot_keys.is_hot),
            partition_by,
            order_by,
            measures,
            hot_keys.n_rows,
        )
    )


def _sum_measure(
    column: Column | str,
    frame_end: int,
    from_other_slices: Callable[[Column, WindowSpec], Column],
) -> WindowMeasure:
    column = coalesce(column, lit(0))
    return WindowMeasure(
        lambda window: F.sum(column).over(window.rowsBetween(_FIRST, frame_end)),
        lambda _: F.sum(column),
        from_other_slices,
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def _over_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {name: m.within_slice(window) for name, m in measures.items()}
    )


def _over_slices(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
    n_rows: int,
) -> DataFrame:
    n_slices = estimate_tasks(df.sparkSession, n_rows)
    # Range boundaries are nondeterministic, so materialize the slices before reading them twice.
    # Appending the input partition id to the range key also splits long runs of identical rows.
    sliced = materialize(
        df.withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(n_slices, *partition_by, *order_by, _SLICE)
        .withColumn(_SLICE, spark_partition_id())
    )
    slices_window = Window.partitionBy(*partition_by).orderBy(_SLICE)
    join_key = struct(*partition_by, _SLICE).alias("_piece")
    corrections = (
        sliced.groupBy(*partition_by, _SLICE)
        .agg(
            *[
                m.slice_summary(struct(*order_by)).alias(name)
                for name, m in measures.items()
            ]
        )
        .select(
            join_key,
            count("*").over(slices_window.rowsBetween(_FIRST, _LAST)).alias("_pieces"),
            struct(
                *[
                    m.from_other_slices(col(n), slices_window).alias(n)
                    for n, m in measures.items()
                ]
            ).alias("_others"),
        )
        .filter("_pieces > 1")
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    return (
        _over_groups(
            sliced.repartitionById(n_slices, _SLICE),
            [*partition_by, _SLICE],
            order_by,
            measures,
        )
        .select("*", join_key)
        .join(broadcast(corrections), "_piece", "left")
        .withColumns(
            {n: m.combine(col(n), col("_others")[n]) for n, m in measures.items()}
        )
        .drop("_piece", "_pieces", "_others", _SLICE)
    )
