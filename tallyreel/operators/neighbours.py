"""Approximate nearest neighbour search over the rows of a filled matrix; linear time if sparse.

The squared distance from row a to row b is

    n_columns * (level_a - level_b)^2 + energy_b  +  energy_a  -  2 * residuals_a . residuals_b

and the last term is small when most entries are missing. Candidates are therefore selected by the
first two terms, which depend on a only through its level, and then re-ranked by exact distance.
"""

import math
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from tallyreel.operators.frames import union_all
from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.operators.projections import sketch_rows, find_sketch_candidates
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.operators.skew import find_hot_keys, join_sized_lookup, join_lookup
from tallyreel.operators.sparse import FilledMatrix
from tallyreel.session import hot_key_rows, estimate_tasks
from tallyreel.sources.scratch import IterationCheckpoint, materialize

_MIN_CELL_WIDTH = 1 / 16
_CELL_GROWTH = 4
# Stop once at most this fraction of the neighbours comes from the last third of a candidate list.
_MAX_TAIL_MATCH_RATIO = 0.03
# Adjacent levels are grouped into bands of about this many potential candidate rows.
_BAND_ROWS = 128
_NEAREST_FIRST = ["distance", "other_id"]


def find_nearest_neighbours(matrix: FilledMatrix, k: int = 10) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row, with exact distances.

    In dense data the omitted dot product matters, so neighbours appear in the tail of the
    candidate list. Only the affected rows are searched again, using random projections and
    doubling the candidate count while the tail keeps yielding neighbours. The distances of
    neighbours already found are reused.

    Returns the row key, place, other_id and distance.
    """
    key = matrix.key
    checkpoint = IterationCheckpoint()
    entries = materialize(matrix.residuals.entries.filter("value != 0"))
    get_sketches = cache(lambda: materialize(sketch_rows(matrix)))
    n_searched = 0
    n_candidates = 3 * k
    previous_results = []
    pairs = _with_distances(
        matrix,
        entries,
        materialize(_generate_candidates(matrix, n_candidates)),
        n_candidates,
    )
    while True:
        pairs = pairs.withColumn("late", col("listed") > n_candidates * 2 / 3 + 1).drop(
            "listed"
        )
        nearest = checkpoint.save(
            top_k_per_group(
                union_all([pairs, *previous_results]), [key], _NEAREST_FIRST, k
            )
        )
        if (
            n_candidates + 1 >= matrix.n_rows
            or _tail_match_ratio(nearest) <= _MAX_TAIL_MATCH_RATIO
        ):
            return nearest.select(key, "place", "other_id", "distance")
        search_radii = (
            nearest.groupBy(col(key).alias("id"))
            .agg(F.max("distance").alias("reach"), bool_or("late").alias("unsettled"))
            .filter("unsettled")
            .drop("unsettled")
        )
        n_candidates = max(n_candidates, 2 * n_searched)
        new_candidates = (
            find_sketch_candidates(get_sketches(), search_radii, n_candidates)
            .filter(col("listed") > n_searched)
            .select(col("id").alias(key), "other_id", "listed")
            .join(nearest, [key, "other_id"], "left_anti")
        )
        pairs = _pair_distances(matrix, entries, new_candidates)
        n_searched = n_candidates
        previous_results = [nearest.drop("place").withColumn("late", lit(False))]


def _tail_match_ratio(nearest: DataFrame) -> float:
    return nearest.agg(avg(col("late").cast("int"))).first()[0]


def _generate_candidates(matrix: FilledMatrix, n_candidates: int) -> DataFrame:
    """Select nearby low-energy rows for each distinct level, ranked from 1 in ``listed``.

    The level axis is bucketed into grid cells at increasingly coarse scales. Each cell keeps its
    lowest-energy rows, and each level probes its two nearest cells at every scale. One extra
    candidate is returned because a row may match itself.
    """
    level_weight = math.sqrt(matrix.n_columns)
    min_level, max_level = matrix.rows.agg(F.min("level"), F.max("level")).first()
    n_cells = max(
        ((max_level or 0) - (min_level or 0)) * level_weight / _MIN_CELL_WIDTH, 1
    )
    n_scales = math.ceil(math.log(2 * n_cells, _CELL_GROWTH)) + 1
    scale = explode(sequence(lit(0), lit(n_scales - 1)))
    cell_width = _MIN_CELL_WIDTH * F.pow(_CELL_GROWTH, "scale")
    position = (col("level") - lit(min_level)) * level_weight / cell_width

    energy_order = ["energy", matrix.key]
    low_energy_rows = top_k_per_group(
        matrix.rows, ["level"], energy_order, n_candidates + 1
    ).drop("place")
    bucketed = low_energy_rows.withColumn("scale", scale).withColumn(
        "cell", floor(position)
    )
    cell_candidates = top_k_per_group(
        bucketed, ["scale", "cell"], energy_order, n_candidates + 1
    ).select(
        "scale",
        "cell",
        col(matrix.key).alias("other_id"),
        *[col(name).alias(f"other_{name}") for name in ("level", "size", "energy")],
    )
    probes = (
        matrix.rows.groupBy("level")
        .agg(F.sum("size").alias("level_size"))
        .repartition(
            estimate_tasks(matrix.rows.sparkSession, matrix.n_rows * n_candidates),
            "level",
        )
        .withColumn("scale", scale)
        .withColumn(
            "cell", explode(array(floor(position - 0.5), floor(position + 0.5)))
        )
    )
    level_diff = col("level") - col("other_level")
    partial_distance = matrix.n_columns * level_diff * level_diff + col("other_energy")
    rank_window = Window.partitionBy("level").orderBy("apart", "other_id")
    return (
        join_lookup(probes, cell_candidates, ["scale", "cell"])
        .select(
            "level",
            "level_size",
            "other_id",
            "other_size",
            partial_distance.alias("apart"),
        )
        .withColumn("listed", dense_rank().over(rank_window))
        .filter(col("listed") <= n_candidates + 1)
        .distinct()
    )


def _assign_bands(rows: DataFrame, n_candidates: int) -> DataFrame:
    """Assign each level to a ``band``. Levels in the same band share most of their candidates."""
    candidate_ranks = sequence(lit(1), least(count("*"), lit(n_candidates + 1)))
    level_ranks = materialize(
        rows.groupBy("level")
        .agg(candidate_ranks.alias("places"))
        .select("level", explode("places").alias("place"))
    )
    return (
        with_window_measures(level_ranks, [], ["level", "place"], seq=row_number())
        .filter("place = 1")
        .select("level", floor(col("seq") / _BAND_ROWS).alias("band"))
    )


def _with_distances(
    matrix: FilledMatrix, entries: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Compute the exact distance from each row to its level's candidates, excluding itself."""
    key, column = matrix.key, matrix.residuals.column
    other_entries = entries.select(
        col(key).alias("other_id"), column, col("value").alias("other_value")
    )

    # Join a small candidate's entries once per band instead of once per candidate list. If the
    # candidate has more entries than the whole level, look up the level's entries in it instead.
    size_threshold = lit(hot_key_rows(entries.sparkSession))
    is_large = col("other_size") > greatest("level_size", size_threshold)
    small_candidates = candidates.filter(~is_large)
    large_candidates = candidates.filter(is_large)
    hot_other_ids = matrix.residuals.hot[key].renamed("other_id")
    bands = materialize(_assign_bands(matrix.rows, n_candidates))
    n_levels = bands.count()
    band_candidates = (
        join_sized_lookup(small_candidates, bands, n_levels, "level")
        .select("band", "other_id")
        .distinct()
    )
    band_entries = join_sized_lookup(entries, bands, n_levels, "level")
    # Only globally hot columns can be hot within a band, and counting just those is much cheaper.
    hot_keys = find_hot_keys(
        band_entries.filter(matrix.residuals.hot[column].is_hot), ["band", column]
    )
    joined = join_lookup(
        band_entries,
        join_lookup(other_entries, band_candidates, hot_other_ids),
        hot_keys,
    )
    shared_entries = joined.filter(col(key) != col("other_id")).join(
        small_candidates, ["level", "other_id"]
    )
    if not large_candidates.isEmpty():
        large_matches = join_lookup(entries, large_candidates, "level").join(
            other_entries, ["other_id", column]
        )
        shared_entries = shared_entries.drop("band").unionByName(large_matches)

    return _sum_distance_terms(
        key, join_lookup(matrix.rows, candidates, "level"), shared_entries
    )


def _pair_distances(
    matrix: FilledMatrix, entries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute each pair's exact distance, looking up the smaller row's entries in the larger."""
    key, column = matrix.key, matrix.residuals.column
    other_rows = matrix.rows.select(
        col(key).alias("other_id"), struct("*").alias("other")
    )
    level_diff = col("level") - col("other.level")
    is_smaller = col("size") <= col("other.size")
    candidate_pairs = materialize(
        join_sized_lookup(
            pairs.join(matrix.rows, key), other_rows, matrix.n_rows, "other_id"
        ).select(
            *pairs.columns,
            "energy",
            (matrix.n_columns * level_diff * level_diff + col("other.energy")).alias(
                "apart"
            ),
            when(is_smaller, col(key)).otherwise(col("other_id")).alias("slim"),
            when(is_smaller, col("other_id")).otherwise(col(key)).alias("bulky"),
        )
    )
    residuals = entries.select(key, column, "value")
    hot_keys = matrix.residuals.hot[key].renamed("slim")
    shared_entries = join_lookup(
        residuals.toDF("slim", column, "value"), candidate_pairs, hot_keys
    ).join(residuals.toDF("bulky", column, "other_value"), ["bulky", column])
    return _sum_distance_terms(key, candidate_pairs, shared_entries)


def _sum_distance_terms(
    key: str, pairs: DataFrame, shared_entries: DataFrame
) -> DataFrame:
    """Compute distances from one term per pair plus one term per column that the pair shares."""
    pair_cols = [key, "other_id", "listed"]
    # Round so that equidistant rows tie exactly and the smaller id sorts first.
    squared_distance = greatest(rint(F.sum("term") * 1e9) / 1e9, lit(0.0))
    return (
        pairs.select(*pair_cols, (col("apart") + col("energy")).alias("term"))
        .union(
            shared_entries.select(*pair_cols, -2 * col("value") * col("other_value"))
        )
        .filter(col(key) != col("other_id"))
        .repartition(key)
        .groupBy(*pair_cols)
        .agg(sqrt(squared_distance).alias("distance"))
    )
