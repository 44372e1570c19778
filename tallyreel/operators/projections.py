"""Nearest neighbour candidates from random projections, for matrices with significant residuals.

Each row's residuals are projected to a few dozen signed sums that approximately preserve distances.
These sketches are compared tile by tile, pruning rows whose level difference alone exceeds the
search radius. Each task emits only the top candidates per row.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.operators.sparse import FilledMatrix
from tallyreel.operators.vectors import to_matrix, to_vectors, vector_of
from tallyreel.session import shuffle_partitions
from tallyreel.sources.scratch import materialize

_PROJECTIONS = 96
_STRIP_ROWS = 2048
_STRIPS_PER_TASK = 32
_TILE_ROWS = 16_384
_ROWS_PER_BATCH = 256


def sketch_rows(matrix: FilledMatrix) -> DataFrame:
    """Return each row's ``id``, ``height`` (scaled level), ``energy`` and projected ``vector``."""
    residuals = matrix.residuals
    hashes = [
        xxhash64(residuals.column, lit(i)) for i in range(math.ceil(_PROJECTIONS / 64))
    ]
    entries = residuals.entries.select(matrix.key, residuals.column, "value")
    projected = (
        residuals.hot[matrix.key]
        .partition(entries)
        .sortWithinPartitions(matrix.key, residuals.column)
        .select(matrix.key, "value", array(*hashes).alias("hashes"))
        .mapInArrow(_signed_sums, f"{matrix.key} BIGINT, vector ARRAY<DOUBLE>")
        .groupBy(matrix.key)
        .agg(vector_of(f"sum(vector[{i}])" for i in range(_PROJECTIONS)))
    )
    return matrix.rows.join(projected, matrix.key).select(
        col(matrix.key).alias("id"),
        (col("level") * math.sqrt(matrix.n_columns)).alias("height"),
        "energy",
        "vector",
    )


def find_sketch_candidates(
    sketches: DataFrame, search_radii: DataFrame, n_candidates: int
) -> DataFrame:
    """Find the ``n_candidates`` nearest rows by sketch distance for each ``id`` in ``search_radii``.

    Candidates are ranked from 1 in ``listed``. Rows whose height differs by more than the search
    radius (``reach``) may be skipped. Rows are bucketed into strips by height, and each query
    probes only the strips within its own radius, regardless of the other queries' radii.
    """
    cell_width = max(search_radii.agg(F.max("reach")).first()[0], 1.0)
    height = col("height")
    radius = col("reach")
    strip_keys = ["cell", "strip"]
    heights = sketches.select("id", "height", floor(height / cell_width).alias("cell"))
    strip_assignments = materialize(
        with_window_measures(heights, ["cell"], ["height", "id"], seq=row_number())
        .withColumn("strip", floor((col("seq") - 1) / _STRIP_ROWS))
        .drop("seq")
    )
    strips = materialize(
        strip_assignments.groupBy(*strip_keys)
        .agg(F.min(height).alias("low"), F.max(height).alias("high"))
        .withColumn("alone", count("*").over(Window.partitionBy("cell")) == 1)
    )
    n_strips = strips.count()
    cells_in_radius = sequence(
        floor((height - radius) / cell_width), floor((height + radius) / cell_width)
    )
    queries = heights.join(search_radii, "id").withColumn(
        "cell", explode(cells_in_radius)
    )
    probes = materialize(
        join_sized_lookup(queries, strips, n_strips, "cell")
        .filter("alone OR height BETWEEN low - reach AND high + reach")
        .select("id", *strip_keys, lit(True).alias("asks"))
    )
    tile_counts = probes.groupBy(*strip_keys).agg(
        ceil(count("*") / _TILE_ROWS).alias("n_parts")
    )
    strip_members = probes.union(
        strip_assignments.select("id", *strip_keys, lit(False))
    )
    query_tile = array(pmod(xxhash64("id"), "n_parts"))
    tile_ids = when(col("asks"), query_tile).otherwise(
        sequence(lit(0), col("n_parts") - 1)
    )
    n_tasks = max(
        shuffle_partitions(sketches.sparkSession), n_strips // _STRIPS_PER_TASK
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _nearest_in_tile(tile, n_candidates)

    candidates = (
        join_sized_lookup(strip_members, tile_counts, n_strips, strip_keys)
        .join(sketches, "id")
        .withColumn("part", explode(tile_ids))
        .repartition(n_tasks, *strip_keys, "part")
        .groupBy(*strip_keys, "part")
        .applyInArrow(search_tile, "id BIGINT, other_id BIGINT, guess DOUBLE")
        .filter("id != other_id")
    )
    return top_k_per_group(
        candidates, ["id"], ["guess", "other_id"], n_candidates, number="listed"
    )


def _signed_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum values over each run of equal keys, with one column hash bit as each projection's sign."""
    for batch in filter(len, batches):
        keys = batch[0].to_numpy()
        hashes = to_matrix(batch["hashes"]).astype("<i8")
        bits = np.unpackbits(hashes.view(np.uint8).T, 0, _PROJECTIONS, "little").view(
            np.int8
        )
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        signed_values = np.multiply(2 * bits - 1, batch["value"].to_numpy(), order="C")
        sums = np.add.reduceat(signed_values, starts, axis=1).T
        yield pa.record_batch(
            [keys[starts], to_vectors(sums)], [batch.column_names[0], "vector"]
        )


def _nearest_in_tile(tile: pa.Table, n_candidates: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids, is_query, heights, energies = (
        tile[c].to_numpy() for c in ("id", "asks", "height", "energy")
    )
    projections = to_matrix(tile["vector"].combine_chunks())
    # Each row's norm is known exactly, so use the projections only for its direction.
    vectors = (
        projections
        * (np.sqrt(energies) / np.linalg.norm(projections, axis=1).clip(1e-12))[:, None]
    )
    query_idx = np.flatnonzero(is_query)
    candidate_idx = np.flatnonzero(~is_query)
    results = []
    k = min(n_candidates + 1, len(candidate_idx))
    for batch_idx in np.array_split(
        query_idx, math.ceil(len(query_idx) / _ROWS_PER_BATCH)
    ):
        scores = (heights[batch_idx, None] - heights[candidate_idx]) ** 2 + energies[
            candidate_idx
        ]
        scores -= 2 * vectors[batch_idx] @ vectors[candidate_idx].T
        top_idx = np.argpartition(scores, k - 1, axis=1)[:, :k]
        columns = [
            ids[batch_idx].repeat(k),
            ids[candidate_idx[top_idx]],
            np.take_along_axis(scores, top_idx, 1),
        ]
        results.append(
            pa.table(
                [column.ravel() for column in columns], ["id", "other_id", "guess"]
            )
        )
    return pa.concat_tables(results)
