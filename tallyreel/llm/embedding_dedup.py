"""Cluster near-duplicate embeddings with an epsilon grid order join (Boehm et al. 2001).

For unit vectors, a cosine similarity threshold is equivalent to a distance threshold epsilon.
Vectors are sorted by their cell in a grid of that width over the leading principal axes. Pairs of
intervals in the sorted sequence are then joined recursively: pruned if their bounding boxes are
more than epsilon apart, and split otherwise. Spark recurses down to block pairs, and each task
continues within its pair. Projection never increases a distance, so no match is missed.

Each task returns link counts and a spanning forest instead of the matching pairs. Pruning depends
on the data: vectors spread evenly over many dimensions require multiplying every block pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyreel.llm.embeddings import as_matrix, is_valid_vector, normalize_rows
from tallyreel.operators.graph import min_reachable_nodes, local_connected_components
from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.operators.vectors import map_vectors, sum_over_batches
from tallyreel.session import shuffle_partitions
from tallyreel.sources.scratch import materialize

# Each interval of blocks is split into 2 ** 4 subintervals.
_FAN_OUT_BITS = 4
_LEAF_ROWS = 256
# Limits the size of the covariance matrix, which is collected to the driver.
_MOST_COORDINATES = 1024
# Tolerance added to the squared distance so rounding never prunes a pair exactly at the threshold.
_ROUNDING = 1e-12


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    n_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``
    and, when ``within`` is set, they have the same non-null value in that column. Each connected
    component is identified by its smallest id, and that vector is kept. ``n_axes`` and
    ``block_rows`` only affect performance.

    Rows with an invalid vector (see ``is_valid_vector``) have no links. Rows with a null id have
    no links or component and are kept. Rows with the same id count once, using their minimum
    vector, and are all returned. Vectors of different dimensions are never compared. Empty input
    produces empty output.
    """
    input_df = vectors.select(
        col(vec_id).cast("bigint").alias("id"),
        col(vector).alias("vector"),
        (col(within) if within else lit(0)).alias("label"),
    )
    valid_df = materialize(
        input_df.dropna(subset=["id", "label"])
        .filter(is_valid_vector("vector"))
        .groupBy("id")
        .agg(F.min(struct("label", "vector")).alias("item"))
        .select("id", "item.*", _fingerprint("item").alias("fingerprint"))
    )
    # Deduplicate identical vectors before the join, and weight their links by the copy count.
    points = materialize(
        valid_df.groupBy("fingerprint", "label", "vector").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        )
    )
    matches = materialize(_grid_order_join(points, min_cosine, n_axes, block_rows))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = materialize(
        points.join(degrees, "node", "left")
        .filter("copies > 1 OR n_links > 0")
        .join(min_reachable_nodes(matches.select("node", "root")), "node", "left")
        .select(
            "fingerprint",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("smallest", "node").alias("component_id"),
        )
    )
    components_by_id = materialize(
        join_sized_lookup(
            valid_df.select("fingerprint", "id"),
            components,
            components.count(),
            "fingerprint",
        )
    )
    component_id = coalesce("component_id", "id")
    return join_sized_lookup(
        input_df.select("id"), components_by_id, components_by_id.count(), "id", "left"
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _fingerprint(column: str) -> Column:
    """Return two 64-bit hashes of the column, since a single hash would collide at scale."""
    return array(xxhash64(column), xxhash64(lit(1), column))


def _grid_order_join(
    points: DataFrame, min_cosine: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and component ``root`` per block pair."""
    max_sq_distance = 2 - 2 * min_cosine + _ROUNDING
    projected = materialize(
        points.select(
            struct("label", size("vector").alias("length")).alias("group"),
            "node",
            "copies",
            "vector",
            _principal_coordinates(points, n_axes).alias("position"),
        ).withColumn(
            "cell",
            transform("position", lambda x: floor(x / math.sqrt(max_sq_distance))),
        )
    )
    numbered = with_window_measures(
        projected, ["group"], ["cell", "node"], number=row_number()
    )
    blocks = materialize(
        numbered.withColumn("block", floor((col("number") - 1) / block_rows)).drop(
            "cell"
        )
    )
    pairs = _candidate_block_pairs(blocks, n_axes, max_sq_distance)
    pair_blocks = pairs.withColumn("block", explode(array_distinct(array("a", "b"))))

    def join_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        split_index = np.count_nonzero(table["block"].to_numpy() < key[-1].as_py())
        intervals = slice(0, split_index or len(table)), slice(split_index, len(table))
        unit_vectors = normalize_rows(as_matrix(table["vector"]))
        positions = as_matrix(table["position"])
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        forest_edges = [(nodes[:0], nodes[:0])]
        for a, b in _candidate_interval_pairs(positions, *intervals, max_sq_distance):
            adjacency = unit_vectors[a] @ unit_vectors[b].T >= min_cosine
            if (adjacency := np.triu(adjacency, 1) if a == b else adjacency).any():
                n_links[a] += adjacency @ copies[b]
                n_links[b] += copies[a] @ adjacency
                a_indices, b_indices = np.nonzero(adjacency)
                forest_edges.append(
                    local_connected_components(a_indices + a.start, b_indices + b.start)
                )
        linked, roots = local_connected_components(
            *map(np.concatenate, zip(*forest_edges))
        )
        return pa.table(
            {"node": nodes[linked], "n_links": n_links[linked], "root": nodes[roots]}
        )

    return (
        blocks.join(pair_blocks, ["group", "block"])
        .repartition(shuffle_partitions(points.sparkSession), "group", "a", "b")
        .groupBy("group", "a", "b")
        .applyInArrow(join_block_pair, "node BIGINT, n_links BIGINT, root BIGINT")
    )


def _principal_coordinates(points: DataFrame, n_axes: int) -> Column:
    """Project each normalized vector onto the top ``n_axes`` principal components."""
    n_dims = points.agg(F.max(size("vector"))).first()[0]
    if n_dims is None:
        return lit([0.0] * n_axes)
    # Neither zero-padding nor replacing a long vector's tail with its norm can increase a distance.
    n_dims = max(min(n_dims, _MOST_COORDINATES) + 1, n_axes)
    head = F.slice("vector", 1, n_dims - 1)
    tail = F.slice("vector", n_dims, size("vector"))
    zeros = array_repeat(lit(0.0), n_dims - 1 - size(head))
    padded = concat(head, zeros, array(aggregate(tail, lit(0.0), hypot)))

    def compute_moments(batch: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([normalize_rows(batch), np.ones(len(batch))])
        return augmented.T @ augmented

    sums = sum_over_batches(points, padded, compute_moments).reshape(n_dims + 1, -1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return map_vectors(padded, lambda batch: normalize_rows(batch) @ axes)


def _candidate_block_pairs(
    blocks: DataFrame, n_axes: int, max_sq_distance: float
) -> DataFrame:
    """Return block pairs ``a <= b`` per ``group`` with bounding boxes within the distance limit."""
    low_cols, high_cols = (
        [f"{bound}{axis}" for axis in range(n_axes)] for bound in ("low", "high")
    )
    bound_aggs = [
        *(F.min(c).alias(c) for c in low_cols),
        *(F.max(c).alias(c) for c in high_cols),
    ]
    corners = {
        name: col("position")[i % n_axes] for i, name in enumerate(low_cols + high_cols)
    }
    boxes = materialize(
        blocks.withColumns(corners).groupBy("group", "block").agg(*bound_aggs)
    )
    last_block = boxes.agg(F.max("block")).first()[0] or 0
    a, b = col("a_box"), col("b_box")
    gaps = [
        greatest(a[lo] - b[hi], b[lo] - a[hi], lit(0))
        for lo, hi in zip(low_cols, high_cols)
    ]
    root_interval = lit(0).cast("bigint")
    pairs = boxes.filter("block = 0").select(
        "group", root_interval.alias("a"), root_interval.alias("b")
    )
    for shift in reversed(range(0, last_block.bit_length(), _FAN_OUT_BITS)):
        child_boxes = (
            boxes.groupBy("group", shiftright("block", shift).alias("part"))
            .agg(*bound_aggs)
            .select(
                "group",
                shiftright("part", _FAN_OUT_BITS),
                struct("part", *low_cols, *high_cols),
            )
        )
        pairs = (
            pairs.join(child_boxes.toDF("group", "a", "a_box"), ["group", "a"])
            .join(child_boxes.toDF("group", "b", "b_box"), ["group", "b"])
            .filter(
                (a.part <= b.part) & (sum(gap**2 for gap in gaps) <= max_sq_distance)
            )
            .select("group", a.part.alias("a"), b.part.alias("b"))
        )
    return pairs


def _candidate_interval_pairs(
    positions: np.ndarray, a: slice, b: slice, max_sq_distance: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals, which must be equal or disjoint.

    Yields the leaf interval pairs whose bounding boxes are within ``max_sq_distance``.
    """
    x, y = positions[a], positions[b]
    gap = np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)).clip(
        0
    )
    if gap @ gap > max_sq_distance:
        return
    if max(len(x), len(y)) <= _LEAF_ROWS:
        yield a, b
        return
    longer, other = (a, b) if len(x) >= len(y) else (b, a)
    midpoint = (longer.start + longer.stop) // 2
    left = slice(longer.start, midpoint)
    right = slice(midpoint, longer.stop)
    self_pairs = [(left, left), (left, right), (right, right)]
    cross_pairs = [(left, other), (right, other)]
    for pair in self_pairs if a == b else cross_pairs:
        yield from _candidate_interval_pairs(positions, *pair, max_sq_distance)
