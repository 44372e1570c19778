"""Iterative graph algorithms on edge lists. Each step is materialized to avoid recomputation."""

from collections.abc import Iterator, Mapping
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tallyreel.operators.frames import union_all
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.session import estimate_memory_bounded_tasks, edges_per_task
from tallyreel.sources.scratch import IterationCheckpoint, materialize


def bipartite_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Find the largest subgraph in which every node meets the minimum degree for its side.

    ``min_degrees`` maps each of the two ID columns to that degree, and ``edges`` must be distinct.
    Returns ``side`` (the column name), ``node`` and its ``degree`` within the core.
    """
    edges = materialize(edges.select(*min_degrees))
    min_degree_map = create_map(
        *[lit(item) for pair in min_degrees.items() for item in pair]
    )
    is_below_min = col("degree") < min_degree_map[col("side")]

    def build_degree_deltas(side: str, edges_df: DataFrame, delta: int) -> DataFrame:
        return edges_df.select(lit(side), side, lit(delta)).toDF(
            "side", "node", "degree"
        )

    # Only the degrees are rewritten. Previously pruned nodes have negative sums and stay excluded.
    checkpoint = IterationCheckpoint()
    deltas = [build_degree_deltas(side, edges, 1) for side in min_degrees]
    while True:
        summed = (
            union_all(deltas)
            .groupBy("side", "node")
            .agg(F.sum("degree").alias("degree"))
        )
        degrees = checkpoint.save(summed.filter("degree > 0"))
        n_pruned = degrees.filter(is_below_min).count()
        if not n_pruned:
            return degrees
        deltas = [degrees.filter(~is_below_min)]
        for side, other_side in permutations(min_degrees):
            pruned = (
                degrees.filter(is_below_min & (col("side") == side))
                .select("node")
                .toDF(side)
            )
            deltas.append(
                build_degree_deltas(
                    other_side,
                    join_sized_lookup(edges, pruned, n_pruned, side, "left_semi"),
                    -1,
                )
            )


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its component's ``root``.

    In every step, each node merges into whichever of itself and its neighbours has the lowest
    random priority. This shrinks any graph by a constant factor, so even a long chain takes
    O(log n) steps (randomised contraction; Boegeholz, Brand and Todor 2020). Once the contracted
    graph has at most ``spark.tallyreel.linksPerTask`` edges, a single task resolves the rest.

    If ``n_edges`` is given, edges are deduplicated across enough partitions to bound task memory.
    """
    src, dst = edges.columns
    symmetric_edges = edges.select(
        stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    )
    checkpoint = IterationCheckpoint()
    mappings = []
    edge_counts = []
    for step in count():
        active_edges = symmetric_edges.filter("node != neighbour")
        if n_edges is not None:
            n_tasks = estimate_memory_bounded_tasks(
                active_edges.sparkSession,
                edge_counts[-1] if edge_counts else 2 * n_edges,
            )
            active_edges = active_edges.repartition(n_tasks, "node", "neighbour")
        active_edges = checkpoint.save(active_edges.distinct())
        edge_counts.append(active_edges.count())
        if mappings and edge_counts[-1] <= edges_per_task(active_edges.sparkSession):
            break
        mappings.append(
            materialize(
                active_edges.groupBy("node").agg(_merge_target(step).alias("root"))
            )
        )
        # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
        symmetric_edges = active_edges
        for _ in range(2):
            relabelled = join_sized_lookup(
                symmetric_edges, mappings[-1], edge_counts[-1], "node"
            )
            symmetric_edges = relabelled.select("neighbour", "root").toDF(
                "node", "neighbour"
            )

    roots = active_edges.coalesce(1).mapInArrow(
        _resolve_components, "node BIGINT, root BIGINT"
    )
    for mapping, max_roots in zip(reversed(mappings), reversed(edge_counts)):
        joined = join_sized_lookup(
            mapping, roots.toDF("root", "later_root"), max_roots, "root", "left"
        )
        roots = joined.select("node", coalesce("later_root", "root").alias("root"))
    return roots


def min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping of each connected ``node`` to its ``smallest`` reachable ID."""
    roots = materialize(connected_components(edges))
    min_nodes = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return materialize(
        join_sized_lookup(roots, min_nodes, roots.count(), "root").drop("root")
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def _merge_target(step: int) -> Column:
    """Select the node or neighbour with the lowest priority.

    The first step uses raw IDs as priorities, which contracts a star centred on its smallest node.
    """
    priority, neighbour_priority = (
        xxhash64(c, lit(step)) if step else col(c) for c in ("node", "neighbour")
    )
    return when(priority < F.min(neighbour_priority), col("node")).otherwise(
        min_by("neighbour", neighbour_priority)
    )


def _resolve_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, roots = local_connected_components(*endpoints)
        yield pa.record_batch(
            {"node": nodes.astype(np.int64), "root": roots.astype(np.int64)}
        )
