"""Approximate nearest neighbour search by inner product, using multiprobe LSH and exact reranking.

Vectors are hash-partitioned by id into shards of bounded size, so large buckets and duplicate
vectors cannot cause task skew. Each task indexes one shard, searches it for one block of queries
and emits only the top k rows per query. LSH requires a distance metric, so each shard's vectors are
first mapped to the unit sphere with an extra coordinate, where the nearest neighbour is the vector
with the largest inner product.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
)

from tallyreel.llm.embeddings import as_matrix, is_valid_vector, normalize_rows
from tallyreel.llm.multiprobe import LshConfig, MultiprobeIndex
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.session import shuffle_partitions
from tallyreel.sources.scratch import materialize

# Takes a shard's vectors and a block's queries, and yields candidate row indices for each query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]

_MIN_TILES = 8
_TUNING_QUERIES = 64
_INITIAL_WIDTH = 1.0
_WIDTH_GROWTH_FACTOR = 1.15


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lsh_config: LshConfig = LshConfig(),
    target_recall: float = 0.95,
    shard_rows: int = 65_536,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Every row is indexed. Each task increases its bucket width until a sample of 64 queries reaches
    ``target_recall`` against a full scan of the shard. Scores are exact inner products in double
    precision, ties go to the smaller id, and a query never matches its own id. If there are fewer
    than ``k`` rows, all of them are returned.

    Rows with a null id or an invalid vector (see ``is_valid_vector``) are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Vectors of different dimensions are never
    compared.

    Returns ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``.
    """

    def generate_lsh_candidates(
        points: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        unit_points = _map_to_unit_sphere(points)
        unit_queries = np.pad(normalize_rows(query_vectors), [(0, 0), (0, 1)])
        # Use k + 1 because the results may include the query's own row.
        index = _tune_index(unit_points, unit_queries, k + 1, lsh_config, target_recall)
        for candidates in index.candidates(unit_queries):
            yield candidates if len(candidates) > k else np.arange(len(points))

    return _search(
        vectors,
        queries,
        k,
        id_col,
        vector_col,
        generate_lsh_candidates,
        shard_rows,
        block_rows,
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run a brute-force version of ``nearest_neighbours`` to get ground truth for ``recall``."""

    def generate_all_candidates(
        points: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(points)) for _ in query_vectors)

    return _search(
        vectors, queries, k, id_col, vector_col, generate_all_candidates, 16_384, 16_384
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str,
    vector_col: str,
    generate_candidates: CandidateGenerator,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def prepare_vectors(df: DataFrame) -> DataFrame:
        rows = df.select(
            col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
        )
        rows = rows.filter(col("id").isNotNull() & is_valid_vector("vector"))
        return materialize(rows.groupBy("id").agg(F.min("vector").alias("vector")))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_query", "ascending"), ("id", "ascending")])
        n_points = len(tile) - np.count_nonzero(tile["is_query"])
        ids, query_ids = np.split(tile["id"].to_numpy(), [n_points])
        points, query_vectors = np.split(as_matrix(tile["vector"]), [n_points])
        results = [(ids[:0], ids[:0], np.empty(0))]
        if len(points) and len(query_vectors):
            for query_id, query, indices in zip(
                query_ids, query_vectors, generate_candidates(points, query_vectors)
            ):
                indices, scores = _top_k_by_inner_product(
                    points, query, indices[ids[indices] != query_id], k
                )
                results.append((np.full(len(indices), query_id), ids[indices], scores))
        return pa.table(
            [np.concatenate(c) for c in zip(*results)], ["query_id", "vec_id", "score"]
        )

    valid_vectors = prepare_vectors(vectors)
    valid_queries = prepare_vectors(queries)
    n_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)
    n_blocks = max(
        math.ceil(valid_queries.count() / block_rows), math.ceil(_MIN_TILES / n_shards)
    )
    tiled = _partition_and_replicate(
        valid_vectors, False, "shard", n_shards, "block", n_blocks
    ).unionByName(
        _partition_and_replicate(
            valid_queries, True, "block", n_blocks, "shard", n_shards
        )
    )
    n_tasks = min(4 * n_shards * n_blocks, shuffle_partitions(vectors.sparkSession))
    tile_results = (
        tiled.repartition(n_tasks, "shard", "block")
        .groupBy("shard", "block", "length")
        .applyInArrow(search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    nearest = top_k_per_group(
        tile_results, ["query_id"], [desc("score"), "vec_id"], k, number="rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _partition_and_replicate(
    df: DataFrame,
    is_query: bool,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each to every partition of the other input."""
    return df.select(
        "*",
        lit(is_query).alias("is_query"),
        size("vector").alias("length"),
        pmod(F.hash("id"), lit(n_partitions)).alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _map_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Scale all rows by the same factor and append a coordinate that gives each unit norm."""
    scaled = points / np.abs(points).max()
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )


def _tune_index(
    points: np.ndarray,
    queries: np.ndarray,
    k: int,
    lsh_config: LshConfig,
    target_recall: float,
) -> MultiprobeIndex:
    """Build the index with the narrowest buckets that reach ``target_recall`` on sample queries.

    The top match is excluded from recall because it is usually the query's own row. The loop
    terminates because sufficiently wide buckets contain every row.
    """
    sample_queries = queries[:: math.ceil(len(queries) / _TUNING_QUERIES)]
    ground_truth = [np.argsort(-scores)[1:k] for scores in sample_queries @ points.T]
    required_hits = target_recall * sum(map(len, ground_truth))
    width = _INITIAL_WIDTH
    while True:
        index = MultiprobeIndex(points, width, lsh_config)
        hits = sum(
            np.isin(*pair).sum()
            for pair in zip(ground_truth, index.candidates(sample_queries))
        )
        if hits >= min(required_hits, sum(map(len, ground_truth))):
            return index
        width *= (
            _WIDTH_GROWTH_FACTOR
            if 2 * hits > required_hits
            else _WIDTH_GROWTH_FACTOR**3
        )


def _top_k_by_inner_product(
    points: np.ndarray, query: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``indices`` (sorted ascending) by inner product, and their scores."""
    # Unlike a BLAS product, einsum gives identical vectors identical scores regardless of position.
    scores = np.einsum("ij,j->i", points.take(indices, axis=0), query)
    if len(indices) > k:
        top_k_mask = ~(scores < np.partition(scores, -k)[-k])
        indices = indices[top_k_mask]
        scores = scores[top_k_mask]
    order = np.argsort(-scores, kind="stable")[:k]
    return indices[order], scores[order]
