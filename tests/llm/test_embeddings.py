"""Tests for vector search and embedding deduplication against brute-force matrix products."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyreel.llm import embedding_dedup, queries
from tallyreel.llm.embedding_dedup import find_embedding_duplicates
from tallyreel.llm.multiprobe import LshConfig, MultiprobeIndex
from tallyreel.llm.vector_search import exact_neighbours, nearest_neighbours, recall
from tallyreel.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.helpers import run_at_all_scales, min_reachable_nodes, table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 6,
    *([1.0] * 5 + [invalid] for invalid in (None, math.nan, -math.inf)),
]


def test_probes_are_distinct_valid_and_start_at_closest_boundaries():
    probes = LshConfig(projections=3, probes=100).perturbations
    assert len(np.unique(probes, axis=0)) == len(probes) == 3**3
    assert not (probes & probes[:, ::-1]).any()
    assert [np.flatnonzero(probe).tolist() for probe in probes[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]


def test_multiprobe_improves_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 32)) / 32**0.5
    query_vectors = points[:200] + rng.normal(size=(200, 32)) * 0.05

    def evaluate_index(n_probes):
        candidates = list(
            MultiprobeIndex(points, 1.2, LshConfig(4, 10, n_probes)).candidates(
                query_vectors
            )
        )
        return np.mean([i in rows for i, rows in enumerate(candidates)]), np.mean(
            list(map(len, candidates))
        )

    hit_rate, mean_candidates = evaluate_index(64)
    assert evaluate_index(1)[0] < 0.6 < 0.95 < hit_rate and mean_candidates < 100


def test_recall_on_embeddings_table(spark, medium_dir):
    vectors = spark.read.parquet(table_path(medium_dir, "embeddings"))
    exact = exact_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)
    assert recall(queries.nearest_embeddings(spark, medium_dir), exact) >= 0.9


def test_sharded_inner_product_search_handles_edge_cases(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(900, 6)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    points[600:] = points[np.linalg.norm(points, axis=1).argmax()]
    rows = [(i, point.tolist(), 0) for i, point in enumerate(points)]
    rows += [(1000 + 10 * i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS)]
    rows += [
        rows[10],
        (None, [99.0] * 6, 0),
        (2000, [1.0, 2.0], 0),
        (2001, [3.0, 4.0], 0),
    ]
    scores = np.array([(points * point).sum(axis=1) for point in points.astype(float)])
    np.fill_diagonal(scores, -np.inf)

    def search(vectors):
        query_vectors = vectors.filter("vec_id % 10 = 0")
        return nearest_neighbours(
            vectors, query_vectors, 5, shard_rows=250, block_rows=40
        )

    for actual in run_at_all_scales(spark, search, rows, VECTORS_SCHEMA):
        neighbours_by_query, hits = defaultdict(list), 0
        for row in sorted(actual):
            neighbours_by_query[row.query_id].append(row[1:])
        assert neighbours_by_query.pop(2000) == [(1, 2001, 11.0)]
        assert list(neighbours_by_query) == list(range(0, 900, 10))
        for query_id, neighbours in neighbours_by_query.items():
            ranks, ids, inner_products = zip(*neighbours)
            assert ranks == (1, 2, 3, 4, 5)
            assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
            assert inner_products == pytest.approx(scores[query_id, ids], rel=1e-12)
            hits += len(
                set(ids) & set(np.argsort(-scores[query_id], kind="stable")[:5])
            )
        assert hits >= 0.9 * 5 * len(neighbours_by_query)


def test_duplicate_groups_and_edge_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_MOST_COORDINATES", 4)
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(1500, 6)) * [9, 5, 3, 1, 1, 1]).astype(np.float32)
    points[1000:1200], points[1200:] = (
        points[0],
        points[1] + rng.normal(size=(300, 6)) * 0.1,
    )
    labels = rng.choice([0, 0, 0, 1], len(points))
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.99)
        & (labels == labels[:, None])
        & ~np.eye(1500, dtype=bool)
    )
    component_ids = min_reachable_nodes(np.argwhere(adjacency).tolist())
    components = [component_ids.get(i, i) for i in range(1500)]
    expected = [
        (i, int(adjacency[i].sum()), c, c == i) for i, c in enumerate(components)
    ]
    rows = list(zip(range(1500), points.tolist(), labels.tolist()))
    singletons = [(vector, 0) for vector in [*INVALID_EMBEDDINGS * 2, [1.0]]] + [
        (rows[0][1], None)
    ] * 2
    rows += [(2000 + i, *row) for i, row in enumerate(singletons)] + [
        rows[0],
        (None, *rows[0][1:]),
    ]
    expected += [(2000 + i, 0, 2000 + i, True) for i in range(len(singletons))]
    expected += [expected[0], (None, 0, None, True)]

    def find_duplicates(vectors):
        return find_embedding_duplicates(
            vectors, 0.99, within="label", n_axes=3, block_rows=60
        )

    for actual in run_at_all_scales(spark, find_duplicates, rows, VECTORS_SCHEMA):
        assert_same_rows(actual, expected)


def test_recursion_visits_each_near_pair_once_and_prunes_most_others(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_LEAF_ROWS", 8)
    positions = np.random.default_rng(3).random((600, 2))
    positions = positions[np.lexsort((positions // 0.05).T)]
    visits = np.zeros((600, 600), int)
    all_rows = slice(0, 600)
    for a, b in embedding_dedup._candidate_interval_pairs(
        positions, all_rows, all_rows, 0.05**2
    ):
        visits[a, b] += 1
        visits[b, a] += a != b
    is_near = np.linalg.norm(positions - positions[:, None], axis=2) <= 0.05
    assert (visits[is_near] == 1).all() and visits.mean() < 0.2


def test_distant_blocks_are_never_paired(spark):
    rows = [
        (0, block, [block + offset]) for block in range(40) for offset in (0.0, 0.9)
    ]
    blocks = table(spark, rows, "label INT, b BIGINT, p ARRAY<DOUBLE>").select(
        "label", "b", "p"
    )
    pairs = embedding_dedup._candidate_block_pairs(
        blocks.toDF("group", "block", "position"), 1, 0.25
    )
    assert_same_rows(
        pairs.collect(), [(0, a, b) for a in range(40) for b in (a, a + 1) if b < 40]
    )
