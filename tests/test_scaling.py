"""Test that shuffle and task sizes stay bounded, using lowered limits to simulate large tables."""

import re

import numpy as np
import pytest

from tallyreel import session
from tallyreel.analytics.genres import genre_year_cube
from tallyreel.analytics.raters import rating_versions
from tallyreel.models.biases import fit_biases
from tallyreel.models.structure import movie_components
from tallyreel.operators import blocks, projections
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.comparing import assert_same_rows
from tests.datasets import create_df
from tests.plans import capture_scratch_plans


def make_synthetic_ratings(n_users, n_movies, ratings_per_movie):
    rng = np.random.default_rng(1)
    return [
        (int(user), movie, float(mean_rating + rng.normal(0, 0.3)), 0)
        for movie, mean_rating in enumerate(rng.uniform(1, 5, n_movies))
        for user in rng.choice(n_users, ratings_per_movie, replace=False)
    ]


def test_large_search_radius_does_not_inflate_candidates_for_other_rows(spark):
    sketches = spark.range(20_000).selectExpr(
        "id", "double(id) AS height", "1D AS energy", "array(1D) AS vector"
    )
    radii = create_df(
        spark, [(0, 1e6), (9000, 5.0), (4096, 5.0)], "id BIGINT, reach DOUBLE"
    )
    pairs = (
        projections.find_sketch_candidates(sketches, radii, 20_000)
        .toArrow()
        .to_pandas()
    )
    candidates = pairs.groupby("id").other_id.agg(set)
    assert len(candidates[0]) == 19_999
    for row in (9000, 4096):
        assert (
            set(range(row - 5, row + 6)) - {row} <= candidates[row]
            and len(candidates[row]) < 5000
        )


@pytest.mark.parametrize("shared", [0, 30])
def test_biases_are_exact_without_joining_the_ratings(
    spark, as_if_huge, monkeypatch, shared
):
    rows = make_synthetic_ratings(12, 3, 6) + [
        (12, movie, 2.0, 0) for movie in range(shared)
    ]
    monkeypatch.setattr("tallyreel.models.biases.blocks_for", lambda *_: 2)
    ratings_df = materialize(create_df(spark, rows, RATINGS_SCHEMA))
    plans = capture_scratch_plans(spark, monkeypatch)
    biases = fit_biases(ratings_df).collect()
    ids = np.array([row[:2] for row in rows])
    ratings = np.array([row[2] for row in rows])
    design = np.array(
        [ids[:, int(b.kind == "movie")] == b.entity_id for b in biases], dtype=float
    )
    system = design @ design.T + 10 * np.eye(len(biases))
    expected = ratings.mean() + np.linalg.solve(
        system, design @ (ratings - ratings.mean())
    )
    np.testing.assert_allclose([row.adjusted_mean for row in biases], expected)
    assert not any("Join [user_id" in plan for plan in plans)


@pytest.fixture
def many_ratings(spark, monkeypatch):
    """Generate 10x the per-task row limit: 200 users x 50 movies x 2 different ratings."""
    monkeypatch.setattr(session, "_MOST_ROWS_PER_TASK", 2000)
    columns = "id % 200", "id div 200 % 50", "double(1 + id div 10000)", "id"
    return (
        spark.range(20_000)
        .selectExpr(*columns)
        .toDF("user_id", "movie_id", "rating", "ts")
    )


def partitions_before_aggregation(plan):
    """Return the largest explicit repartition count before the first aggregation, or 0 if none."""
    upstream_plan = plan.rsplit("Aggregate(", 1)[1]
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", upstream_plan)), default=0
    )


def test_genre_year_cube_repartitions_before_aggregation(
    spark, many_ratings, monkeypatch
):
    movies = create_df(
        spark, [(movie, None, "a|b") for movie in range(50)], MOVIES_SCHEMA
    )
    plans = capture_scratch_plans(spark, monkeypatch)
    cube = materialize(genre_year_cube(many_ratings, movies)).collect()
    assert [row[3:] for row in cube] == [(20_000, 200, 50, 1.5)] * 6
    assert partitions_before_aggregation(plans[-1]) >= 60


def test_movie_components_repartitions_before_deduplicating_edges(
    spark, many_ratings, monkeypatch
):
    plans = capture_scratch_plans(spark, monkeypatch)
    components = movie_components(many_ratings).collect()
    assert_same_rows(components, [(movie, 0, 50, 200) for movie in range(50)])
    assert partitions_before_aggregation(plans[1]) >= 20


def test_rating_versions_repartitions_before_aggregation(
    spark, many_ratings, monkeypatch
):
    plans = capture_scratch_plans(spark, monkeypatch)
    assert materialize(rating_versions(many_ratings)).count() == 20_000
    assert partitions_before_aggregation(plans[-1]) >= 10
