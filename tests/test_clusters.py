"""Test clustering, PCA and nearest neighbours against a dense imputed rating matrix."""

import numpy as np
import pandas as pd
import pytest
from tallyreel.operators import neighbours
from tallyreel.plans.sql_views import MOVIE_GENRES_CTE
from tests import brute_force as brute
from tests.conftest import for_queries
from tests.datasets import write_tables

MATRIX_SCHEMA = "movie_id BIGINT, user_id BIGINT, cell_value DOUBLE"


def load_dense_matrix(data_dir, truncate=True):
    return brute.filled_matrix(
        brute.latest_ratings(data_dir, catalogued=True), truncate
    )


def to_aligned_pandas(result, matrix):
    """Convert the result to pandas and assert that its sorted index matches the matrix index."""
    result_pdf = result.toArrow().to_pandas().set_index(result.columns[0]).sort_index()
    assert result_pdf.index.tolist() == matrix.index.tolist()
    return result_pdf


def assert_converged(vectors, labels, k, reported_distances=None):
    """Assert that labels are in first-seen order and at least 99% match the nearest centroid."""
    assert pd.unique(labels).tolist() == list(
        range(min(k, len(np.unique(vectors, axis=0))))
    )
    distances = brute.sq_distances(vectors, brute.cluster_centroids(vectors, labels))
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.99
    if reported_distances is not None:
        np.testing.assert_allclose(reported_distances, assigned_distances, atol=1e-6)


def assert_good_movie_clusters(matrix, result_pdf, k=4):
    if matrix.empty:
        return
    vectors = matrix.to_numpy()
    labels = result_pdf.cluster.to_numpy()
    assert_converged(vectors, labels, k, result_pdf.get("sq_distance"))
    baseline_labels = brute.best_lloyd_labels(
        vectors.mean(axis=1, keepdims=True), k, runs=50
    )
    max_cost = 1.001 * brute.clustering_cost(vectors, baseline_labels) + 1e-9
    assert brute.clustering_cost(vectors, labels) <= max_cost


def assert_projection(matrix, result_pdf):
    if not matrix.empty:
        expected = brute.principal_components(matrix.to_numpy(), 2)[1]
        error = np.abs(result_pdf[["pc1", "pc2"]].to_numpy() - expected)
        assert (error <= 1e-6 * np.abs(expected).max(axis=0)).all()


@for_queries("movie_cluster_map")
def test_movie_cluster_map(result, data_dir):
    matrix = load_dense_matrix(data_dir)
    result_pdf = to_aligned_pandas(result, matrix)
    assert_good_movie_clusters(matrix, result_pdf)
    assert_projection(matrix, result_pdf)


def expected_variances(matrix):
    if len(matrix) < 2:
        return []
    variances = brute.principal_components(matrix, 10)[0] / (len(matrix) - 1)
    total = float(matrix.var(axis=0, ddof=1).sum())
    return [
        (i, v, v / total if total else None)
        for i, v in enumerate(variances.tolist(), 1)
    ]


def assert_near_neighbours(matrix, result):
    pairs = result.toArrow().to_pandas().sort_values(["movie_id", "place"])
    k = min(10, max(len(matrix) - 1, 0))
    assert pairs.movie_id.tolist() == np.repeat(matrix.index, k).tolist()
    if pairs.empty:
        return
    assert pairs.place.tolist() == list(range(1, k + 1)) * len(matrix)
    assert pairs.equals(pairs.sort_values(["movie_id", "distance", "other_id"]))
    assert not pairs.duplicated(["movie_id", "other_id"]).any()
    gram = (matrix.to_numpy() - 3) @ (matrix.to_numpy() - 3).T
    exact_dist = np.sqrt(
        np.maximum(gram.diagonal() + gram.diagonal()[:, None] - 2 * gram, 0)
    )
    np.fill_diagonal(exact_dist, np.inf)
    a = matrix.index.get_indexer(pairs.movie_id)
    b = matrix.index.get_indexer(pairs.other_id)
    np.testing.assert_allclose(pairs.distance, exact_dist[a, b], atol=1e-4)
    assert (
        exact_dist[a, b] <= np.sort(exact_dist, axis=1)[a, k - 1] + 1e-5
    ).mean() >= 0.95


def genre_preferences(data_dir):
    """Return the dense user-by-genre preference matrix and each user's rating count."""
    rows = brute.rows(
        data_dir,
        f"""WITH {MOVIE_GENRES_CTE}, used AS (
            SELECT *, count(*) OVER rater AS n, avg(rating) OVER rater AS own_mean
            FROM ratings SEMI JOIN movies USING (movie_id)
            WHERE user_id IS NOT NULL AND isfinite(rating) WINDOW rater AS (PARTITION BY user_id))
        SELECT user_id, n, coalesce(genre, ''), if(genre IS NULL, 0, avg(rating) - own_mean)
        FROM used LEFT JOIN movie_genres USING (movie_id) WHERE n >= 20
        GROUP BY user_id, n, genre, own_mean""",
    )
    preferences = pd.DataFrame(rows, columns=["user", "n", "genre", "leaning"])
    matrix = preferences.pivot(index="user", columns="genre", values="leaning").fillna(
        0
    )
    return matrix, preferences.groupby("user").n.first()


def assert_good_segments(result, data_dir):
    matrix, counts = genre_preferences(data_dir)
    result_pdf = to_aligned_pandas(result, matrix)
    assert result_pdf.n_ratings.tolist() == counts.tolist()
    if not matrix.empty:
        vectors = matrix.to_numpy()
        assert_converged(
            vectors, result_pdf.segment.to_numpy(), 4, result_pdf.sq_distance
        )
        best_cost = brute.clustering_cost(
            vectors, brute.best_lloyd_labels(vectors, 4, runs=10)
        )
        assert result_pdf.sq_distance.sum() <= 1.05 * best_cost
