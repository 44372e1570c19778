"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd

from tallyreel.plans.sql_views import latest_ratings_cte
from tests.comparing import connect_duckdb


def rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def latest_ratings(
    data_dir: str, table: str = "ratings", catalogued: bool = False
) -> list[tuple]:
    """Return the latest rating per user and movie as (user, movie, rating, ts)."""
    join_clause = "SEMI JOIN movies USING (movie_id)" if catalogued else ""
    return rows(
        data_dir, f"WITH {latest_ratings_cte(table, 'cells')} FROM cells {join_clause}"
    )


def filled_matrix(ratings: list[tuple], truncate: bool = True) -> pd.DataFrame:
    """Build the dense movie-by-user matrix, imputing missing ratings with each movie's mean."""
    users, movies = (sorted({row[i] for row in ratings}) for i in (0, 1))
    user_index, movie_index = (
        {key: i for i, key in enumerate(keys)} for keys in (users, movies)
    )
    matrix = np.full((len(movies), len(users)), np.nan)
    for user, movie, rating, _ in ratings:
        matrix[movie_index[movie], user_index[user]] = (
            np.trunc(rating) if truncate else rating
        )
    for vector in matrix:
        vector[np.isnan(vector)] = np.nanmean(vector)
    return pd.DataFrame(matrix, index=movies, columns=users)


def principal_components(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix eigenvalues and sign-normalised scores by full eigendecomposition."""
    centred = matrix - matrix.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred @ centred.T)
    eigvals = np.where(eigvals > 1e-11 * max(eigvals.max(), 1), eigvals, 0)[::-1][
        :n_components
    ]
    scores = eigvecs[:, ::-1][:, :n_components] * np.sqrt(eigvals)
    extremes = scores[np.abs(scores).round(8).argmax(axis=0), np.arange(len(eigvals))]
    padding = n_components - len(eigvals)
    return np.pad(eigvals, (0, padding)), np.pad(
        scores * np.sign(extremes), ((0, 0), (0, padding))
    )


def sq_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def cluster_centroids(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def clustering_cost(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        vectors[labels == c].var(axis=0).sum() * (labels == c).sum()
        for c in set(labels)
    )


def best_lloyd_labels(vectors: np.ndarray, k: int, runs: int) -> np.ndarray:
    """Run k-means to convergence with random restarts and return the lowest-cost labels."""
    rng = np.random.default_rng(1)
    unique_vectors = np.unique(vectors, axis=0)
    results = []
    for _ in range(runs):
        centroids, labels = rng.permutation(unique_vectors)[:k], None
        while not np.array_equal(
            labels, new_labels := sq_distances(vectors, centroids).argmin(axis=1)
        ):
            labels, centroids = new_labels, cluster_centroids(vectors, new_labels)
        results.append(labels)
    return min(results, key=lambda labels: clustering_cost(vectors, labels))


def spline(knots: list[tuple], n_points: int, floor: float = -np.inf) -> list[tuple]:
    """Evaluate the not-a-knot spline as (point, x, y), using one dense solve for the knot slopes."""
    knots = sorted(knot for knot in knots if None not in knot)
    if not knots:
        return []
    x, y = np.array(knots, dtype=float).T
    grid = np.linspace(x[0], x[-1], n_points)
    if len(x) < 4:
        basis = [
            np.prod([(grid - b) / (a - b) for b in x if b != a], axis=0) for a in x
        ]
        y_grid = (
            sum(y_knot * polynomial for y_knot, polynomial in zip(y, basis)) + 0 * grid
        )
    else:
        y_grid = _hermite(x, y, _not_a_knot_slopes(x, y), grid)
    return list(zip(range(n_points), grid.tolist(), np.maximum(y_grid, floor).tolist()))


def _not_a_knot_slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    h, n = np.diff(x), len(x)
    secants = np.diff(y) / h
    matrix, rhs = np.zeros((n, n)), np.zeros(n)
    for i in range(1, n - 1):
        matrix[i, i - 1 : i + 2] = h[i], 2 * (h[i - 1] + h[i]), h[i - 1]
        rhs[i] = 3 * (h[i] * secants[i - 1] + h[i - 1] * secants[i])
    for boundary, i in ((0, 1), (n - 1, n - 2)):
        left, right = h[i - 1] ** -2, h[i] ** -2
        matrix[boundary, i - 1 : i + 2] = left, left - right, -right
        rhs[boundary] = 2 * (left * secants[i - 1] - right * secants[i])
    return np.linalg.solve(matrix, rhs)


def _hermite(
    x: np.ndarray, y: np.ndarray, slopes: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    i = np.clip(x.searchsorted(grid, "right") - 1, 0, len(x) - 2)
    h = x[i + 1] - x[i]
    t = (grid - x[i]) / h
    left_term = (1 - t) ** 2 * ((1 + 2 * t) * y[i] + t * h * slopes[i])
    return left_term + t**2 * ((3 - 2 * t) * y[i + 1] + (t - 1) * h * slopes[i + 1])


def kendall(points: list[tuple]) -> tuple[int, int, float | None]:
    """Return the concordant and discordant pair counts and tau-b by comparing all pairs."""
    counts = Counter(points)
    x, y = (
        np.unique([point[i] for point in counts], return_inverse=True)[1]
        for i in (0, 1)
    )
    weights = np.array(list(counts.values()))
    totals = np.zeros(4, dtype=int)
    for i, weight in enumerate(weights):
        dx = np.sign(x[:i] - x[i])
        dy = np.sign(y[:i] - y[i])
        totals += weight * (
            np.array([dx * dy > 0, dx * dy < 0, dx != 0, dy != 0]) @ weights[:i]
        )
    concordant, discordant, untied_x, untied_y = totals.tolist()
    denominator = (untied_x * untied_y) ** 0.5
    return (
        concordant,
        discordant,
        (concordant - discordant) / denominator if denominator else None,
    )


def correlated_pairs(entries: list[tuple], min_common: int) -> list[tuple]:
    """Return (a, b, n_common, correlation) for row pairs a < b from (row, column, value) entries."""
    vectors: dict[int, dict] = {}
    for row, column, value in entries:
        vectors.setdefault(row, {})[column] = value
    pairs = []
    for a, b in combinations(sorted(vectors), 2):
        common = vectors[a].keys() & vectors[b].keys()
        x, y = ([vectors[row][column] for column in common] for row in (a, b))
        if len(common) >= min_common and len(set(x)) > 1 and len(set(y)) > 1:
            pairs.append((a, b, len(common), float(np.corrcoef(x, y)[0, 1])))
    return pairs


def association_rules(ratings: list[tuple], min_users: int) -> list[tuple]:
    """Mine association rules by extending frequent itemsets of liked movies one item at a time."""
    likes = [(user, movie) for user, movie, rating, _ in ratings if rating >= 3.5]
    users = {user for user, n in Counter(user for user, _ in likes).items() if n > 1}
    users_by_movie = {
        movie: users & {u for u, m in likes if m == movie}
        for movie in {m for _, m in likes}
    }
    itemsets, rules = [((), users)], []
    for itemset, itemset_users in itemsets:
        for movie in users_by_movie.keys() - set(itemset):
            common_users = itemset_users & users_by_movie[movie]
            if len(common_users) < min_users or 200 * len(common_users) < len(users):
                continue
            if not itemset or movie > itemset[-1]:
                itemsets.append(((*itemset, movie), common_users))
            if (
                itemset
                and (confidence := len(common_users) / len(itemset_users)) >= 0.5
            ):
                counts = (len(itemset_users), len(common_users))
                lift = confidence * len(users) / len(users_by_movie[movie])
                rules.append(
                    (",".join(map(str, itemset)), movie, *counts, confidence, lift)
                )
    return rules
