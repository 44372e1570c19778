"""Test that approximate queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from tallyreel.analytics import sketches
from tallyreel.operators.bootstrap import bootstrap_intervals
from tallyreel.plans import profiles
from tallyreel.plans.sql_views import COHORTS_CTE, HISTORY_CTE, MOVIE_GENRES_CTE
from tallyreel.sources.tables import MOVIES_SCHEMA
from tests import brute_force as brute
from tests.comparing import assert_same_rows, connect_duckdb
from tests.conftest import for_queries
from tests.datasets import create_df


@for_queries("approx_distinct_audience")
def test_small_audiences_are_counted_exactly(result, data_dir):
    exact_sql = f"""WITH {HISTORY_CTE}, {MOVIE_GENRES_CTE}
        SELECT genre, year, count(*), count(DISTINCT user_id)
        FROM history JOIN movie_genres USING (movie_id)
        WHERE user_id IS NOT NULL AND year IS NOT NULL GROUP BY genre, ROLLUP (year)"""
    assert_same_rows(result.collect(), brute.rows(data_dir, exact_sql))


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ratings = spark.range(200_000).selectExpr(
        "id % 150000 AS user_id", "1L AS movie_id", "(id DIV 100000) * 40000000 AS ts"
    )
    movies = create_df(spark, [(1, None, "Drama")], MOVIES_SCHEMA)

    def estimate_users_by_year(df):
        estimates = sketches.audience_estimates(sketches.audience_sketches(df, movies))
        return {row.year: row.n_users for row in estimates.collect()}

    baseline = estimate_users_by_year(ratings)
    assert baseline == pytest.approx(
        {1970: 100_000, 1971: 100_000, None: 150_000}, rel=0.04
    )
    assert estimate_users_by_year(ratings.union(ratings).repartition(5)) == baseline


def assert_heavy_hitters(result, ids_by_kind):
    for kind, ids in ids_by_kind.items():
        counts = Counter(id_ for id_ in ids if id_ is not None)
        total = counts.total()
        actual = [row for row in result if row.kind == kind]
        expected_ids = {id_ for id_, n in counts.items() if n * 1000 >= total}
        assert expected_ids <= {row.entity_id for row in actual}
        for row in actual:
            assert row.n_total == total
            true_count = counts[row.entity_id]
            assert abs(row.estimate - true_count) <= total / 2000 <= true_count


@for_queries("approx_heavy_hitters")
def test_approx_heavy_hitters(result, data_dir):
    rows = brute.rows(data_dir, "SELECT user_id, movie_id FROM ratings")
    actual = result.collect()
    assert_heavy_hitters(
        actual, {"user": [r[0] for r in rows], "movie": [r[1] for r in rows]}
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ratings = spark.range(0, 400_000, 1, 3).selectExpr(
        "if(id % 1000 = 0, -1, id) AS user_id", "if(id < 400, -1, id DIV 3) AS movie_id"
    )
    columns = ratings.toArrow().to_pydict()
    result = sketches.heavy_hitters(ratings).collect()
    assert_heavy_hitters(
        result, {"user": columns["user_id"], "movie": columns["movie_id"]}
    )


@for_queries("approx_threshold_quantiles")
def test_approx_threshold_quantiles(result, data_dir):
    values = {}
    for kind, sql in (
        ("movie", profiles.MOVIE_PROFILES_SQL),
        ("user", profiles.USER_PROFILES_SQL),
    ):
        table = connect_duckdb(data_dir).sql(sql).filter(f"{kind}_id IS NOT NULL").df()
        values |= {
            f"{kind}_count": table.n_rows,
            f"{kind}_mean": table.mean_rating.dropna(),
        }
    actual = result.collect()
    assert len({row[:2] for row in actual}) == len(actual) == 28
    for measure, p, n, estimate in actual:
        measure_values = values[measure].to_numpy()
        assert n == len(measure_values) and (estimate is None) == (n == 0)
        if n:
            assert np.isclose(measure_values, estimate).any()
            assert (measure_values < estimate - 1e-9).sum() <= (p + 0.001) * n
            assert (measure_values <= estimate + 1e-9).sum() >= (p - 0.001) * n


@for_queries("approx_rating_correlations")
def test_approx_rating_correlations(result, data_dir):
    rows = brute.rows(
        data_dir, "FROM ratings WHERE COLUMNS(*) IS NOT NULL AND isfinite(rating)"
    )
    activity = Counter(r[0] for r in rows)
    popularity = Counter(r[1] for r in rows)
    factors = {
        "time": [(ts, rating) for _, _, rating, ts in rows],
        "user_activity": [(activity[user], rating) for user, _, rating, _ in rows],
        "movie_popularity": [
            (popularity[movie], rating) for _, movie, rating, _ in rows
        ],
    }
    expected = [
        (name, len(rows), brute.kendall(points)[2]) for name, points in factors.items()
    ]
    assert_same_rows(result.collect(), expected, 0.001)


def weighted_statistics(x, y, weights):
    """Compute mean(y), Pearson's r and Kendall's tau-b per weight row using pairwise matrices."""
    dx = np.subtract.outer(x, x)
    dy = np.subtract.outer(y, y)

    def correlation(a, b):
        ab, aa, bb = (
            (weights @ pairs * weights).sum(axis=1) for pairs in (a * b, a * a, b * b)
        )
        return ab / np.sqrt(np.where(aa * bb > 0, aa * bb, np.nan))

    tau = correlation(np.sign(dx), np.sign(dy))
    return {"mean": weights @ y / len(y), "pearson": correlation(dx, dy), "tau": tau}


def assert_bootstrap_interval(points, measure, estimate, low, high):
    x, y = np.array(points, float).T
    assert estimate == pytest.approx(
        weighted_statistics(x, y, np.ones((1, len(x))))[measure][0]
    )
    draws = np.random.default_rng(9).multinomial(
        len(x), np.full(len(x), 1 / len(x)), 5000
    )
    bounds = np.nanquantile(
        weighted_statistics(x, y, draws)[measure], [0.01, 0.05, 0.95, 0.99]
    )
    assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9


@for_queries("study_findings")
def test_study_findings(result, data_dir):
    spread_sql = "SELECT round(stddev_samp(rating), 10), count(rating) FROM history GROUP BY movie_id"
    yearly_sql = "SELECT avg(rating), count(rating) FROM history WHERE year IS NOT NULL GROUP BY year"
    retention_sql = (
        "SELECT 0, (lifetime_mean >= 3.5)::INT FROM cohorts WHERE cohort = 'high'"
    )
    metrics = {
        "retention": (retention_sql, "mean"),
        "spread_pearson": (spread_sql, "pearson"),
        "spread_tau": (spread_sql, "tau"),
        "yearly_pearson": (yearly_sql, "pearson"),
    }
    actual = sorted(result.collect())
    assert [row.figure for row in actual] == list(metrics)
    for (_, n_units, *values), (sql, measure) in zip(actual, metrics.values()):
        points = [
            p
            for p in brute.rows(data_dir, f"WITH {COHORTS_CTE} {sql}")
            if None not in p
        ]
        assert n_units == len(points)
        if points:
            assert_bootstrap_interval(points, measure, *values)
        else:
            assert values == [None] * 3


def test_bootstrap_intervals_with_multiple_buckets(spark):
    rng = np.random.default_rng(1)
    x = rng.lognormal(size=900)
    y = np.round(x + rng.normal(size=900))
    rows = [("a", unit, *point) for unit, point in enumerate(zip(x, y))]
    units = create_df(spark, rows, "sample STRING, unit BIGINT, x DOUBLE, y DOUBLE")
    actual = bootstrap_intervals(units, bucket_units=200).first()
    exact = {
        name: values[0]
        for name, values in weighted_statistics(x, y, np.ones((1, 900))).items()
    }
    intervals = [actual.mean, actual.pearson, exact["tau"] + np.array(actual.tau_shift)]
    for (measure, estimate), interval in zip(exact.items(), intervals):
        assert_bootstrap_interval(list(zip(x, y)), measure, estimate, *interval)
