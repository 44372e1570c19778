"""Analytics tests with non-default parameters on twelve ratings, small enough to verify by hand."""

import pytest

from tallyreel.analytics import (
    bands,
    cohorts,
    disagreement,
    distributions,
    profiles,
    rankings,
)
from tallyreel.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.comparing import assert_same_rows
from tests.datasets import create_df

# Midnight UTC on 1 January. The last two have ten digits, so they would sort first as strings.
Y1999 = 915148800
Y2000 = 946684800
Y2001 = 978307200
Y2002 = 1009843200
Y2003 = 1041379200


@pytest.fixture
def ratings(spark):
    rows = [
        (1, 1, 5.0, Y1999),
        (2, 1, 4.0, Y2000),
        (3, 1, 1.0, Y2002),
        (4, 1, 2.0, Y2003),
    ]
    rows += [(1, 2, 3.5, Y1999), (2, 2, 3.5, Y2000), (3, 2, 5.0, Y2000)]
    rows += [(1, 3, 0.5, Y2001), (2, 3, 2.5, Y2002), (1, 10, 5.0, Y2001)]
    rows += [(1, 99, 3.0, Y2002), (5, 99, 3.0, Y2003)]
    return create_df(spark, rows, RATINGS_SCHEMA)


@pytest.fixture
def movies(spark):
    return create_df(
        spark, [(movie_id, None, None) for movie_id in (1, 2, 3, 7, 10)], MOVIES_SCHEMA
    )


def assert_result(result, *expected):
    assert_same_rows(result.collect(), expected, tolerance=1e-6)


def test_mean_rating_count(ratings):
    assert_result(profiles.mean_rating_count(ratings, "movie_id"), (5, 2.4))


def test_top_rated_breaks_ties_by_id(ratings):
    assert_result(
        rankings.top_rated(ratings, k=3, min_ratings=2),
        (2, 1, 3, 4.0),
        (1, 2, 4, 3.0),
        (99, 3, 2, 3.0),
    )


def test_histogram_weights_by_rating_count_and_buckets_max_score_separately(ratings):
    histogram = distributions.score_histogram(ratings, "movie_id")
    assert_result(
        histogram, (1.5, "1.5", 2), (3.0, "3.0", 6), (4.0, "4.0", 3), (5.0, "5.0", 1)
    )


def test_cohorts_sort_timestamps_numerically_and_use_inclusive_threshold(ratings):
    initial_cohorts = cohorts.initial_cohorts(ratings, first_n=2, min_ratings=2)
    assert_result(
        initial_cohorts.select("movie_id", "cohort"),
        (1, "high"),
        (2, "high"),
        (3, "low"),
        (99, "low"),
    )
    assert_result(cohorts.cohort_retention(initial_cohorts), (2, 1, 0.5))
    cohort_ratings = cohorts.cohort_ratings(ratings, initial_cohorts)
    assert_result(cohort_ratings.groupBy("cohort").count(), ("high", 7), ("low", 4))
    yearly_volume = cohorts.cohort_yearly_volume(ratings, initial_cohorts)
    assert_result(
        yearly_volume,
        (1999, 2, 0),
        (2000, 3, 0),
        (2001, 0, 1),
        (2002, 1, 2),
        (2003, 1, 1),
    )


def test_band_means_weight_movies_equally_and_keep_empty_bands(ratings):
    means = bands.band_mean_rating(ratings, limits=(0, 2, 3, 4))
    assert_result(
        means,
        (0, "<= 2", 3, 3.166667),
        (1, "2 < n <= 3", 3, 3.333333),
        (2, "3 < n <= 4", 0, None),
    )


def test_dispersion_correlation_with_rating_count(ratings):
    correlations = disagreement.spread_correlations(
        disagreement.rating_dispersion(ratings)
    )
    assert_result(correlations, (4, 0.634374, 4, 1, 0.547723))
