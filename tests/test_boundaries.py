"""Boundary condition tests with hand-computed expected results."""

from tallyreel.analytics import cohorts, distributions, genres, profiles, raters
from tallyreel.models.success import predict_lasting_success
from tallyreel.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.comparing import assert_same_rows
from tests.datasets import DAY, create_df


def assert_result(result_df, *expected):
    assert_same_rows(result_df.collect(), expected)


def test_gap_of_exactly_30_minutes_continues_session(spark):
    rows = [(1, 1, 2.0, 0), (1, 2, 4.0, 1800), (1, 3, None, 1800), (1, 4, None, 3601)]
    sessions = raters.sessionize_ratings(create_df(spark, rows, RATINGS_SCHEMA))
    assert_result(sessions, (1, 1, 0, 1800, 3, 3.0), (1, 2, 3601, 3601, 1, None))


def test_versions_skip_unchanged_scores_and_break_timestamp_ties_by_highest_score(
    spark,
):
    rows = [
        (1, 1, 3.0, 10),
        (1, 1, 3.0, 20),
        (1, 1, 1.0, 30),
        (1, 1, 4.0, 30),
        (1, 1, 3.0, 40),
    ]
    rows += [(2, 1, 5.0, 10), (2, 1, 5.0, 20), (2, 1, 1.0, 20)]
    assert_result(
        raters.rating_versions(create_df(spark, rows, RATINGS_SCHEMA)),
        (1, 1, 1, 3.0, None, 10, 30),
        (1, 1, 2, 4.0, 3.0, 30, 40),
        (1, 1, 3, 3.0, 4.0, 40, None),
    )


def test_gini_is_zero_for_one_movie_and_half_share_threshold_is_inclusive(spark):
    rows = [(1, movie_id, None, 0) for movie_id in (1, 1, 1, 2, 2, 3)] + [
        (1, 1, 4.0, 365 * DAY)
    ]
    concentration = distributions.popularity_concentration(
        create_df(spark, rows, RATINGS_SCHEMA)
    )
    assert_result(
        concentration,
        (1970, 3, 6, (1 + 2 + 1) / (3 * 6), 0.5, 1),
        (1971, 1, 1, 0.0, 1.0, 1),
    )


def test_quartiles_interpolate_and_mode_ties_use_lowest_score(spark):
    rows = [(1, 1, score, 0) for score in (1.0, 2.0, 2.0, 3.5, 5.0, 5.0)] + [
        (1, 2, 3.75, 0)
    ]
    quantiles = profiles.score_quantiles(
        create_df(spark, rows, RATINGS_SCHEMA), "movie_id"
    )
    assert_result(
        quantiles,
        (1, 6, 2.0, 2.75, 4.625, 2.0, 0.5),
        (2, 1, 3.75, 3.75, 3.75, 3.75, 1.0),
    )


def test_cube_counts_rating_in_each_genre_but_once_in_totals(spark):
    ratings = create_df(
        spark, [(1, 1, 4.0, 0), (None, 2, 2.0, 0), (1, 9, 1.0, 0)], RATINGS_SCHEMA
    )
    movies = create_df(spark, [(1, None, "A| a |B"), (2, None, None)], MOVIES_SCHEMA)
    assert_result(
        genres.genre_year_cube(ratings, movies),
        *[("genre_year", genre, 1970, 1, 1, 1, 4.0) for genre in "ab"],
        *[("genre", genre, None, 1, 1, 1, 4.0) for genre in "ab"],
        ("year", None, 1970, 2, 1, 2, 3.0),
        ("all", None, None, 2, 1, 2, 3.0),
    )


def make_inexact_initial_ratings(later_score):
    """Build ratings for 20 movies: 20 early scores whose sum has rounding error, then 10 later scores."""
    early_scores = [[3.3] * n + [3.7] * (20 - n) for n in range(1, 20)] + [
        [1e18] + [3.0] * 19
    ]
    movie_scores = [early + [later_score] * 10 for early in early_scores]
    return [
        (1, movie_id, s, ts)
        for movie_id, scores in enumerate(movie_scores)
        for ts, s in enumerate(scores)
    ]


def test_later_scores_on_bucket_boundary_stay_in_that_bucket(spark):
    transitions = cohorts.score_bucket_transitions(
        create_df(spark, make_inexact_initial_ratings(3.5), RATINGS_SCHEMA)
    )
    assert_result(
        transitions.groupBy("later_bucket").sum("n_movies", "later_ratings"),
        (3.5, 20, 200),
    )


def test_later_scores_at_threshold_count_as_high(spark):
    predictions = predict_lasting_success(
        create_df(spark, make_inexact_initial_ratings(3.5), RATINGS_SCHEMA)
    )
    assert [row.later_high for row in predictions.collect()] == [True] * 6


def test_duplicate_rows_are_split_across_first_n_cutoff(spark):
    rows = [(1, 1, 1.0, 0)] + [(1, 1, 4.0, 5)] * 3 + [(1, 1, 1.0, 6)]
    rows += [(1, 2, 2.0, None)] + [(None, 2, None, 0)] * 2 + [(1, 2, 5.0, 0)]
    rows += [(1, 3, 2.0, 0)] * 2
    transitions = cohorts.score_bucket_transitions(
        create_df(spark, rows, RATINGS_SCHEMA), first_n=2
    )
    assert_result(transitions, (2.5, 3.0, 1, 3, 1.0), (2.0, 5.0, 1, 1, 1.0))
