"""Enrich ratings with the labels from the other analyses for ad-hoc queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyreel.analytics.bands import assign_band
from tallyreel.analytics.cohorts import initial_means, label_cohorts
from tallyreel.analytics.selection import with_finite_ratings
from tallyreel.functions.tallies import rating_totals_aggs
from tallyreel.operators.skew import (
    find_hot_keys_from_counts,
    join_sized_lookup,
    join_lookup,
)
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_COLUMNS


def label_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's ``cohort``, the user's ``band`` and a ``catalogued`` flag to each row.

    Every input row appears exactly once. The counts used to derive the labels are reused to detect
    hot keys, including null ids.
    """
    clean_ratings = with_finite_ratings(ratings)
    movie_totals = materialize(
        clean_ratings.groupBy("movie_id").agg(*rating_totals_aggs())
    )
    count_aggs = [count("*").alias("n_rows"), count("movie_id").alias("n_movies")]
    user_counts = materialize(clean_ratings.groupBy("user_id").agg(*count_aggs))
    hot_movies, _ = find_hot_keys_from_counts(movie_totals, "movie_id", "n_rows")
    hot_users, n_users = find_hot_keys_from_counts(user_counts, "user_id", "n_rows")
    movie_labels = (
        label_cohorts(movie_totals.join(initial_means(ratings), "movie_id"))
        .select("movie_id", "cohort")
        .join(
            movies.select("movie_id", lit(True).alias("catalogued")), "movie_id", "full"
        )
    )
    bands = user_counts.select("user_id", assign_band("n_movies").alias("band"))
    ratings_with_band = join_sized_lookup(
        clean_ratings, bands, n_users, hot_users, "left"
    )
    return (
        join_lookup(ratings_with_band, movie_labels, hot_movies, "left")
        .select(*RATING_COLUMNS, "cohort", "band", "catalogued")
        .fillna(False, ["catalogued"])
    )
