"""Shared helpers for filtering, cleaning and deduplicating ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyreel.functions.scores import finite_or_null, is_finite
from tallyreel.functions.times import in_years, utc_year


def with_finite_ratings(ratings: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any ``required`` column and set non-finite ratings to null."""
    return filter_not_null(ratings, *required).withColumn(
        "rating", finite_or_null("rating")
    )


def filter_scored(ratings: DataFrame, *required: str) -> DataFrame:
    """Keep rows with a finite rating and no nulls in the ``required`` columns."""
    return filter_not_null(ratings, *required).filter(is_finite("rating"))


def filter_not_null(df: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any ``required`` column.

    Unlike ``dropna``, this supports predicate pushdown.
    """
    for name in required:
        df = df.filter(col(name).isNotNull())
    return df


def with_year(ratings: DataFrame) -> DataFrame:
    """Add a UTC ``year`` column, dropping rows with a null or out-of-range timestamp."""
    return ratings.filter(in_years("ts")).withColumn("year", utc_year("ts"))


def recency_key() -> Column:
    """Return the sort key for a user's ratings of a movie: timestamp (nulls first), then rating."""
    return struct("ts", "rating")


def get_latest_ratings(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest rating per user and movie, as (user_id, movie_id, rating, ts).

    Rows missing either id or a finite rating are ignored, so they never supersede a valid rating.
    Any ``extra_keys`` are added to the grouping key and the output.
    """
    return (
        filter_scored(ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id", *extra_keys)
        .agg(F.max(recency_key()).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.ts", *extra_keys)
    )


def filter_min_support(stats: DataFrame, min_ratings: int) -> DataFrame:
    """Keep rows of a per-movie or per-user table with at least ``min_ratings`` ratings."""
    return stats.filter(col("n_ratings") >= min_ratings)
