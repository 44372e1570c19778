"""User activity bands. ``limits`` defines the band boundaries by number of movies rated.

Band ``i`` covers ``limits[i] < n <= limits[i + 1]``; users outside these ranges have a null band.
The band is stored as a column, so a single query plan handles all bands.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyreel.analytics.selection import filter_not_null, with_finite_ratings
from tallyreel.functions.tallies import rating_totals_aggs, mean_from_totals
from tallyreel.operators.frames import literal_rows
from tallyreel.operators.skew import join_lookup
from tallyreel.operators.spline import smooth_series

# Boundaries of the seven activity bands, in number of movies rated.
BAND_LIMITS = (0, 20, 30, 50, 100, 200, 500, 1000)


def assign_band(count_col: str, limits: Sequence[int] = BAND_LIMITS) -> Column:
    """Return the band index for ``count_col``, or null if the count is out of range."""
    band = when(col(count_col) <= limits[0], None)
    for index, upper in enumerate(limits[1:]):
        band = band.when(col(count_col) <= upper, index)
    return band


def band_labels(limits: Sequence[int] = BAND_LIMITS) -> list[str]:
    """Return the band labels: ``<= 20``, ``20 < n <= 30`` and so on."""
    return [f"{lo} < n <= {hi}" if lo else f"<= {hi}" for lo, hi in pairwise(limits)]


def count_movies_per_user(ratings: DataFrame) -> DataFrame:
    """Count non-null movie ids per user as ``n_movies``, including duplicates and null ratings."""
    return (
        filter_not_null(ratings, "user_id")
        .groupBy("user_id")
        .agg(count("movie_id").alias("n_movies"))
    )


def activity_bands(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Return each user's movie count, activity band and band label."""
    return (
        count_movies_per_user(ratings)
        .withColumn("band", assign_band("n_movies", limits))
        .withColumn("label", get(lit(band_labels(limits)), "band"))
    )


def with_user_band(ratings: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the user's ``band`` to each rating, or null if the user has no band."""
    return join_lookup(ratings, bands.select("user_id", "band"), "user_id", "left")


def band_movie_means(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Compute rating totals and ``band_mean`` per band and movie.

    Users without a band are grouped under a null band.
    """
    clean_ratings = with_finite_ratings(ratings, "movie_id").select(
        "user_id", "movie_id", "rating"
    )
    return (
        with_user_band(clean_ratings, activity_bands(ratings, limits))
        .groupBy("band", "movie_id")
        .agg(*rating_totals_aggs())
        .withColumn("band_mean", mean_from_totals())
    )


def compare_band_movie_means(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Return each movie's mean rating per band alongside its mean across all users."""
    movie_window = Window.partitionBy("movie_id")
    overall_mean = try_divide(
        F.sum("total").over(movie_window), F.sum("n_ratings").over(movie_window)
    )
    means = band_movie_means(ratings, limits).withColumn("overall_mean", overall_mean)
    return filter_not_null(means, "band").select(
        "band", "movie_id", "n_ratings", "band_mean", "overall_mean"
    )


def single_rating_user_influence(ratings: DataFrame) -> DataFrame:
    """Compare single-rating users with all other users, for each movie the former rated.

    Returns their share of the movie's ratings and the mean rating of both groups.
    """
    is_single_rating_user = col("band").isNotNull()
    return (
        band_movie_means(ratings, limits=(0, 1))
        .groupBy("movie_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum(when(is_single_rating_user, col("n_ratings"))).alias("n_one_off"),
            F.max(when(is_single_rating_user, col("band_mean"))).alias("one_off_mean"),
            F.max(when(~is_single_rating_user, col("band_mean"))).alias("others_mean"),
        )
        .filter("n_one_off > 0")
        .withColumn("one_off_share", col("n_one_off") / col("n_ratings"))
    )


def band_mean_rating(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Average the movie means in each band, weighting movies equally regardless of popularity."""
    bands = literal_rows(
        ratings.sparkSession, enumerate(band_labels(limits)), "band", "label"
    )
    means = (
        band_movie_means(ratings, limits)
        .groupBy("band")
        .agg(
            count("band_mean").alias("n_movies"), avg("band_mean").alias("mean_rating")
        )
    )
    return bands.join(means, "band", "left").fillna(0, ["n_movies"])


def band_curve(band_means: DataFrame, points: int = 1000) -> DataFrame:
    """Interpolate a smooth curve (point, x, y) from ``band_mean_rating``; x is the band index."""
    knots = band_means.select("band", col("mean_rating").alias("y"))
    return smooth_series(knots, "band", ["y"], points=points)


def paired_differences(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Compute each band pair's mean difference and its standard error over movies both rated."""
    bands = range(len(limits) - 1)
    pivoted_means = (
        band_movie_means(ratings, limits)
        .groupBy("movie_id")
        .agg(
            *[
                F.max(when(col("band") == b, col("band_mean"))).alias(f"b{b}")
                for b in bands
            ]
        )
    )

    def compare_bands(band_a: int, band_b: int) -> Column:
        diff = col(f"b{band_b}") - col(f"b{band_a}")
        return struct(
            lit(band_a).alias("band_a"),
            lit(band_b).alias("band_b"),
            count(diff).alias("n_movies"),
            avg(diff).alias("mean_difference"),
            try_divide(stddev_samp(diff), sqrt(count(diff))).alias("std_error"),
        )

    comparisons = array(*[compare_bands(a, b) for a, b in combinations(bands, 2)])
    return pivoted_means.agg(comparisons.alias("comparisons")).select(
        inline("comparisons")
    )
