"""Rating statistics per movie or user. ``by`` is the id column; null ids form their own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    stddev_samp,
    struct,
    when,
)

from tallyreel.analytics.selection import filter_scored, with_finite_ratings
from tallyreel.functions.scores import HIGH_SCORE
from tallyreel.operators.ordered import group_sum, with_window_measures, running_sum
from tallyreel.sources.scratch import materialize


def rating_counts(ratings: DataFrame, by: str) -> DataFrame:
    """Count rows per id as ``n_ratings``, including rows with a null rating."""
    return ratings.groupBy(by).agg(count("*").alias("n_ratings"))


def mean_rating_count(ratings: DataFrame, by: str) -> DataFrame:
    """Return a single row with the number of distinct ids and the mean row count per id."""
    return rating_counts(ratings, by).agg(
        count("*").alias("n_entities"), avg("n_ratings").alias("mean_count")
    )


def mean_rating(ratings: DataFrame, by: str) -> DataFrame:
    """Return the mean rating per id, or null if all of its ratings are null."""
    return profiles(ratings, by).select(by, "mean_rating")


def profiles(ratings: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Compute n_rows, any ``extra_aggs``, n_ratings, mean_rating and sample stddev per id."""
    return (
        with_finite_ratings(ratings)
        .groupBy(by)
        .agg(
            count("*").alias("n_rows"),
            *extra_aggs,
            count("rating").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            stddev_samp("rating").alias("stddev"),
        )
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute user ``profiles`` plus ``n_movies``, a non-distinct count of non-null movie ids."""
    return profiles(ratings, "user_id", count("movie_id").alias("n_movies"))


def score_quantiles(
    ratings: DataFrame, by: str, threshold: float = HIGH_SCORE
) -> DataFrame:
    """Compute exact quartiles, the mode (lowest on ties) and the share of high ratings per id.

    Uses each id's cumulative histogram to avoid collecting its ratings into a list.
    """
    histogram = materialize(
        filter_scored(ratings, by).groupBy(by, "rating").agg(count("*").alias("n"))
    )
    cumulative = with_window_measures(
        histogram, [by], ["rating"], up_to=running_sum("n"), size=group_sum("n")
    )

    def quantile(p: float) -> Column:
        position = (col("size") - 1) * p
        lower = F.min(when(col("up_to") > floor(position), col("rating")))
        upper = F.min(when(col("up_to") > ceil(position), col("rating")))
        return lower + (upper - lower) * F.max(position % 1)

    n_high = F.sum(when(col("rating") >= threshold, col("n")).otherwise(0))
    return cumulative.groupBy(by).agg(
        F.sum("n").alias("n_ratings"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.min(struct(-col("n"), "rating"))["rating"].alias("modal_rating"),
        (n_high / F.sum("n")).alias("high_share"),
    )
