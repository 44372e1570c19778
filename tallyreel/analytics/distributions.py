"""Distributions of rating counts and mean ratings across movies or users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from tallyreel.analytics.profiles import profiles, rating_counts
from tallyreel.analytics.selection import filter_not_null, filter_min_support, with_year
from tallyreel.functions.scores import BUCKET_WIDTH, bucket_label, score_bucket
from tallyreel.operators.density import kernel_density
from tallyreel.operators.spline import smooth_series


def count_density(
    ratings: DataFrame, by: str, lo: float, hi: float, points: int
) -> DataFrame:
    """Estimate the kernel density of row counts per id.

    ``scaled_density`` is the density multiplied by the total row count.
    """
    return kernel_density(
        rating_counts(ratings, by), "n_ratings", lo, hi, points
    ).select(
        "point",
        "x",
        "density",
        (col("density") * col("total")).alias("scaled_density"),
        "bandwidth",
        col("mean").alias("mean_count"),
    )


def score_histogram(
    ratings: DataFrame, by: str, width: float = BUCKET_WIDTH
) -> DataFrame:
    """Bucket ids by mean rating and sum their rating counts, omitting empty buckets."""
    return (
        filter_min_support(profiles(ratings, by), 1)
        .groupBy(score_bucket("mean_rating", width).alias("bucket"))
        .agg(F.sum("n_ratings").alias("total_ratings"))
        .select("bucket", bucket_label("bucket").alias("label"), "total_ratings")
    )


def score_curve(histogram: DataFrame, points: int = 500) -> DataFrame:
    """Interpolate a smooth, non-negative curve (point, x, y) from a ``score_histogram``."""
    knots = histogram.select("bucket", col("total_ratings").alias("y"))
    return smooth_series(knots, "bucket", ["y"], points=points, non_negative=["y"])


def popularity_concentration(ratings: DataFrame, top_percent: int = 1) -> DataFrame:
    """Measure how concentrated each year's ratings are across movies.

    Returns the Gini coefficient of rows per movie, the share of rows from the most rated
    ``top_percent`` percent of movies, and the minimum number of movies covering half of the rows.

    Movies with the same row count are aggregated first. A year with T rows has at most sqrt(2T)
    distinct counts, so each window partition stays small regardless of the number of movies.
    """
    count_histogram = (
        with_year(filter_not_null(ratings, "movie_id"))
        .groupBy("year", "movie_id")
        .agg(count("*").alias("each"))
        .groupBy("year", "each")
        .agg(count("*").alias("movies"))
    )
    rows_per_movie = col("each")
    frequency = col("movies")
    running_window = Window.partitionBy("year").orderBy(rows_per_movie.desc())
    year_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = count_histogram.withColumns(
        {
            "movies_above": F.sum(frequency).over(running_window) - frequency,
            "rows_above": F.sum(rows_per_movie * frequency).over(running_window)
            - rows_per_movie * frequency,
            "n_movies": F.sum(frequency).over(year_window),
            "n_rows": F.sum(rows_per_movie * frequency).over(year_window),
        }
    )
    movies_above = col("movies_above")
    rows_above = col("rows_above")
    n_movies = col("n_movies")
    n_rows = col("n_rows")

    def clamp_to_frequency(n_needed: Column) -> Column:
        return greatest(least(n_needed, frequency), lit(0))

    pairwise_diffs = frequency.cast("double") * (
        rows_above - rows_per_movie * movies_above
    )
    n_in_top = clamp_to_frequency(ceil(n_movies * top_percent / 100) - movies_above)
    n_in_half = clamp_to_frequency(ceil((n_rows / 2 - rows_above) / rows_per_movie))
    return cumulative.groupBy("year", "n_movies", "n_rows").agg(
        (F.sum(pairwise_diffs) / n_movies / n_rows).alias("gini"),
        (F.sum(n_in_top * rows_per_movie) / n_rows).alias("top_share"),
        F.sum(n_in_half).alias("movies_for_half"),
    )
