"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import sketches
from tallyreel.sources.scratch import resolve_work_dir
from tallyreel.sources.tables import read_table, read_tables


def approx_distinct_audience(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``audience_sketches`` per genre and year, and estimate distinct users from them."""
    path = f"{resolve_work_dir(spark, work_dir)}/audience_sketches"
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    sketches.audience_sketches(ratings, movies).write.parquet(path)
    return sketches.audience_estimates(spark.read.parquet(path))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies and users that each account for at least 0.1% of all rows."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "ratings"))


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate count and mean quantiles for tuning minimum support, band bounds and thresholds."""
    return sketches.threshold_quantiles(read_table(spark, data_dir, "ratings"))


def approx_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rank correlations of ratings with time, user activity and movie popularity."""
    return sketches.rating_correlations(read_table(spark, data_dir, "ratings"))
