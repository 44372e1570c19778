"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
RATING_FEED_SCHEMA = (
    f"delivery_id BIGINT, batch_no INT, arrived_at TIMESTAMP_NTZ, {RATINGS_SCHEMA}"
)
LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "movie_updates": f"update_id BIGINT, changed_at TIMESTAMP_NTZ, {MOVIES_SCHEMA}",
    "wanted_cells": "user_id BIGINT, movie_id BIGINT",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def normalize_ratings(
    df: DataFrame,
    user_col: str = "userId",
    movie_col: str = "movieId",
    rating_col: str = "rating",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Rename and cast columns to the ratings schema. Values that fail to cast become null."""
    return df.select(
        col(user_col).try_cast("bigint").alias("user_id"),
        col(movie_col).try_cast("bigint").alias("movie_id"),
        col(rating_col).try_cast("double").alias("rating"),
        col(ts_col).try_cast("bigint").alias("ts"),
    )
