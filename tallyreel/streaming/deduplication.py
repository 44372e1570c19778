"""Deduplicate streaming ratings, regardless of how often or how late they are redelivered."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

from tallyreel.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from tallyreel.sources.versioned import VERSION, VersionedTable
from tallyreel.streaming.inbox import FileStreamSource

_STORED_SCHEMA = f"delivery_id BIGINT, {RATINGS_SCHEMA}, is_correction BOOLEAN"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_ratings(
    spark: SparkSession, source: FileStreamSource, work_dir: str
) -> DataFrame:
    """Append the first delivery of each distinct rating, ordered by arrival time, then ID.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary duplicate within a batch. If
    an out-of-order file contains an earlier delivery of a stored rating, it is appended as a
    correction that supersedes the stored row. State retains one key per rating indefinitely, so
    RocksDB is used unless the session configures another state store.
    """
    ratings_table = VersionedTable(spark, f"{work_dir}/ratings", _STORED_SCHEMA)
    # In a stream, current_timestamp is fixed per batch and restored on replay, so the first
    # delivery is new if and only if it has the latest batch timestamp.
    first_deliveries = (
        source.read_parquet(spark)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*RATING_COLUMNS)
        .agg(
            F.min(struct("arrived_at", "delivery_id", "batch_time", "rating")).alias(
                "first"
            ),
            F.max("batch_time").alias("this_batch"),
            (F.min("batch_time") < F.max("batch_time")).alias("is_correction"),
        )
        .filter("first.batch_time = this_batch")
        .select(
            "first.delivery_id",
            "user_id",
            "movie_id",
            "first.rating",
            "ts",
            "is_correction",
        )
    )
    with _use_rocksdb_state_store(spark):
        query = source.start(
            first_deliveries, ratings_table.append, work_dir, mode="update"
        )
    query.awaitTermination()
    return _drop_superseded_rows(ratings_table.read()).select(
        "delivery_id", *RATING_COLUMNS
    )


def _drop_superseded_rows(df: DataFrame) -> DataFrame:
    rating_key = struct(*RATING_COLUMNS)
    corrections = (
        df.filter("is_correction")
        .select(rating_key, VERSION)
        .toDF("corrected", "since")
    )
    if corrections.isEmpty():
        return df
    is_superseded = (rating_key == col("corrected")) & (col(VERSION) < col("since"))
    return df.join(corrections, is_superseded, "left_anti")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    A query copies the session config on start, so the setting can be restored right afterwards.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
