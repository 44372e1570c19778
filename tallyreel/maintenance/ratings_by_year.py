"""An archive of every rating, partitioned by the year in which it was given."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.analytics.profiles import profiles
from tallyreel.functions.times import utc_year
from tallyreel.maintenance.batches import (
    HISTORY,
    append_loads,
    batch_number,
    get_pending_loads,
)
from tallyreel.sources.tables import RATINGS_SCHEMA
from tallyreel.sources.versioned import VERSION, VersionedTable

_STORED_SCHEMA = f"{RATINGS_SCHEMA}, delivery_id BIGINT, year INT"


class RatingsByYear:
    """Stores all rows by event year, including late arrivals. A null ``ts`` gives a null year."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _STORED_SCHEMA, partition_by=["year"])

    def load_history(self, ratings: DataFrame) -> None:
        self._table.append(HISTORY, ratings.withColumn("year", utc_year("ts")))

    def append_feed(self, feed: DataFrame) -> None:
        """Append new deliveries, deduplicating only against earlier loads of the same batches."""
        loads = get_pending_loads(self._table, feed)
        if prior_commits := [
            commit for commit in self._table.commits() if batch_number(commit) in loads
        ]:
            feed = feed.join(
                self._table.read_commits(prior_commits), "delivery_id", "left_anti"
            )
        append_loads(self._table, loads, feed.withColumn("year", utc_year("ts")))

    def read(self) -> DataFrame:
        """Return all stored rows. Filtering on ``year`` enables partition pruning."""
        return self._table.read().drop(VERSION, "delivery_id")

    def summary(self) -> DataFrame:
        """Return the counts, mean rating and first and last timestamps for each stored year."""
        ts_bounds = (F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        return profiles(self.read(), "year", *ts_bounds).select(
            "year", "n_rows", "n_ratings", "mean_rating", "first_ts", "last_ts"
        )
