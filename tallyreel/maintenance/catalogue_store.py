"""Storage and upserts for the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyreel.analytics.selection import filter_not_null
from tallyreel.maintenance.batches import HISTORY
from tallyreel.sources.tables import SCHEMAS
from tallyreel.sources.versioned import VERSION, VersionedTable


class CatalogueStore:
    """Stores each movie with its latest update's time and id, so updates can arrive in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, SCHEMAS["movie_updates"])

    def load_history(self, movies: DataFrame) -> None:
        """Load the initial catalogue. Its rows lack an update time and id, so any update wins."""
        self._table.replace(HISTORY, movies)

    def merge(self, label: str, updates: DataFrame) -> None:
        """Upsert full-row updates, keeping the latest by ``changed_at``, then ``update_id``."""
        update = struct("changed_at", "update_id", "title", "genres")
        merged = (
            self.read()
            .unionByName(filter_not_null(updates, "movie_id"))
            .groupBy("movie_id")
            .agg(F.max(update).alias("winner"))
            .select("movie_id", "winner.*")
        )
        self._table.replace(label, merged)

    def read(self) -> DataFrame:
        return self._table.read().drop(VERSION)

    def with_outcomes(self) -> DataFrame:
        """Return all movies, each marked as inserted, updated or kept since the initial load."""
        attributes = struct("title", "genres")
        initial = self._table.read_batch(HISTORY).select(
            "movie_id", attributes.alias("before")
        )
        outcome = (
            when(col("before").isNull(), "inserted")
            .when(col("before") == attributes, "kept")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(initial, "movie_id", "left")
            .select(
                "movie_id", "title", "genres", "update_id", outcome.alias("outcome")
            )
        )
