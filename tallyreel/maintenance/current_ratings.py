"""A stored table of each user's current rating of each movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyreel.analytics.selection import get_latest_ratings, recency_key
from tallyreel.maintenance.batches import (
    HISTORY,
    append_loads,
    batch_number,
    get_pending_loads,
)
from tallyreel.sources.lookups import broadcast_if_small
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from tallyreel.sources.versioned import COMPACTION_THRESHOLD, VersionedTable

_MERGE_KEYS = ["user_id", "movie_id"]


class CurrentRatings:
    """Keeps the latest rating by event time, so batches can be merged in any order.

    The table is merge-on-read: a merge appends only the batch's latest ratings, and readers resolve
    them against older rows until ``compact`` rewrites the table. The cost of a merge therefore
    scales with the batch size, not the table size. With ``by_movie``, snapshots are sorted by movie
    to speed up reads that need only a few movies.
    """

    def __init__(self, spark: SparkSession, path: str, by_movie: bool = False):
        self.table = VersionedTable(spark, path, RATINGS_SCHEMA)
        self._by_movie = by_movie

    def load_history(self, ratings: DataFrame) -> None:
        self.table.replace(HISTORY, self._full_version(ratings))

    def merge_feed(self, feed: DataFrame) -> None:
        append_loads(
            self.table,
            get_pending_loads(self.table, feed),
            get_latest_ratings(feed, "batch_no"),
        )

    def compact(self, max_batches: int = COMPACTION_THRESHOLD) -> None:
        """Rewrite the table with one row per user and movie once ``max_batches`` accumulate."""
        self.table.compact(self._full_version, after=max_batches)

    def read(self) -> DataFrame:
        """Return the latest rating for each user and movie."""
        live_commits = self.table.live_commits()
        snapshot, updates = (
            self.table.read_commits(commits)
            for commits in (live_commits[:1], live_commits[1:])
        )
        return _upsert_ratings(snapshot, updates).drop("outcome")

    def with_outcomes(self) -> DataFrame:
        """Return current ratings marked as inserted, updated or kept since the historical load."""
        feed_commits = [
            commit
            for commit in self.table.commits()
            if batch_number(commit) is not None
        ]
        return _upsert_ratings(
            self.table.read_batch(HISTORY), self.table.read_commits(feed_commits)
        )

    def _full_version(self, ratings: DataFrame) -> DataFrame:
        current = get_latest_ratings(ratings)
        return current.orderBy("movie_id", "user_id") if self._by_movie else current


def _upsert_ratings(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by comparing only incoming keys. The snapshot is shuffled only for large updates."""
    n_updates = updates.count()
    matched = snapshot.join(
        broadcast_if_small(updates.select(_MERGE_KEYS), n_updates),
        _MERGE_KEYS,
        "left_semi",
    )
    candidates = matched.withColumn("before", recency_key()).unionByName(
        updates, allowMissingColumns=True
    )
    outcome = when(col("before").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        candidates.groupBy(_MERGE_KEYS)
        .agg(F.max(recency_key()).alias("latest"), F.max("before").alias("before"))
        .filter("latest IS DISTINCT FROM before")
        .select(*_MERGE_KEYS, "latest.rating", "latest.ts", outcome.alias("outcome"))
    )
    unchanged = snapshot.join(
        broadcast_if_small(changes.select(_MERGE_KEYS), n_updates),
        _MERGE_KEYS,
        "left_anti",
    )
    return changes.union(unchanged.select(*RATING_COLUMNS, lit("kept")))
