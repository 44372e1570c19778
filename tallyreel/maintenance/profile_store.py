"""Per-movie count, mean and standard deviation of the current ratings, updated incrementally.

Data flows through three tables: current ratings, then count deltas per movie and score, then
profiles. Each table processes the upstream batches it has not yet committed, so an interrupted job
can resume from any point. Counts are stored because decrementing one for a replaced rating is
exact, whereas subtracting from a running sum of squares would leave permanent rounding error.

Ratings and counts are sorted by movie, so a batch can skip the files of unaffected movies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    stack,
    try_divide,
    when,
)

from tallyreel.analytics.selection import filter_not_null, recency_key
from tallyreel.functions.series import has_multiple_values
from tallyreel.maintenance.batches import HISTORY
from tallyreel.maintenance.current_ratings import CurrentRatings
from tallyreel.sources.lookups import filter_by_batch_keys
from tallyreel.sources.versioned import (
    VERSION,
    Commit,
    VersionedTable,
    get_latest_records,
)

_COUNTS_SCHEMA = "movie_id BIGINT, rating DOUBLE, change BIGINT"
_PROFILES_SCHEMA = (
    "movie_id BIGINT, n_ratings BIGINT, mean_rating DOUBLE, stddev DOUBLE"
)


class ProfileStore:
    """Stores movie profiles. Each batch commits only the movies whose ratings it changed."""

    def __init__(self, spark: SparkSession, path: str):
        self.ratings = CurrentRatings(spark, f"{path}/current_ratings", by_movie=True)
        self.counts = VersionedTable(spark, f"{path}/score_counts", _COUNTS_SCHEMA)
        self.profiles = VersionedTable(spark, f"{path}/profiles", _PROFILES_SCHEMA)

    def load_history(self, ratings: DataFrame) -> None:
        self.ratings.load_history(ratings)
        current = self.ratings.table.read_batch(HISTORY).withColumn("change", lit(1))
        self.counts.replace(HISTORY, _build_counts_snapshot(current))
        self.profiles.replace(
            HISTORY, _compute_profiles(self.counts.read_batch(HISTORY))
        )

    def apply_feed(self, feed: DataFrame) -> None:
        self.ratings.merge_feed(feed)
        if pending := _get_pending_commits(self.counts, self.ratings.table):
            _append_pending_commits(self.counts, pending, self._count_changes(pending))
        if pending := _get_pending_commits(self.profiles, self.counts):
            _append_pending_commits(
                self.profiles, pending, self._changed_profiles(pending)
            )
        self.ratings.compact()
        self.counts.compact(_build_counts_snapshot)
        self.profiles.compact(lambda df: get_latest_records(df, "movie_id"))

    def read(self) -> DataFrame:
        return get_latest_records(self.profiles.read(), "movie_id")

    def _count_changes(self, pending: Sequence[Commit]) -> DataFrame:
        """Compute count deltas per batch: +1 for each new current score, -1 for the replaced one."""
        merge_keys = ["movie_id", "user_id"]
        updates = self.ratings.table.read_commits(pending)
        existing = self.ratings.table.read(before=pending[0].label)
        version_window = Window.partitionBy(*merge_keys).orderBy(VERSION)
        preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
        deltas = stack(lit(2), col("rating"), lit(1), col("held.rating"), lit(-1))
        changes = (
            filter_by_batch_keys(existing, updates, merge_keys)
            .unionByName(updates)
            .withColumn("held", F.max(recency_key()).over(preceding_window))
            .filter(col(VERSION) >= pending[0].version)
            .filter(col("held").isNull() | (recency_key() > col("held")))
            .select(VERSION, "movie_id", deltas.alias("rating", "change"))
        )
        return _sum_changes(filter_not_null(changes, "rating"), VERSION)

    def _changed_profiles(self, pending: Sequence[Commit]) -> DataFrame:
        """Compute the profiles of the movies each batch changed, as of that batch's version."""
        changed_movies = (
            self.counts.read_commits(pending).select("movie_id", VERSION).distinct()
        )
        changes_as_of_version = (
            filter_by_batch_keys(self.counts.read(), changed_movies, ["movie_id"])
            .withColumnRenamed(VERSION, "counted_in")
            .join(changed_movies, "movie_id")
            .filter(col("counted_in") <= col(VERSION))
        )
        return _compute_profiles(_sum_changes(changes_as_of_version, VERSION), VERSION)


def _get_pending_commits(
    target: VersionedTable, source: VersionedTable
) -> list[Commit]:
    committed_labels = {commit.label for commit in target.commits()}
    return [
        c
        for c in source.commits()
        if c.label not in committed_labels and not c.replaces_all
    ]


def _append_pending_commits(
    target: VersionedTable, pending: Sequence[Commit], df: DataFrame
) -> None:
    """Commit ``df``, whose rows carry source table versions, under the matching source labels."""
    labels = [commit.label for commit in pending]
    label_by_version = map_from_arrays(
        lit([commit.version for commit in pending]), lit(labels)
    )
    target.append_batches(labels, df, label_by_version[col(VERSION)])


def _build_counts_snapshot(changes: DataFrame) -> DataFrame:
    return _sum_changes(changes).orderBy("movie_id", "rating")


def _sum_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    totals = changes.groupBy(*group_cols, "movie_id", "rating").agg(
        F.sum("change").alias("change")
    )
    return totals.filter("change != 0")


def _compute_profiles(counts: DataFrame, *group_cols: str) -> DataFrame:
    rating, count = col("rating"), col("change")
    n, total = F.sum(count), F.sum(count * rating)
    sum_sq_dev = greatest(F.sum(count * rating * rating) - total * total / n, lit(0.0))
    variance = try_divide(
        when(has_multiple_values(rating), sum_sq_dev).otherwise(0.0), n - 1
    )
    return counts.groupBy(*group_cols, "movie_id").agg(
        n.alias("n_ratings"),
        (total / n).alias("mean_rating"),
        sqrt(variance).alias("stddev"),
    )
