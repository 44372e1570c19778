"""Validation that splits ratings into clean rows and quarantined rows with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, when

from tallyreel.functions.scores import HALF_STAR_SCALE
from tallyreel.functions.times import in_years
from tallyreel.operators.frames import repeat_rows
from tallyreel.operators.skew import find_hot_keys, join_lookup
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from tallyreel.sources.versioned import VERSION, VersionedTable

OK = "ok"

_SCHEMAS = {
    "clean": RATINGS_SCHEMA,
    "quarantine": f"{RATINGS_SCHEMA}, status STRING",
    "report": "status STRING, n_rows BIGINT",
}


def classify_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct rows with their ``status`` and the number of ``copies`` per status.

    The status is the first failed check. Among identical valid rows, one is marked ``ok`` and the
    rest ``repeat``. Counting duplicates instead of assigning row numbers avoids task skew when a
    row is heavily duplicated.
    """
    known_movies = movies.select("movie_id", lit(True).alias("known"))
    rejection_reason = (
        when(col("user_id").isNull(), "missing_user")
        .when(col("movie_id").isNull(), "missing_movie")
        .when(
            col("rating").isNull() | ~col("rating").isin(*HALF_STAR_SCALE), "bad_rating"
        )
        .when(col("ts").isNull() | ~in_years("ts"), "bad_time")
        .when(col("known").isNull(), "unknown_movie")
    )
    first_occurrence = (coalesce("fault", lit(OK)), lit(1).cast("bigint"))
    duplicates = (coalesce("fault", lit("repeat")), col("count") - 1)
    status_counts = stack(lit(2), *first_occurrence, *duplicates).alias(
        "status", "copies"
    )
    row_counts = ratings.groupBy(*RATING_COLUMNS).count()
    return (
        join_lookup(
            row_counts, known_movies, find_hot_keys(ratings, "movie_id"), "left"
        )
        .withColumn("fault", rejection_reason)
        .select(*RATING_COLUMNS, status_counts)
        .filter("copies > 0")
    )


class ValidationStore:
    """Stores the ``clean``, ``quarantine`` and ``report`` (rows per status) tables in one directory.

    A run is labelled by its inputs and commits its report last. Readers treat the report as the
    completion marker, so they never see a partial run. A restarted run writes only the tables it
    has not yet committed.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._tables = {
            name: VersionedTable(spark, f"{output}/{name}", schema)
            for name, schema in _SCHEMAS.items()
        }

    def run(self, label: str, ratings: DataFrame, movies: DataFrame) -> None:
        clean, quarantine, report = self._tables.values()
        if report.find(label):
            return
        classified = materialize(classify_rows(ratings, movies))
        is_ok = col("status") == OK
        clean.replace(label, classified.filter(is_ok).select(*RATING_COLUMNS))
        quarantine.replace(label, repeat_rows(classified.filter(~is_ok), "copies"))
        report.replace(
            label, classified.groupBy("status").agg(F.sum("copies").alias("n_rows"))
        )

    def read(self, table_name: str, label: str | None = None) -> DataFrame:
        """Read a table from the completed run with ``label`` (default: the latest completed run)."""
        completed_labels = [
            c.label
            for c in self._tables["report"].commits()
            if label in (None, c.label)
        ]
        if not completed_labels:
            raise FileNotFoundError("No such validation has finished.")
        return self._tables[table_name].read_batch(completed_labels[-1]).drop(VERSION)

    def all_rows(self, label: str | None = None) -> DataFrame:
        """Union the clean and quarantined rows to rebuild the input, with a ``status`` column."""
        clean = self.read("clean", label).withColumn("status", lit(OK))
        return clean.union(self.read("quarantine", label))
