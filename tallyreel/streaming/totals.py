"""Streaming aggregations over the rating feed. Late data always counts, so no watermark is used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallyreel.analytics.catalogue import with_titles
from tallyreel.analytics.cohorts import initial_cohorts
from tallyreel.analytics.rankings import (
    LIST_LENGTH,
    top_rated_from_totals,
    top_movie_totals,
    movie_rating_totals,
    ranking_key,
)
from tallyreel.analytics.trends import yearly_tallies
from tallyreel.functions.tallies import (
    RATING_TOTALS_SCHEMA,
    merge_totals_aggs,
    mean_from_totals,
)
from tallyreel.functions.times import in_years, utc_month
from tallyreel.maintenance.batches import HISTORY
from tallyreel.operators.frames import union_all
from tallyreel.sources.lookups import filter_by_batch_keys
from tallyreel.sources.scratch import materialize
from tallyreel.sources.versioned import VERSION, VersionedTable
from tallyreel.streaming.inbox import FileStreamSource

_YEARLY_TREND_SCHEMA = "year INT, n_ratings BIGINT, mean_rating DOUBLE, n_new BIGINT"
_TOP_RATED_SCHEMA = (
    "place INT, movie_id BIGINT, title STRING, n_ratings BIGINT, mean_rating DOUBLE"
)
_MOVIE_TOTALS_SCHEMA = f"movie_id BIGINT, {RATING_TOTALS_SCHEMA}"
_COHORT_VOLUME_SCHEMA = f"month_start DATE, cohort STRING, {RATING_TOTALS_SCHEMA}"


def live_yearly_trend(
    history: DataFrame, feed: FileStreamSource, work_dir: str
) -> DataFrame:
    """Publish the yearly rating count and mean across history and feed after each micro-batch."""
    spark = history.sparkSession
    history_totals = _get_or_create_snapshot(yearly_tallies(history), work_dir)
    output_table = VersionedTable(
        spark, f"{work_dir}/yearly_trend", _YEARLY_TREND_SCHEMA
    )

    def publish(label: str, feed_totals: DataFrame) -> None:
        trend = (
            union_all(
                [history_totals, feed_totals.withColumn("n_new", col("n_ratings"))]
            )
            .groupBy("year")
            .agg(*merge_totals_aggs(), zeroifnull(F.sum("n_new")).alias("n_new"))
            .select(
                "year", "n_ratings", mean_from_totals().alias("mean_rating"), "n_new"
            )
        )
        output_table.replace(label, trend)

    publish(HISTORY, history_totals.limit(0))
    feed.run(
        yearly_tallies(feed.read_parquet(spark)), publish, work_dir, mode="complete"
    )
    return output_table.read().drop(VERSION)


def live_top_rated(
    history: DataFrame,
    movies: DataFrame,
    feed: FileStreamSource,
    work_dir: str,
    reserve: int = 1000,
) -> DataFrame:
    """Publish the top-rated movies across history and feed after each micro-batch.

    Each batch looks up and updates totals only for the movies it contains. The ranking is built
    from a buffer of the top ``reserve`` candidates, which outrank all other movies. All totals are
    re-ranked only when the buffer has too few candidates left to fill the list.
    """
    spark = history.sparkSession
    totals_table = VersionedTable(spark, f"{work_dir}/tallies", _MOVIE_TOTALS_SCHEMA)
    leaders_table = VersionedTable(spark, f"{work_dir}/leaders", _MOVIE_TOTALS_SCHEMA)
    output_table = VersionedTable(spark, f"{work_dir}/top_rated", _TOP_RATED_SCHEMA)

    def publish(label: str, candidates: DataFrame) -> None:
        leaders_table.replace(
            label, top_movie_totals(candidates, max(reserve, LIST_LENGTH))
        )
        output_table.replace(
            label,
            with_titles(top_rated_from_totals(leaders_table.read_batch(label)), movies),
        )

    def process_batch(label: str, batch: DataFrame) -> None:
        totals_table.append(label, movie_rating_totals(batch))
        batch_totals = totals_table.read_batch(label)
        updated_totals = _merge_movie_totals(
            filter_by_batch_keys(totals_table.read(), batch_totals, ["movie_id"])
        )
        previous_leaders = leaders_table.read(before=label).drop(VERSION)
        candidates = previous_leaders.join(
            batch_totals, "movie_id", "left_anti"
        ).unionByName(updated_totals)
        cutoff = previous_leaders.agg(F.max(ranking_key())).scalar()
        leaders = materialize(
            top_movie_totals(candidates.filter(ranking_key() <= cutoff), reserve)
        )
        publish(
            label,
            (
                leaders
                if leaders.count() >= LIST_LENGTH
                else _merge_movie_totals(totals_table.read())
            ),
        )
        totals_table.compact(lambda df: _merge_movie_totals(df).orderBy("movie_id"))

    totals_table.replace(HISTORY, movie_rating_totals(history).orderBy("movie_id"))
    publish(HISTORY, totals_table.read_batch(HISTORY))
    feed.run(feed.read_parquet(spark), process_batch, work_dir)
    return output_table.read().drop(VERSION)


def live_cohort_volume(
    history: DataFrame, feed: FileStreamSource, work_dir: str
) -> DataFrame:
    """Aggregate the feed by month and by initial cohort in the history (high, low or ``none``).

    Each batch is pre-aggregated by movie and month so that hot movies do not skew the cohort join.
    """
    spark = history.sparkSession
    cohorts = _get_or_create_snapshot(
        initial_cohorts(history).select("movie_id", "cohort"), work_dir
    )
    volume_table = VersionedTable(
        spark, f"{work_dir}/cohort_volume", _COHORT_VOLUME_SCHEMA
    )

    def process_batch(label: str, batch: DataFrame) -> None:
        batch_totals = (
            movie_rating_totals(batch, "month_start")
            .join(cohorts, "movie_id", "left")
            .fillna("none", ["cohort"])
        )
        combined_totals = union_all([volume_table.read(before=label), batch_totals])
        volume_table.replace(
            label,
            combined_totals.groupBy("month_start", "cohort").agg(*merge_totals_aggs()),
        )

    valid_stream = feed.read_parquet(spark).filter(in_years("ts"))
    feed.run(
        valid_stream.withColumn("month_start", utc_month("ts")), process_batch, work_dir
    )
    return volume_table.read().select(
        "month_start", "cohort", "n_rows", mean_from_totals().alias("mean_rating")
    )


def _merge_movie_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(*merge_totals_aggs())


def _get_or_create_snapshot(summary: DataFrame, work_dir: str) -> DataFrame:
    """Snapshot the history summary on the first run so that restarts use the same data."""
    table = VersionedTable(
        summary.sparkSession, f"{work_dir}/history", summary.schema.toDDL()
    )
    table.replace(HISTORY, summary)
    return table.read().drop(VERSION)
