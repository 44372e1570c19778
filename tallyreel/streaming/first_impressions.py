"""Maintain each movie's initial rating cohort (high or low) as ratings arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from tallyreel.analytics.cohorts import (
    FIRST_N,
    TIME_ORDER,
    first_ratings,
    label_cohorts,
)
from tallyreel.analytics.rankings import movie_rating_totals
from tallyreel.functions.tallies import RATING_TOTALS_SCHEMA, merge_totals_aggs
from tallyreel.sources.tables import RATINGS_SCHEMA
from tallyreel.sources.versioned import VersionedTable, get_latest_records
from tallyreel.streaming.inbox import FileStreamSource

_STATE_SCHEMA = (
    f"movie_id BIGINT, {RATING_TOTALS_SCHEMA}, "
    "earliest ARRAY<STRUCT<ts: BIGINT, user_id: BIGINT, rating: DOUBLE>>"
)
_COHORTS_SCHEMA = "movie_id BIGINT, n_ratings BIGINT, initial_mean DOUBLE, lifetime_mean DOUBLE, cohort STRING"


def live_cohorts(
    spark: SparkSession, source: FileStreamSource, work_dir: str, first_n: int = FIRST_N
) -> DataFrame:
    """Compute ``initial_cohorts`` incrementally, updating the movies in each batch.

    State per movie is bounded: its rating totals and its ``first_n`` earliest ratings so far. A
    late-arriving rating can replace one of those ratings.
    """
    state_table = VersionedTable(spark, f"{work_dir}/starts", _STATE_SCHEMA)
    cohorts_table = VersionedTable(spark, f"{work_dir}/cohorts", _COHORTS_SCHEMA)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        state_table.append(
            label, _merge_movie_state(state_table.read(before=label), batch_df, first_n)
        )
        updated_df = state_table.read_batch(label).withColumn(
            "initial_mean", _array_mean("earliest.rating")
        )
        cohorts_table.append(label, label_cohorts(updated_df))
        for table in (state_table, cohorts_table):
            table.compact(lambda df: get_latest_records(df, "movie_id"))

    source.run(source.read_parquet(spark, RATINGS_SCHEMA), process_batch, work_dir)
    return get_latest_records(cohorts_table.read(), "movie_id")


def _merge_movie_state(
    state_df: DataFrame, batch_df: DataFrame, first_n: int
) -> DataFrame:
    batch_totals = movie_rating_totals(batch_df)
    batch_state = (
        first_ratings(batch_df, first_n)
        .groupBy("movie_id")
        .agg(collect_list(struct(*TIME_ORDER)).alias("earliest"))
        .join(batch_totals, "movie_id")
    )
    earliest_ratings = F.slice(
        sort_array(flatten(collect_list("earliest"))), 1, first_n
    )
    return (
        get_latest_records(
            state_df.join(batch_totals, "movie_id", "left_semi"), "movie_id"
        )
        .unionByName(batch_state)
        .groupBy("movie_id")
        .agg(*merge_totals_aggs(), earliest_ratings.alias("earliest"))
    )


def _array_mean(array_col: str) -> Column:
    non_null = array_compact(array_col)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )
