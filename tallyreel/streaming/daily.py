"""Daily per-movie rating aggregates, based on event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    lit,
    sequence,
)

from tallyreel.analytics.rankings import movie_rating_totals
from tallyreel.analytics.selection import filter_scored
from tallyreel.functions.scores import is_finite
from tallyreel.functions.tallies import (
    RATING_TOTALS_SCHEMA,
    merge_totals_aggs,
    mean_from_totals,
)
from tallyreel.functions.times import (
    SECONDS_PER_DAY,
    in_years,
    to_unix_seconds,
    utc_day,
)
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.lookups import filter_by_batch_keys
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_FEED_SCHEMA
from tallyreel.sources.versioned import VersionedTable, get_latest_records
from tallyreel.streaming.inbox import FileStreamSource

_DAILY_TOTALS_SCHEMA = f"movie_id BIGINT, day INT, {RATING_TOTALS_SCHEMA}"
_TRENDING_SCHEMA = (
    "last_date DATE, place INT, movie_id BIGINT, n_ratings BIGINT, mean_rating DOUBLE"
)


def daily_movie_scores(
    spark: SparkSession,
    source: FileStreamSource,
    work_dir: str,
    max_delay: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute each movie's daily count and mean over deliveries at most ``max_delay`` seconds late.

    All other deliveries are quarantined in the ``set_aside`` table. Lateness is measured against
    each delivery's own arrival time, and each batch appends its partial aggregates to a table. The
    query is therefore stateless, with no watermark that could drop rows from out-of-order files.
    """
    totals_table = VersionedTable(
        spark, f"{work_dir}/day_tallies", _DAILY_TOTALS_SCHEMA
    )
    quarantine_table = VersionedTable(
        spark, f"{work_dir}/set_aside", RATING_FEED_SCHEMA
    )
    arrival_ts = to_unix_seconds("arrived_at")
    is_on_time = col("ts").between(arrival_ts - max_delay, arrival_ts)
    is_valid = coalesce(
        is_on_time & is_finite("rating") & col("movie_id").isNotNull(), lit(False)
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        quarantine_table.append(label, batch_df.filter(~is_valid))
        valid_df = batch_df.filter(is_valid).withColumn("day", utc_day("ts"))
        totals_table.append(label, movie_rating_totals(valid_df, "day"))
        totals_table.compact(_merge_daily_totals)

    source.run(source.read_parquet(spark), process_batch, work_dir)
    return _merge_daily_totals(totals_table.read()).select(
        "movie_id",
        date_from_unix_date("day").alias("rating_date"),
        "n_ratings",
        mean_from_totals().alias("mean_rating"),
    )


def trending_movies(
    spark: SparkSession,
    source: FileStreamSource,
    work_dir: str,
    days: int = 7,
    k: int = 20,
) -> DataFrame:
    """Compute the ``k`` most rated movies in each sliding window of ``days`` days.

    Windows accept late ratings indefinitely, so daily totals are kept in a table instead of in
    streaming state. Each batch appends its totals and recomputes rankings only for the affected
    windows. Totals are stored sorted by day, so the scan can skip all other days.
    """
    totals_table = VersionedTable(
        spark, f"{work_dir}/day_tallies", _DAILY_TOTALS_SCHEMA
    )
    rankings_table = VersionedTable(spark, f"{work_dir}/trending", _TRENDING_SCHEMA)

    def explode_day_range(day_col: str, days_before: int, days_after: int) -> Column:
        return explode(sequence(col(day_col) - days_before, col(day_col) + days_after))

    def process_batch(label: str, batch_df: DataFrame) -> None:
        totals_table.append(
            label, movie_rating_totals(batch_df, "day").orderBy("day", "movie_id")
        )
        batch_days = totals_table.read_batch(label).select("day").distinct()
        affected_windows = batch_days.select(
            explode_day_range("day", 0, days - 1).alias("last_day")
        ).distinct()
        window_days = materialize(
            affected_windows.withColumn(
                "day", explode_day_range("last_day", days - 1, 0)
            )
        )
        daily_totals = filter_by_batch_keys(totals_table.read(), window_days, ["day"])
        window_totals = (
            join_sized_lookup(daily_totals, window_days, window_days.count(), "day")
            .groupBy(date_from_unix_date("last_day").alias("last_date"), "movie_id")
            .agg(*merge_totals_aggs())
            .select(
                "last_date",
                "movie_id",
                "n_ratings",
                mean_from_totals().alias("mean_rating"),
            )
        )
        most_rated_first = [desc("n_ratings"), "movie_id"]
        rankings_table.append(
            label, top_k_per_group(window_totals, ["last_date"], most_rated_first, k)
        )
        totals_table.compact(
            lambda df: _merge_daily_totals(df).orderBy("day", "movie_id")
        )
        rankings_table.compact(lambda df: get_latest_records(df, "last_date"))

    # Exclude year 9999 so that every window still ends on a valid date.
    valid_df = filter_scored(source.read_parquet(spark), "movie_id").filter(
        in_years("ts", 1970, 9998)
    )
    source.run(valid_df.withColumn("day", utc_day("ts")), process_batch, work_dir)
    return get_latest_records(rankings_table.read(), "last_date")


def _merge_daily_totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("movie_id", "day").agg(*merge_totals_aggs())
