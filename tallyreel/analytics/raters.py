"""User behaviour analytics: experience, consensus, retention, sessions and rating history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, lit, when

from tallyreel.analytics.bands import BAND_LIMITS, assign_band
from tallyreel.analytics.selection import (
    get_latest_ratings,
    filter_scored,
    with_finite_ratings,
    with_year,
)
from tallyreel.functions.scores import round_for_ranking
from tallyreel.functions.series import pearson
from tallyreel.functions.tallies import (
    merge_totals_aggs,
    rating_totals_aggs,
    mean_from_totals,
)
from tallyreel.functions.times import in_years
from tallyreel.operators.kendall import kendall_tau
from tallyreel.operators.ordered import lead, with_window_measures, lag, row_number
from tallyreel.operators.skew import find_hot_keys, join_lookup
from tallyreel.session import estimate_memory_bounded_tasks
from tallyreel.sources.scratch import materialize


def experience_curve(
    ratings: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Aggregate ratings by the user's running rating count, bucketed into stages at ``limits``.

    ``mean_offset`` compares each rating with its movie's mean, to control for differences in
    movie selection between stages.
    """
    numbered = with_window_measures(
        filter_scored(ratings, "user_id", "movie_id"),
        ["user_id"],
        ["ts", "movie_id", "rating"],
        seq=row_number(),
    )
    stage = coalesce(assign_band("seq", limits), lit(len(limits) - 1))
    # A user enters each stage exactly once, so counting entries counts distinct users.
    is_stage_start = (col("seq") - 1).isin(*limits)
    movie_window = Window.partitionBy("movie_id")
    movie_mean = F.sum("total").over(movie_window) / F.sum("n_ratings").over(
        movie_window
    )
    return (
        numbered.groupBy(stage.alias("stage"), "movie_id")
        .agg(*rating_totals_aggs(), count_if(is_stage_start).alias("n_users"))
        .withColumn("offset", col("total") - col("n_ratings") * movie_mean)
        .groupBy("stage")
        .agg(
            *merge_totals_aggs(),
            F.sum("n_users").alias("n_users"),
            F.sum("offset").alias("offset"),
        )
        .select(
            "stage",
            "n_ratings",
            "n_users",
            mean_from_totals().alias("mean_rating"),
            (col("offset") / col("n_ratings")).alias("mean_offset"),
        )
    )


def agreement_with_consensus(ratings: DataFrame, min_movies: int = 10) -> DataFrame:
    """Compare each user's latest ratings with each movie's leave-one-out mean rating."""
    latest_ratings = materialize(get_latest_ratings(ratings).drop("ts"))
    movie_totals = (
        latest_ratings.groupBy("movie_id")
        .agg(*rating_totals_aggs())
        .filter("n_ratings > 1")
    )
    consensus = round_for_ranking(
        (col("total") - col("rating")) / (col("n_ratings") - 1)
    )
    # Most users rate too few movies to compare, so filter them out before the expensive steps.
    active_users = (
        latest_ratings.groupBy("user_id").count().filter(col("count") >= min_movies)
    )
    active_ratings = join_lookup(latest_ratings, active_users, "user_id", "left_semi")
    with_consensus = materialize(
        join_lookup(
            active_ratings, movie_totals, find_hot_keys(latest_ratings, "movie_id")
        ).select("user_id", "rating", consensus.alias("consensus"))
    )
    user_stats = with_consensus.groupBy("user_id").agg(
        count("*").alias("n_movies"),
        avg(col("rating") - col("consensus")).alias("mean_offset"),
        pearson("rating", "consensus").alias("pearson"),
    )
    user_tau = kendall_tau(with_consensus, "consensus", "rating", ["user_id"]).select(
        "user_id", "tau_b"
    )
    return user_stats.filter(col("n_movies") >= min_movies).join(user_tau, "user_id")


def year_retention(ratings: DataFrame) -> DataFrame:
    """Compute yearly active users, row counts and mean ratings for each first-year cohort."""
    # Every user is active in their first year, so the maximum yearly count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("first_year"))
    return (
        with_year(with_finite_ratings(ratings, "user_id"))
        .groupBy("user_id", "year")
        .agg(*rating_totals_aggs())
        .withColumn("first_year", F.min("year").over(Window.partitionBy("user_id")))
        .groupBy("first_year", "year")
        .agg(count("*").alias("n_users"), *merge_totals_aggs())
        .select(
            "first_year",
            "year",
            "n_users",
            "n_rows",
            mean_from_totals().alias("mean_rating"),
            (col("n_users") / cohort_size).alias("active_share"),
        )
    )


def sessionize_ratings(ratings: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Split each user's ratings into sessions (numbered from 1) at gaps over ``max_gap`` seconds.

    Rows are pre-aggregated into time buckets too short to contain a session boundary. This bounds
    each user's window partition by their time range, regardless of how many ratings they have.
    """
    time_range_aggs = (
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    is_same_session = col("start_ts") - F.lag("end_ts").over(user_window) <= max_gap
    return (
        with_finite_ratings(ratings, "user_id")
        .filter(in_years("ts"))
        .withColumns({"start_ts": col("ts"), "end_ts": col("ts")})
        .groupBy("user_id", floor(col("ts") / (max_gap + 1)))
        .agg(*time_range_aggs, *rating_totals_aggs())
        .withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(*time_range_aggs, *merge_totals_aggs())
        .select(
            "user_id",
            "session_no",
            "start_ts",
            "end_ts",
            "n_rows",
            mean_from_totals().alias("mean_rating"),
        )
    )


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of changed ratings, with version numbers and validity periods.

    Timestamp ties resolve to the highest rating. An unchanged rating creates no new version.
    """
    key_columns = ["user_id", "movie_id"]
    valid_ratings = filter_scored(ratings, *key_columns, "ts")
    hot_keys = find_hot_keys(valid_ratings, "user_id")
    n_partitions = estimate_memory_bounded_tasks(
        valid_ratings.sparkSession, hot_keys.n_rows
    )
    # Only a hot user can have a hot (user, movie) key, and counting by user is much cheaper.
    if hot_keys:
        hot_keys = find_hot_keys(valid_ratings.filter(hot_keys.is_hot), key_columns)
    # (user, movie, ts) is nearly unique, so map-side aggregation would only waste memory.
    deduplicated = (
        valid_ratings.repartition(
            n_partitions, *key_columns, *(["ts"] if hot_keys else [])
        )
        .groupBy(*key_columns, col("ts").alias("valid_from"))
        .agg(F.max("rating").alias("rating"))
    )
    changes = with_window_measures(
        deduplicated,
        key_columns,
        ["valid_from"],
        hot_keys,
        previous_rating=lag("rating"),
    ).filter(~col("rating").eqNullSafe(col("previous_rating")))
    versions = with_window_measures(
        changes,
        key_columns,
        ["valid_from"],
        hot_keys,
        version_no=row_number(),
        valid_to=lead("valid_from"),
    )
    return versions.filter("version_no > 1 OR valid_to IS NOT NULL").select(
        *key_columns,
        col("version_no").cast("int"),
        "rating",
        "previous_rating",
        "valid_from",
        "valid_to",
    )
