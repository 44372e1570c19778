"""Approximate analytics using bounded-size sketches with known error bounds."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import LongType

from tallyreel.analytics.catalogue import with_genres
from tallyreel.analytics.profiles import profiles
from tallyreel.analytics.selection import filter_not_null, filter_scored, with_year
from tallyreel.operators.frames import literal_rows, union_all
from tallyreel.operators.kendall import kendall_tau
from tallyreel.operators.ordered import group_sum, with_window_measures
from tallyreel.operators.skew import find_hot_keys
from tallyreel.session import shuffle_partitions
from tallyreel.sources.scratch import materialize

_ID_COLUMNS = {"movie": "movie_id", "user": "user_id"}


def audience_sketches(
    ratings: DataFrame, movies: DataFrame, log_size: int = 13
) -> DataFrame:
    """Compute the exact ``n_rows`` and a mergeable ``sketch`` of user ids per genre and year.

    A theta sketch keeps the 2^``log_size`` smallest hashes. It is exact up to that many users,
    has a standard error of about 1% above that, and is independent of row order.
    """
    events = with_year(filter_not_null(ratings, "user_id", "movie_id")).select(
        "movie_id", "user_id", "year"
    )
    return (
        with_genres(events, movies)
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "year")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("user_id", log_size).alias("sketch"),
        )
    )


def audience_estimates(sketches: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimate distinct users per genre and year, plus a per-genre rollup with a null year."""
    genre_rollup = sketches.groupBy("genre").agg(
        F.sum("n_rows").alias("n_rows"),
        theta_union_agg("sketch", log_size).alias("sketch"),
    )
    return union_all([sketches, genre_rollup]).select(
        "genre", "year", "n_rows", theta_sketch_estimate("sketch").alias("n_users")
    )


def heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the movies and users that account for at least ``min_share`` of the rows.

    Uses one scan and no shuffle by key. The sketch overestimates by less than 0.35 * ``min_share``
    of the total, so there are no false negatives and no id below half of ``min_share`` is reported.
    """
    top_k = round(2 / min_share)
    max_tracked = round(10 / min_share)
    summaries = [
        struct(
            lit(kind).alias("kind"),
            call_function(
                "approx_top_k", col(id_column), lit(top_k), lit(max_tracked)
            ).alias("top"),
            count(id_column).alias("n_total"),
        )
        for kind, id_column in _ID_COLUMNS.items()
    ]
    return (
        _limit_partitions(ratings)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("kind", inline("top").alias("entity_id", "estimate"), "n_total")
        .filter(
            col("entity_id").isNotNull()
            & (try_divide("estimate", "n_total") >= min_share)
        )
    )


def threshold_quantiles(
    ratings: DataFrame,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of the per-movie and per-user row counts and mean ratings."""
    probability_array = lit(list(probabilities))

    def build_quantile_agg(measure: str, column: str) -> Column:
        estimates = percentile_approx(
            col(column).cast("double"), probability_array, round(1 / rank_error)
        )
        return struct(
            lit(measure).alias("measure"),
            count(column).alias("n_values"),
            estimates.alias("estimates"),
        )

    def compute_quantiles(kind: str, id_column: str) -> DataFrame:
        aggs = array(
            build_quantile_agg(f"{kind}_count", "n_rows"),
            build_quantile_agg(f"{kind}_mean", "mean_rating"),
        )
        entity_stats = profiles(filter_not_null(ratings, id_column), id_column)
        return entity_stats.agg(aggs.alias("both")).select(inline("both"))

    return (
        union_all(
            compute_quantiles(kind, id_column)
            for kind, id_column in _ID_COLUMNS.items()
        )
        .select("*", posexplode(probability_array).alias("index", "p"))
        .select("measure", "p", "n_values", get("estimates", "index").alias("estimate"))
    )


def rating_correlations(ratings: DataFrame, time_bins: int = 2000) -> DataFrame:
    """Compute Kendall's tau-b of individual ratings with time, user activity and movie popularity.

    Each factor is aggregated to a contingency table of (factor value, rating, row count). This is
    exact for activity and popularity. Timestamps are grouped into quantile bins, which introduces
    an error of about 1 / ``time_bins`` in tau.
    """
    valid_ratings = filter_scored(ratings, "user_id", "movie_id", "ts")

    def build_count_factor(key: str) -> DataFrame:
        counts = valid_ratings.groupBy(key, "rating").agg(count("*").alias("n"))
        hot_keys = find_hot_keys(valid_ratings, key)
        return with_window_measures(
            counts, [key], ["rating"], hot_keys, level=group_sum("n")
        ).drop(key)

    binned = valid_ratings.select(
        _quantile_bin(valid_ratings, "ts", time_bins).alias("level"), "rating"
    )
    factors = {
        "time": binned.withColumn("n", lit(1)),
        "user_activity": build_count_factor("user_id"),
        "movie_popularity": build_count_factor("movie_id"),
    }
    contingency = materialize(
        union_all(df.withColumn("factor", lit(name)) for name, df in factors.items())
        .groupBy("factor", "level", "rating")
        .agg(F.sum("n").alias("n"))
    )
    return (
        literal_rows(ratings.sparkSession, [(name,) for name in factors], "factor")
        .join(
            kendall_tau(contingency, "level", "rating", ["factor"], weight="n"),
            "factor",
            "left",
        )
        .select("factor", zeroifnull("n").alias("n_ratings"), "tau_b")
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count regardless of file count, as one task merges all partial sketches."""
    return df.coalesce(shuffle_partitions(df.sparkSession))


def _quantile_bin(df: DataFrame, column: str, n_bins: int) -> Column:
    """Return an order-preserving quantile bin index.

    A value equal to a bin edge gets its own bin, which preserves large groups of ties.
    """
    probabilities = expr(
        f"array({', '.join(f'{i / n_bins}D' for i in range(n_bins + 1))})"
    )
    quantiles = (
        _limit_partitions(df)
        .agg(percentile_approx(column, probabilities, 2 * n_bins))
        .first()[0]
    )
    edges = np.unique(np.array(quantiles or [], dtype=np.int64))

    def assign_bins(values: pa.Array) -> pa.Array:
        values = values.to_numpy()
        return pa.array(
            edges.searchsorted(values, "left") + edges.searchsorted(values, "right")
        )

    return arrow_udf(assign_bins, LongType())(column)
