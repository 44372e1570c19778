"""Analyse the relationship between a movie's rating dispersion and its popularity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, when

from tallyreel.analytics.profiles import profiles
from tallyreel.functions.scores import round_for_ranking
from tallyreel.functions.series import pearson, has_multiple_values
from tallyreel.operators.frames import with_summary
from tallyreel.operators.kendall import drop_incomplete_pairs, kendall_tau
from tallyreel.sources.scratch import materialize


def rating_dispersion(ratings: DataFrame, by: str = "movie_id") -> DataFrame:
    """Return the sample standard deviation (null for a single rating) and rating count per id."""
    return profiles(ratings, by).select(by, "stddev", "n_ratings")


def spread_by_popularity(dispersion: DataFrame) -> DataFrame:
    """Aggregate dispersion by power-of-two rating count bucket: 2-3, 4-7, 8-15 and so on.

    The sample standard deviation is biased low for small samples, which by itself correlates it
    with the count. ``pooled_stddev``, the square root of the mean variance, avoids that bias.
    """
    bucket_lower_bound = expr("shiftleft(1L, length(bin(n_ratings)) - 1)")
    return (
        drop_incomplete_pairs(dispersion, "stddev", "n_ratings")
        .groupBy(bucket_lower_bound.alias("min_ratings"))
        .agg(
            count("*").alias("n_movies"),
            avg("stddev").alias("mean_stddev"),
            sqrt(avg(F.pow("stddev", 2))).alias("pooled_stddev"),
        )
    )


def spread_correlations(dispersion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Pearson and Kendall correlations of stddev and rating count, overall or per group.

    Returns the ``by`` columns, n_movies, pearson, concordant, discordant and tau_b.
    """
    points = materialize(
        drop_incomplete_pairs(dispersion, "stddev", "n_ratings").select(
            *by, "stddev", round_for_ranking("stddev").alias("spread"), "n_ratings"
        )
    )
    pearson_stats = points.groupBy(*by).agg(
        when(has_multiple_values("spread"), pearson("stddev", "n_ratings")).alias(
            "pearson"
        )
    )
    return with_summary(
        kendall_tau(points, "spread", "n_ratings", by), pearson_stats, by
    ).select(
        *by,
        col("n").alias("n_movies"),
        "pearson",
        # Pair counts overflow BIGINT beyond four billion movies; tau_b is unaffected.
        col("concordant").try_cast("bigint").alias("concordant"),
        col("discordant").try_cast("bigint").alias("discordant"),
        "tau_b",
    )
