"""Cohort analysis of how a movie's earliest ratings relate to its later ratings.

Each movie's rows are ordered by timestamp, user id and rating, nulls first. Rows with a null
rating still count toward the first N rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyreel.analytics.rankings import movie_rating_totals
from tallyreel.analytics.selection import (
    filter_not_null,
    filter_min_support,
    with_finite_ratings,
    with_year,
)
from tallyreel.functions.scores import HIGH_SCORE, score_bucket
from tallyreel.functions.tallies import mean_from_totals
from tallyreel.operators.ordered import with_window_measures, row_number, running_sum
from tallyreel.operators.ranking import top_k_per_group
from tallyreel.operators.skew import join_lookup
from tallyreel.sources.scratch import materialize

# Number of rows used for the initial mean, and minimum rating count for cohort assignment.
FIRST_N = 20
MIN_RATINGS = 10

TIME_ORDER = ("ts", "user_id", "rating")


def first_ratings(ratings: DataFrame, n: int = FIRST_N) -> DataFrame:
    """Return each movie's ``n`` earliest rows, with a 1-based row number ``seq``."""
    clean_ratings = with_finite_ratings(ratings, "movie_id")
    return top_k_per_group(
        clean_ratings, ["movie_id"], TIME_ORDER, n, number="seq"
    ).select("movie_id", "seq", "user_id", "rating", "ts")


def rating_history(ratings: DataFrame) -> DataFrame:
    """Return all rows for each movie, with a row number ``seq`` and the running mean rating."""
    running_totals = with_window_measures(
        with_finite_ratings(ratings, "movie_id"),
        ["movie_id"],
        TIME_ORDER,
        seq=row_number(),
        n_ratings=running_sum(col("rating").isNotNull().cast("int")),
        total=running_sum("rating"),
    )
    return running_totals.select(
        "movie_id",
        "seq",
        "user_id",
        "rating",
        "ts",
        mean_from_totals().alias("running_mean"),
    )


def initial_cohorts(
    ratings: DataFrame,
    first_n: int = FIRST_N,
    min_ratings: int = MIN_RATINGS,
    threshold: float = HIGH_SCORE,
) -> DataFrame:
    """Label movies with at least ``min_ratings`` ratings as ``high`` or ``low`` by initial mean."""
    movie_stats = movie_rating_totals(ratings).join(
        initial_means(ratings, first_n), "movie_id"
    )
    return label_cohorts(movie_stats, min_ratings, threshold)


def initial_means(ratings: DataFrame, first_n: int = FIRST_N) -> DataFrame:
    """Average the ratings in each movie's ``first_n`` earliest rows; null if all are null."""
    return (
        first_ratings(ratings, first_n).groupBy("movie_id").agg(_initial_mean(first_n))
    )


def label_cohorts(
    movie_stats: DataFrame,
    min_ratings: int = MIN_RATINGS,
    threshold: float = HIGH_SCORE,
) -> DataFrame:
    """Compute ``initial_cohorts`` from per-movie rating totals and ``initial_mean``.

    Movies with a null initial mean get a null cohort.
    """
    initial_mean = col("initial_mean")
    cohort = when(initial_mean >= threshold, "high").when(
        initial_mean < threshold, "low"
    )
    return filter_min_support(movie_stats, min_ratings).select(
        "movie_id",
        "n_ratings",
        "initial_mean",
        mean_from_totals().alias("lifetime_mean"),
        cohort.alias("cohort"),
    )


def cohort_retention(cohorts: DataFrame, threshold: float = HIGH_SCORE) -> DataFrame:
    """Return a one-row summary of how many high-cohort movies also have a high lifetime mean."""
    return (
        cohorts.filter(col("cohort") == "high")
        .agg(
            count("*").alias("n_high"),
            count_if(col("lifetime_mean") >= threshold).alias("n_retained"),
        )
        .withColumn("retention_ratio", try_divide("n_retained", "n_high"))
    )


def cohort_ratings(ratings: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add ``cohort`` to each rating for downstream analysis, dropping movies without a cohort."""
    return join_lookup(ratings, _members(cohorts), "movie_id")


def cohort_yearly_volume(ratings: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count rows per year, pivoted into high and low cohort columns; missing counts are 0."""
    return yearly_volume_from_totals(
        movie_rating_totals(with_year(ratings), "year"), cohorts
    )


def yearly_volume_from_totals(totals: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute ``cohort_yearly_volume`` from rating totals per movie and year."""

    def count_cohort_rows(cohort: str) -> Column:
        return F.sum(when(col("cohort") == cohort, col("n_rows")).otherwise(0))

    return (
        totals.join(_members(cohorts), "movie_id")
        .groupBy("year")
        .agg(
            count_cohort_rows("high").alias("high_count"),
            count_cohort_rows("low").alias("low_count"),
        )
    )


def rating_counts_by_first_year(ratings: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compare the cohorts' geometric mean rating counts among movies first rated in the same year.

    Yearly volume mostly reflects cohort size and age; this comparison controls for both. The
    geometric mean prevents a single very popular movie from dominating the result.
    """

    def geometric_mean_count(cohort: str) -> Column:
        return exp(avg(when(col("cohort") == cohort, log("n_ratings"))))

    return (
        with_year(ratings)
        .groupBy("movie_id")
        .agg(F.min("year").alias("first_year"))
        .join(filter_not_null(cohorts, "cohort"), "movie_id")
        .groupBy("first_year")
        .agg(
            count_if(col("cohort") == "high").alias("n_high"),
            count_if(col("cohort") == "low").alias("n_low"),
            geometric_mean_count("high").alias("high_draw"),
            geometric_mean_count("low").alias("low_draw"),
        )
        .withColumn("draw_ratio", col("high_draw") / col("low_draw"))
    )


def retention_sensitivity(
    ratings: DataFrame,
    first_n_values: Sequence[int] = (5, 10, 20, 50),
    thresholds: Sequence[float] = (3.0, 3.5, 4.0),
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Compute ``cohort_retention`` for every ``first_n`` and threshold combination in one pass."""
    early_means = (
        first_ratings(ratings, max(first_n_values))
        .groupBy("movie_id")
        .agg(*[_initial_mean(n).alias(f"first_{n}") for n in first_n_values])
    )

    def aggregate_retention(first_n: int, threshold: float) -> Column:
        is_high = col(f"first_{first_n}") >= threshold
        return struct(
            lit(first_n).alias("first_n"),
            lit(float(threshold)).alias("threshold"),
            count_if(is_high).alias("n_high"),
            count_if(~is_high).alias("n_low"),
            count_if(is_high & (mean_from_totals() >= threshold)).alias("n_retained"),
        )

    return (
        filter_min_support(movie_rating_totals(ratings), min_ratings)
        .join(early_means, "movie_id")
        .agg(
            array(
                *[
                    aggregate_retention(*pair)
                    for pair in product(first_n_values, thresholds)
                ]
            ).alias("outcomes")
        )
        .select(inline("outcomes"))
        .withColumn("retention_ratio", try_divide("n_retained", "n_high"))
    )


def initial_and_later_means(ratings: DataFrame, early_ratings: DataFrame) -> DataFrame:
    """Compute each movie's ``initial_mean`` over its early rows and ``later_mean`` over the rest.

    ``early_ratings`` is the output of ``first_ratings``. The result also includes
    ``last_early``, the sort key of the last early row, and ``n_later``.

    Later ratings are summed directly. Subtracting the early sum from the total would introduce
    floating-point error, which could misclassify a later mean that lies exactly on a threshold.
    """
    sort_key = struct(*TIME_ORDER)
    early_stats = materialize(
        early_ratings.withColumn(
            "last_early", F.max(sort_key).over(Window.partitionBy("movie_id"))
        )
        .groupBy("movie_id", "last_early")
        .agg(
            avg("rating").alias("initial_mean"),
            count(when(sort_key == col("last_early"), col("rating"))).alias(
                "early_twins"
            ),
        )
    )
    cutoffs = early_stats.select("movie_id", "last_early")
    rating_after_cutoff = when(sort_key > col("last_early"), col("rating"))
    later_totals = (
        join_lookup(with_finite_ratings(ratings, "movie_id"), cutoffs, "movie_id")
        .filter(sort_key >= col("last_early"))
        .groupBy("movie_id")
        .agg(count("rating"), count(rating_after_cutoff), F.sum(rating_after_cutoff))
        .toDF("movie_id", "n", "n_after", "after")
    )
    # Duplicates of the last early row can fall on either side of the cutoff.
    n_later = col("n") - col("early_twins")
    later_duplicate_sum = (n_later - col("n_after")) * col("last_early.rating")
    return early_stats.join(later_totals, "movie_id").select(
        "movie_id",
        "initial_mean",
        "last_early",
        n_later.alias("n_later"),
        try_divide(
            zeroifnull("after") + zeroifnull(later_duplicate_sum), n_later
        ).alias("later_mean"),
    )


def score_bucket_transitions(ratings: DataFrame, first_n: int = FIRST_N) -> DataFrame:
    """Count movie transitions from the initial mean's bucket to the later mean's bucket.

    Unlike in ``cohort_retention``, early ratings are excluded from the second mean.
    """
    movie_means = initial_and_later_means(ratings, first_ratings(ratings, first_n))
    initial_bucket_window = Window.partitionBy("initial_bucket")
    return (
        filter_not_null(movie_means, "initial_mean", "later_mean")
        .groupBy(
            score_bucket("initial_mean").alias("initial_bucket"),
            score_bucket("later_mean").alias("later_bucket"),
        )
        .agg(count("*").alias("n_movies"), F.sum("n_later").alias("later_ratings"))
        .withColumn(
            "share", col("n_movies") / F.sum("n_movies").over(initial_bucket_window)
        )
    )


def _members(cohorts: DataFrame) -> DataFrame:
    return filter_not_null(cohorts, "cohort").select("movie_id", "cohort")


def _initial_mean(first_n: int) -> Column:
    return avg(when(col("seq") <= first_n, col("rating"))).alias("initial_mean")
