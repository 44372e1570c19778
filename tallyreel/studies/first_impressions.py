"""Yearly rating trends, plus retention and rating volume by initial-rating cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyreel.analytics.cohorts import (
    cohort_retention,
    initial_means,
    label_cohorts,
    yearly_volume_from_totals,
)
from tallyreel.analytics.selection import filter_not_null, with_finite_ratings
from tallyreel.analytics.trends import volume_score_correlation
from tallyreel.functions.tallies import (
    merge_totals_aggs,
    rating_totals_aggs,
    mean_from_totals,
)
from tallyreel.functions.times import utc_year
from tallyreel.operators.frames import union_all, with_summary
from tallyreel.operators.skew import split_key_columns
from tallyreel.operators.spline import smooth_series
from tallyreel.sources.scratch import materialize
from tallyreel.studies.study import RESULT, Study, Tables

# Number of grid points for the yearly curves and the cohort curves.
TREND_POINTS = 500
COHORT_POINTS = 300


def compute(ratings: DataFrame) -> Tables:
    """Return smoothed yearly series (series, point, x, y) and two scalar metrics.

    The series are the 'mean' and 'count' of ratings, and the rating volume of the 'high' and 'low'
    cohorts. The metrics are the 'pearson' correlation between yearly count and mean, and the
    'retention' of the high cohort. The secondary table 'answers' holds both metrics in one row.
    """
    # Keep null keys: a row with a null movie_id still counts towards its year, and vice versa.
    keys = ["movie_id", *split_key_columns(ratings), utc_year("ts").alias("year")]
    totals = materialize(
        with_finite_ratings(ratings).groupBy(*keys).agg(*rating_totals_aggs())
    )
    dated_totals = filter_not_null(totals, "year")
    lifetime_totals = totals.groupBy("movie_id").agg(*merge_totals_aggs())
    trend = (
        dated_totals.groupBy("year")
        .agg(*merge_totals_aggs())
        .withColumn("mean_rating", mean_from_totals())
    )
    cohorts = materialize(
        label_cohorts(lifetime_totals.join(initial_means(ratings), "movie_id"))
    )
    volume = yearly_volume_from_totals(dated_totals, cohorts)
    correlation = volume_score_correlation(trend)
    retention = cohort_retention(cohorts)
    knots = union_all(
        [
            _unpivot_series(trend, {"mean_rating": "mean", "n_ratings": "count"}),
            _unpivot_series(volume, {"high_count": "high", "low_count": "low"}),
        ]
    )
    n_points = when(col("series").isin("mean", "count"), TREND_POINTS).otherwise(
        COHORT_POINTS
    )
    series_dfs = [
        smooth_series(knots, "year", ["y"], ["series"], n_points),
        _scalar_to_series("pearson", correlation, "pearson"),
        _scalar_to_series("retention", retention, "retention_ratio"),
    ]
    summary = with_summary(
        correlation.toDF("yearly_pearson"), retention.select("retention_ratio")
    )
    return {RESULT: union_all(series_dfs), "answers": summary}


def _unpivot_series(yearly_df: DataFrame, series_names: dict[str, str]) -> DataFrame:
    return yearly_df.withColumnsRenamed(series_names).unpivot(
        "year", list(series_names.values()), "series", "y"
    )


def _scalar_to_series(name: str, single_row: DataFrame, column: str) -> DataFrame:
    return single_row.select(
        lit(name).alias("series"), lit(0).alias("point"), col(column).alias("y")
    )


STUDY = Study("trend_and_first_impression_study", compute, grouped_by="movie_id")

if __name__ == "__main__":
    STUDY.main()
