"""Queries for the nine studies: main results, confidence intervals and a full run."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.plans.sql_views import HISTORY_CTE, KENDALL_CTE
from tallyreel.sources.scratch import resolve_work_dir
from tallyreel.sources.tables import read_tables, table_path
from tallyreel.studies import (
    activity_bands,
    cluster_map,
    disagreement,
    findings,
    first_impressions,
    movie_popularity,
    movie_scores,
    top_rated,
    user_activity,
    user_scores,
)
from tallyreel.studies.run_all import run_studies
from tallyreel.studies.study import RESULT, Study


def _compute_result(study: Study, spark: SparkSession, data_dir: str) -> DataFrame:
    return study.compute(*read_tables(spark, data_dir, *study.inputs))[RESULT]


def _count_density_sql(key: str, points: int) -> str:
    return f"""
WITH counts AS (SELECT count(*) AS c FROM ratings GROUP BY {key}),
summary AS (
    SELECT avg(c) AS mean_count, sum(c) AS total,
           CASE WHEN min(c) < max(c) THEN stddev_samp(c) * pow(count(*), -0.2) END AS bandwidth
    FROM counts),
grid AS (SELECT i::INT AS point, {points} * i / {points - 1} AS x FROM range({points}) t(i))
SELECT point, x,
       avg(exp(-pow((x - c) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density,
       density * total AS scaled_density, bandwidth, mean_count
FROM grid JOIN summary ON true LEFT JOIN counts ON true
GROUP BY point, x, bandwidth, mean_count, total
"""


def movie_popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate and mean of per-movie rating counts."""
    return _compute_result(movie_popularity.STUDY, spark, data_dir)


MOVIE_POPULARITY_DISTRIBUTION_SQL = _count_density_sql("movie_id", 200)


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate and mean of per-user rating counts."""
    return _compute_result(user_activity.STUDY, spark, data_dir)


USER_ACTIVITY_DISTRIBUTION_SQL = _count_density_sql("user_id", 2000)


def movie_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed curve of rating count by the movie's mean rating."""
    return _compute_result(movie_scores.STUDY, spark, data_dir)


def user_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed curve of rating count by the user's mean rating."""
    return _compute_result(user_scores.STUDY, spark, data_dir)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating, among those with at least 20 rows."""
    return _compute_result(top_rated.STUDY, spark, data_dir)


TOP_RATED_MOVIES_SQL = f"""
WITH {HISTORY_CTE}
SELECT movie_id,
       row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, movie_id)::INT AS place,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM history WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 20
QUALIFY place <= 10
"""


def disagreement_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Kendall correlations between per-movie rating stddev and count."""
    return _compute_result(disagreement.STUDY, spark, data_dir)


DISAGREEMENT_VS_POPULARITY_SQL = f"""
WITH {HISTORY_CTE},
points AS (
    SELECT 0 AS grp, stddev_samp(rating) AS spread, round(spread, 10) AS x, count(rating) AS y
    FROM history GROUP BY movie_id HAVING y >= 2),
{KENDALL_CTE}
SELECT n_movies, CASE WHEN tau_b IS NOT NULL THEN linear END AS pearson,
       coalesce(concordant, 0) AS concordant, coalesce(discordant, 0) AS discordant, tau_b
FROM (SELECT count(*) AS n_movies, corr(spread, y) AS linear FROM points) LEFT JOIN kendall ON true
"""


def trend_and_first_impression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly rating and volume trends, high-cohort retention and volume by cohort."""
    return _compute_result(first_impressions.STUDY, spark, data_dir)


def activity_band_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed curve of mean rating across user activity bands."""
    return _compute_result(activity_bands.STUDY, spark, data_dir)


def movie_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogued movies into four clusters by rating similarity, with 2D PCA coordinates."""
    return _compute_result(cluster_map.STUDY, spark, data_dir)


def study_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies' three correlations and retention ratio with 95% confidence intervals."""
    return _compute_result(findings.STUDY, spark, data_dir)


def full_study_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all nine studies, skipping completed ones, and return each study's row count."""
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    return run_studies(spark, *input_paths, resolve_work_dir(spark, work_dir))
