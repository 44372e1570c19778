"""Cohort queries comparing each movie's earliest ratings with its later performance."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import cohorts, labels
from tallyreel.plans.sql_views import BANDS_CTE, COHORTS_CTE, NUMBERED_CTE
from tallyreel.sources.tables import read_table, read_tables


def first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows for each movie."""
    return cohorts.first_ratings(read_table(spark, data_dir, "ratings"))


FIRST_RATINGS_SQL = f"""
WITH {NUMBERED_CTE}
SELECT movie_id, seq::INT AS seq, user_id, rating, ts FROM numbered WHERE seq <= 20
"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each movie's rows chronologically and add the running mean rating."""
    return cohorts.rating_history(read_table(spark, data_dir, "ratings"))


RATING_HISTORY_SQL = f"""
WITH {NUMBERED_CTE}
SELECT movie_id, seq, user_id, rating, ts,
       avg(rating) OVER (PARTITION BY movie_id ORDER BY seq) AS running_mean
FROM numbered
"""


def initial_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign movies with at least ten ratings to the high or low cohort by initial mean rating."""
    return cohorts.initial_cohorts(read_table(spark, data_dir, "ratings"))


INITIAL_COHORTS_SQL = f"WITH {COHORTS_CTE} SELECT * FROM cohorts"


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of high-cohort movies whose lifetime mean rating is also high."""
    return cohorts.cohort_retention(initial_cohorts(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {COHORTS_CTE}
SELECT count(*) AS n_high, count(*) FILTER (lifetime_mean >= 3.5) AS n_retained,
       n_retained / nullif(n_high, 0) AS retention_ratio
FROM cohorts WHERE cohort = 'high'
"""


def cohort_yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year for the high and low cohorts."""
    ratings = read_table(spark, data_dir, "ratings")
    return cohorts.cohort_yearly_volume(
        ratings, cohorts.initial_cohorts(ratings)
    ).orderBy("year")


COHORT_YEARLY_VOLUME_SQL = f"""
WITH {COHORTS_CTE}
SELECT year, count(*) FILTER (cohort = 'high') AS high_count,
       count(*) FILTER (cohort = 'low') AS low_count
FROM history JOIN cohorts USING (movie_id)
WHERE year IS NOT NULL AND cohort IS NOT NULL GROUP BY year
"""


def cohort_popularity_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' geometric mean rating count per movie, by year of first rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return cohorts.rating_counts_by_first_year(
        ratings, cohorts.initial_cohorts(ratings)
    )


COHORT_DRAW_BY_VINTAGE_SQL = f"""
WITH {COHORTS_CTE},
vintages AS (SELECT movie_id, min(year) AS first_year FROM history GROUP BY movie_id)
SELECT first_year, count(*) FILTER (cohort = 'high') AS n_high,
       count(*) FILTER (cohort = 'low') AS n_low,
       exp(avg(ln(n_ratings)) FILTER (cohort = 'high')) AS high_draw,
       exp(avg(ln(n_ratings)) FILTER (cohort = 'low')) AS low_draw,
       high_draw / low_draw AS draw_ratio
FROM cohorts JOIN vintages USING (movie_id)
WHERE first_year IS NOT NULL AND cohort IS NOT NULL GROUP BY first_year
"""


def first_impression_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-cohort retention for 12 combinations of initial window size and threshold."""
    return cohorts.retention_sensitivity(read_table(spark, data_dir, "ratings"))


FIRST_IMPRESSION_SENSITIVITY_SQL = f"""
WITH {NUMBERED_CTE},
starts AS (
    SELECT first_n, avg(rating) FILTER (seq <= first_n) AS early, avg(rating) AS lifetime
    FROM (SELECT *, unnest([5, 10, 20, 50]) AS first_n FROM numbered)
    GROUP BY first_n, movie_id HAVING count(rating) >= 10),
settings AS (
    SELECT first_n, unnest([3.0, 3.5, 4.0])::DOUBLE AS threshold
    FROM (SELECT unnest([5, 10, 20, 50]) AS first_n))
SELECT first_n, threshold, count(*) FILTER (early >= threshold) AS n_high,
       count(*) FILTER (early < threshold) AS n_low,
       count(*) FILTER (early >= threshold AND lifetime >= threshold) AS n_retained,
       n_retained / nullif(n_high, 0) AS retention_ratio
FROM settings LEFT JOIN starts USING (first_n) GROUP BY first_n, threshold
"""


def first_impression_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mean-rating bucket transitions from each movie's first 20 rows to its later rows."""
    return cohorts.score_bucket_transitions(read_table(spark, data_dir, "ratings"))


FIRST_IMPRESSION_TRANSITIONS_SQL = f"""
WITH {NUMBERED_CTE},
moves AS (
    SELECT floor(2 * avg(rating) FILTER (seq <= 20)) / 2 AS initial_bucket,
           floor(2 * avg(rating) FILTER (seq > 20)) / 2 AS later_bucket,
           count(rating) FILTER (seq > 20) AS n_later
    FROM numbered GROUP BY movie_id)
SELECT initial_bucket, later_bucket, count(*) AS n_movies, sum(n_later)::BIGINT AS later_ratings,
       n_movies / sum(n_movies) OVER (PARTITION BY initial_bucket) AS share
FROM moves WHERE initial_bucket IS NOT NULL AND later_bucket IS NOT NULL
GROUP BY initial_bucket, later_bucket
"""


def labelled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its movie cohort, user activity band and a ``catalogued`` flag."""
    return labels.label_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


LABELLED_RATINGS_SQL = f"""
WITH {COHORTS_CTE}, {BANDS_CTE}
SELECT user_id, movie_id, rating, ts, cohort, band,
       coalesce(movie_id IN (SELECT movie_id FROM movies), false) AS catalogued
FROM history LEFT JOIN cohorts USING (movie_id) LEFT JOIN user_bands USING (user_id)
"""
