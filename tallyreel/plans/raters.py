"""User rating behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import raters
from tallyreel.plans.sql_views import BANDS_CTE, CELLS_CTE, HISTORY_CTE, KENDALL_CTE
from tallyreel.sources.tables import read_table


def rater_experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rating by the user's cumulative rating count, to show experience effects."""
    return raters.experience_curve(read_table(spark, data_dir, "ratings"))


RATER_EXPERIENCE_CURVE_SQL = f"""
WITH {BANDS_CTE},
numbered AS (
    SELECT user_id, rating, rating - avg(rating) OVER (PARTITION BY movie_id) AS surplus,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id, rating) AS seq
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))
SELECT coalesce(band, 7) AS stage, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, avg(surplus) AS mean_offset
FROM numbered LEFT JOIN bands ON seq > lo AND seq <= hi GROUP BY stage
"""


def user_vs_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating bias and correlation against leave-one-out movie means."""
    return raters.agreement_with_consensus(read_table(spark, data_dir, "ratings"))


USER_VS_CONSENSUS_SQL = f"""
WITH {CELLS_CTE},
points AS (
    SELECT user_id AS grp, rating AS y,
           round((sum(rating) OVER movie - rating) / (count(*) OVER movie - 1), 10) AS x
    FROM cells WINDOW movie AS (PARTITION BY movie_id) QUALIFY count(*) OVER movie > 1),
{KENDALL_CTE}
SELECT grp AS user_id, count(*) AS n_movies, avg(y - x) AS mean_offset,
       CASE WHEN tau_b IS NOT NULL THEN corr(x, y) END AS pearson, tau_b
FROM points JOIN kendall USING (grp) GROUP BY grp, tau_b HAVING n_movies >= 10
"""


def user_year_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly activity and retention for users grouped by year of first rating."""
    return raters.year_retention(read_table(spark, data_dir, "ratings"))


USER_YEAR_RETENTION_SQL = f"""
WITH {HISTORY_CTE},
visits AS (
    SELECT *, min(year) OVER (PARTITION BY user_id) AS first_year
    FROM history WHERE user_id IS NOT NULL AND year IS NOT NULL),
intakes AS (SELECT first_year, count(DISTINCT user_id) AS intake FROM visits GROUP BY first_year)
SELECT first_year, year, count(DISTINCT user_id) AS n_users, count(*) AS n_rows,
       avg(rating) AS mean_rating, n_users / intake AS active_share
FROM visits JOIN intakes USING (first_year) GROUP BY first_year, year, intake
"""


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute inactivity timeout."""
    return raters.sessionize_ratings(read_table(spark, data_dir, "ratings"))


RATING_SESSIONS_SQL = f"""
WITH {HISTORY_CTE},
gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS opens
    FROM history WHERE user_id IS NOT NULL AND year IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts)::BIGINT AS session_no
    FROM gaps)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session_no
"""


def rating_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of changed ratings, with each version's validity interval."""
    return raters.rating_versions(read_table(spark, data_dir, "ratings"))


RATING_VERSIONS_SQL = """
WITH moments AS (
    SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
    GROUP BY ALL),
changes AS (
    SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS previous_rating
    FROM moments QUALIFY rating IS DISTINCT FROM previous_rating)
SELECT user_id, movie_id, row_number() OVER pair::INT AS version_no, rating, previous_rating,
       ts AS valid_from, lead(ts) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts)
QUALIFY count(*) OVER (PARTITION BY user_id, movie_id) > 1
"""
