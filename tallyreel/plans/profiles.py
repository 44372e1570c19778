"""Queries for per-movie and per-user summary statistics and their distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyreel.analytics import disagreement, distributions, profiles
from tallyreel.operators.frames import union_all
from tallyreel.plans.sql_views import HISTORY_CTE
from tallyreel.sources.tables import read_table


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's row and rating counts, mean rating and standard deviation."""
    return profiles.profiles(read_table(spark, data_dir, "ratings"), "movie_id")


MOVIE_PROFILES_SQL = f"""
WITH {HISTORY_CTE}
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev
FROM history GROUP BY movie_id
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's row, movie and rating counts, mean rating and standard deviation."""
    return profiles.user_profiles(read_table(spark, data_dir, "ratings"))


USER_PROFILES_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_id, count(*) AS n_rows, count(movie_id) AS n_movies, count(rating) AS n_ratings,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev
FROM history GROUP BY user_id
"""


def mean_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and users, and compute the mean row count per movie and per user."""
    ratings = read_table(spark, data_dir, "ratings")
    return union_all(
        profiles.mean_rating_count(ratings, f"{kind}_id").select(
            lit(kind).alias("kind"), "*"
        )
        for kind in ("movie", "user")
    )


MEAN_RATING_COUNTS_SQL = """
SELECT 'movie' AS kind, count(*) AS n_entities, avg(n) AS mean_count
FROM (SELECT count(*) AS n FROM ratings GROUP BY movie_id)
UNION ALL
SELECT 'user', count(*), avg(n) FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id)
"""


def disagreement_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating stddev per log2 popularity bucket, with and without small-sample bias."""
    dispersion = disagreement.rating_dispersion(read_table(spark, data_dir, "ratings"))
    return disagreement.spread_by_popularity(dispersion)


DISAGREEMENT_BY_POPULARITY_SQL = """
SELECT (2 ** floor(log2(n)))::BIGINT AS min_ratings, count(*) AS n_movies,
       avg(sqrt(variance)) AS mean_stddev, sqrt(avg(variance)) AS pooled_stddev
FROM (SELECT count(*) AS n, var_samp(rating) AS variance
      FROM ratings WHERE isfinite(rating) GROUP BY movie_id HAVING n >= 2)
GROUP BY min_ratings
"""


def movie_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating quartiles and mode, to show polarisation hidden by the mean."""
    return profiles.score_quantiles(read_table(spark, data_dir, "ratings"), "movie_id")


MOVIE_SCORE_QUANTILES_SQL = """
WITH scores AS (
    SELECT movie_id, rating, count(*) OVER (PARTITION BY movie_id, rating) AS copies
    FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating))
SELECT movie_id, count(*) AS n_ratings, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3,
       first(rating ORDER BY copies DESC, rating) AS modal_rating,
       avg((rating >= 3.5)::INT) AS high_share
FROM scores GROUP BY movie_id
"""


def _score_histogram_sql(key: str) -> str:
    return f"""
WITH means AS (
    SELECT floor(avg(rating) * 2) / 2 + 0 AS bucket, count(*) AS n
    FROM ratings WHERE isfinite(rating) GROUP BY {key})
SELECT bucket, format('{{:,.1f}}', bucket) AS label, sum(n)::BIGINT AS total_ratings
FROM means GROUP BY bucket
"""


def movie_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by half-star bucket of the movie's mean rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return distributions.score_histogram(ratings, "movie_id").orderBy("bucket")


MOVIE_SCORE_HISTOGRAM_SQL = _score_histogram_sql("movie_id")


def user_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by half-star bucket of the user's mean rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return distributions.score_histogram(ratings, "user_id").orderBy("bucket")


USER_SCORE_HISTOGRAM_SQL = _score_histogram_sql("user_id")


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the yearly concentration of ratings across movies, including the Gini coefficient."""
    return distributions.popularity_concentration(
        read_table(spark, data_dir, "ratings")
    )


POPULARITY_CONCENTRATION_SQL = f"""
WITH {HISTORY_CTE},
ranked AS (
    SELECT year, count(*) AS c, row_number() OVER falling AS place,
           sum(c) OVER falling - c AS rows_above,
           count(*) OVER (PARTITION BY year) AS n, sum(c) OVER (PARTITION BY year)::BIGINT AS total
    FROM history WHERE movie_id IS NOT NULL AND year IS NOT NULL GROUP BY year, movie_id
    WINDOW falling AS (PARTITION BY year ORDER BY count(*) DESC, movie_id))
SELECT year, n AS n_movies, total AS n_rows, sum((n + 1 - 2 * place) * c) / (n * total) AS gini,
       sum(c) FILTER (place <= ceil(n / 100)) / total AS top_share,
       count(*) FILTER (2 * rows_above < total) AS movies_for_half
FROM ranked GROUP BY year, n, total
"""
