"""Queries that rank by rating count and mean rating."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import catalogue, rankings
from tallyreel.plans.sql_views import HISTORY_CTE, MOVIE_GENRES_CTE
from tallyreel.sources.tables import read_table, read_tables


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies by row count, with their titles."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    top_movies = catalogue.with_titles(
        rankings.most_active(ratings, "movie_id"), movies
    )
    return top_movies.select("movie_id", "place", "title", "n_ratings")


MOST_RATED_MOVIES_SQL = """
SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id NULLS FIRST)::INT AS place,
       title, count(*) AS n_ratings
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY place <= 20
"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by row count."""
    return rankings.most_active(read_table(spark, data_dir, "ratings"), "user_id")


MOST_ACTIVE_USERS_SQL = """
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST)::INT AS place,
       count(*) AS n_ratings
FROM ratings GROUP BY user_id QUALIFY place <= 20
"""


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by mean rating, among those with at least 20 rows."""
    return rankings.top_rated_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TOP_RATED_BY_GENRE_SQL = f"""
WITH {HISTORY_CTE}, {MOVIE_GENRES_CTE}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, movie_id)::INT AS place,
       movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM history JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
GROUP BY genre, movie_id, title HAVING count(*) >= 20 AND count(rating) > 0 QUALIFY place <= 10
"""


def top_rated_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten movies by that year's mean rating, with their prior-year rank."""
    return rankings.top_rated_by_year(read_table(spark, data_dir, "ratings"))


TOP_RATED_BY_YEAR_SQL = f"""
WITH {HISTORY_CTE},
placed AS (
    SELECT year, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           row_number() OVER (PARTITION BY year ORDER BY avg(rating) DESC, movie_id) AS place
    FROM history WHERE movie_id IS NOT NULL AND year IS NOT NULL
    GROUP BY year, movie_id HAVING count(*) >= 20 AND count(rating) > 0)
SELECT p.year, p.place::INT AS place, p.movie_id, p.n_ratings, p.mean_rating,
       earlier.place AS previous_place
FROM placed p
LEFT JOIN placed earlier ON earlier.movie_id = p.movie_id AND earlier.year = p.year - 1
WHERE p.place <= 10
"""


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by Bayesian average (shrunk toward the global mean), with no minimum count."""
    return rankings.weighted_ranking(read_table(spark, data_dir, "ratings"))


WEIGHTED_MOVIE_RANKING_SQL = """
WITH scores AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating)),
weighted AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 20 * (SELECT avg(rating) FROM scores)) / (count(*) + 20) AS score
    FROM scores GROUP BY movie_id)
SELECT *, row_number() OVER (ORDER BY round(score, 10) DESC, movie_id) AS place FROM weighted
"""
