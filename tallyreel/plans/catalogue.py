"""Movie catalogue and genre queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import catalogue, genres
from tallyreel.plans.sql_views import HISTORY_CTE, KENDALL_CTE, MOVIE_GENRES_CTE
from tallyreel.sources.tables import read_table, read_tables


def catalogue_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title into a name and release year, and explode genres into rows."""
    return catalogue.parse_catalogue(read_table(spark, data_dir, "movies"))


CATALOGUE_PARSE_SQL = f"""
WITH {MOVIE_GENRES_CTE},
titles AS (
    SELECT movie_id, trim(title, ' ') AS text, text GLOB '*([0-9][0-9][0-9][0-9])' AS has_year
    FROM movies)
SELECT movie_id, genre, CASE WHEN has_year THEN trim(left(text, -6), ' ') ELSE text END AS name,
       CASE WHEN has_year THEN right(text, 5)[:4]::INT END AS release_year
FROM titles LEFT JOIN movie_genres USING (movie_id)
"""


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each movie as rated, unrated or uncatalogued, with its row and user counts."""
    return catalogue.coverage(*read_tables(spark, data_dir, "ratings", "movies"))


CATALOGUE_COVERAGE_SQL = """
WITH rated AS (
    SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id,
       CASE WHEN movies.movie_id IS NULL THEN 'uncatalogued'
            WHEN rated.movie_id IS NULL THEN 'unrated' ELSE 'rated' END AS status,
       title, coalesce(n_rows, 0) AS n_rows, coalesce(n_users, 0) AS n_users
FROM movies FULL JOIN rated USING (movie_id)
"""


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating, user and movie counts and mean rating by genre and year, with subtotals."""
    return genres.genre_year_cube(*read_tables(spark, data_dir, "ratings", "movies"))


_CUBE_MEASURES = """count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating"""

GENRE_YEAR_CUBE_SQL = f"""
WITH {HISTORY_CTE}, {MOVIE_GENRES_CTE},
scores AS (
    SELECT * FROM history SEMI JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND year IS NOT NULL)
SELECT if(year IS NULL, 'genre', 'genre_year') AS level, genre, year, {_CUBE_MEASURES}
FROM scores JOIN movie_genres USING (movie_id) GROUP BY genre, ROLLUP (year)
UNION ALL
SELECT if(year IS NULL, 'all', 'year'), NULL, year, {_CUBE_MEASURES}
FROM scores GROUP BY ROLLUP (year) HAVING count(*) > 0
"""


def genre_disagreement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate per-movie rating standard deviation with rating count within each genre."""
    return genres.disagreement_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_DISAGREEMENT_CORRELATION_SQL = f"""
WITH {HISTORY_CTE}, {MOVIE_GENRES_CTE},
points AS (
    SELECT genre AS grp, stddev_samp(rating) AS spread, round(spread, 10) AS x, count(rating) AS y
    FROM history JOIN movie_genres USING (movie_id) GROUP BY genre, movie_id HAVING y >= 2),
{KENDALL_CTE}
SELECT grp AS genre, count(*) AS n_movies,
       CASE WHEN tau_b IS NOT NULL THEN corr(spread, y) END AS pearson, tau_b
FROM points JOIN kendall USING (grp) GROUP BY grp, tau_b
"""


def genre_popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of per-movie rating counts for each genre."""
    return genres.popularity_density_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_POPULARITY_DENSITY_SQL = f"""
WITH {MOVIE_GENRES_CTE},
counts AS (
    SELECT genre, count(*) AS c FROM ratings JOIN movie_genres USING (movie_id)
    GROUP BY genre, movie_id),
summary AS (
    SELECT genre, count(*) AS n_movies,
           CASE WHEN min(c) < max(c) THEN stddev_samp(c) * pow(count(*), -0.2) END AS bandwidth
    FROM counts GROUP BY genre),
grid AS (SELECT *, unnest(range(200))::INT AS point FROM summary)
SELECT genre, point, 200 * point / 199 AS x, n_movies, bandwidth,
       avg(exp(-pow((200 * point / 199 - c) / bandwidth, 2) / 2))
           / (bandwidth * sqrt(2 * pi())) AS density
FROM grid JOIN counts USING (genre) GROUP BY genre, point, n_movies, bandwidth
"""
