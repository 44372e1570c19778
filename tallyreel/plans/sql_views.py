"""Common table expressions shared by the DuckDB query definitions."""


def dated_ratings_cte(table: str, cte_name: str) -> str:
    """Build a CTE that nulls non-finite ratings in ``table`` and adds UTC ``day`` and ``year``."""
    return f"""{cte_name} AS (
    SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating),
           CASE WHEN ts BETWEEN -62135596800 AND 253402300799
                THEN DATE '1970-01-01' + floor(ts / 86400)::INT END AS day,
           year(day)::INT AS year
    FROM {table})"""


HISTORY_CTE = dated_ratings_cte("ratings", "history")
FEED_CTE = dated_ratings_cte("rating_feed", "feed")

MOVIE_GENRES_CTE = """movie_genres AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> '')"""


def latest_ratings_cte(table: str, cte_name: str) -> str:
    """Build a CTE that selects the latest finite rating in ``table`` for each user and movie."""
    return f"""{cte_name} AS (
    SELECT user_id, movie_id, rating, ts FROM {table}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""


CELLS_CTE = latest_ratings_cte("ratings", "cells")

NUMBERED_CTE = f"""{HISTORY_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_id
        ORDER BY ts NULLS FIRST, user_id NULLS FIRST, rating NULLS FIRST) AS seq
    FROM history WHERE movie_id IS NOT NULL)"""

COHORTS_CTE = f"""{NUMBERED_CTE},
cohorts AS (
    SELECT movie_id, count(rating) AS n_ratings,
           avg(rating) FILTER (seq <= 20) AS initial_mean, avg(rating) AS lifetime_mean,
           CASE WHEN initial_mean >= 3.5 THEN 'high'
                WHEN initial_mean < 3.5 THEN 'low' END AS cohort
    FROM numbered GROUP BY movie_id HAVING n_ratings >= 10)"""

BANDS_CTE = """bands(band, lo, hi, label) AS (VALUES
    (0, 0, 20, '<= 20'), (1, 20, 30, '20 < n <= 30'), (2, 30, 50, '30 < n <= 50'),
    (3, 50, 100, '50 < n <= 100'), (4, 100, 200, '100 < n <= 200'),
    (5, 200, 500, '200 < n <= 500'), (6, 500, 1000, '500 < n <= 1000')),
user_bands AS (
    SELECT user_id, n_movies, band, label
    FROM (SELECT user_id, count(movie_id) AS n_movies FROM ratings
          WHERE user_id IS NOT NULL GROUP BY user_id)
    LEFT JOIN bands ON n_movies > lo AND n_movies <= hi)"""

# Requires a points(grp, x, y) CTE. The self-join yields each pair twice, so counts are halved.
KENDALL_CTE = """kendall AS (
    SELECT a.grp,
           count(*) FILTER (sign(a.x - b.x) * sign(a.y - b.y) > 0) // 2 AS concordant,
           count(*) FILTER (sign(a.x - b.x) * sign(a.y - b.y) < 0) // 2 AS discordant,
           2 * (concordant - discordant) / nullif(
               sqrt(count(*) FILTER (a.x <> b.x)) * sqrt(count(*) FILTER (a.y <> b.y)), 0) AS tau_b
    FROM points a JOIN points b ON a.grp = b.grp GROUP BY a.grp)"""
