"""Incremental table loads. Rerunning in the same work directory applies only new batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.maintenance.catalogue_store import CatalogueStore
from tallyreel.maintenance.current_ratings import CurrentRatings
from tallyreel.maintenance.profile_store import ProfileStore
from tallyreel.maintenance.ratings_by_year import RatingsByYear
from tallyreel.plans.sql_views import CELLS_CTE, latest_ratings_cte, dated_ratings_cte
from tallyreel.sources.inputs import fingerprint
from tallyreel.sources.scratch import resolve_work_dir
from tallyreel.sources.tables import read_table, table_path

_EVERYTHING = "(FROM ratings UNION ALL BY NAME FROM rating_feed)"


def ratings_store_by_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store historical and feed ratings partitioned by year, and return a per-year summary."""
    store = RatingsByYear(spark, resolve_work_dir(spark, work_dir))
    store.load_history(read_table(spark, data_dir, "ratings"))
    store.append_feed(read_table(spark, data_dir, "rating_feed"))
    return store.summary()


RATINGS_STORE_BY_YEAR_SQL = f"""
WITH {dated_ratings_cte(_EVERYTHING, "stored")}
SELECT year, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM stored GROUP BY year
"""


def current_ratings_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings and return each row with its merge outcome."""
    store = CurrentRatings(spark, resolve_work_dir(spark, work_dir))
    store.load_history(read_table(spark, data_dir, "ratings"))
    store.merge_feed(read_table(spark, data_dir, "rating_feed"))
    return store.with_outcomes()


CURRENT_RATINGS_UPSERT_SQL = f"""
WITH {CELLS_CTE}, {latest_ratings_cte(_EVERYTHING, "merged")}
SELECT merged.*,
       CASE WHEN cells.rating IS NULL THEN 'inserted'
            WHEN cells.rating = merged.rating
                 AND cells.ts IS NOT DISTINCT FROM merged.ts THEN 'kept'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN cells USING (user_id, movie_id)
"""


def catalogue_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert movie updates into the catalogue and return each movie with its merge outcome."""
    store = CatalogueStore(spark, resolve_work_dir(spark, work_dir))
    store.load_history(read_table(spark, data_dir, "movies"))
    batch_id = fingerprint(spark, table_path(data_dir, "movie_updates"))
    store.merge(batch_id, read_table(spark, data_dir, "movie_updates"))
    return store.with_outcomes()


CATALOGUE_UPSERT_SQL = """
WITH winners AS (
    SELECT * FROM movie_updates WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)
SELECT movie_id, w.title, w.genres, update_id,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN w.title IS DISTINCT FROM m.title
                 OR w.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'kept' END AS outcome
FROM winners w LEFT JOIN movies m USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, NULL, 'kept' FROM movies ANTI JOIN winners USING (movie_id)
"""


def movie_profiles_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh each movie's rating count, mean and stddev from feed upserts."""
    store = ProfileStore(spark, resolve_work_dir(spark, work_dir))
    store.load_history(read_table(spark, data_dir, "ratings"))
    store.apply_feed(read_table(spark, data_dir, "rating_feed"))
    return store.read()


MOVIE_PROFILES_REFRESH_SQL = f"""
WITH {latest_ratings_cte(_EVERYTHING, "merged")}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev
FROM merged GROUP BY movie_id
"""
