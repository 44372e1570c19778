"""Streaming jobs that process all available data from a table in the data directory, then stop.

``pace`` holds ``FileStreamSource`` options to limit the micro-batch size or keep polling for files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.plans.sql_views import BANDS_CTE, COHORTS_CTE, FEED_CTE, HISTORY_CTE
from tallyreel.sources.scratch import resolve_work_dir
from tallyreel.sources.tables import read_table, read_tables, table_path
from tallyreel.streaming import (
    band_changes,
    daily,
    deduplication,
    first_impressions,
    totals,
)
from tallyreel.streaming.inbox import FileStreamSource


def _feed_source(data_dir: str, pace: dict[str, int]) -> FileStreamSource:
    return FileStreamSource(table_path(data_dir, "rating_feed"), **pace)


def stream_yearly_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain yearly rating counts and means, accepting arbitrarily late events."""
    history = read_table(spark, data_dir, "ratings")
    return totals.live_yearly_trend(
        history, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_YEARLY_TREND_SQL = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT year, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       count(rating) FILTER (delivery_id IS NOT NULL) AS n_new
FROM (FROM history UNION ALL BY NAME FROM feed) WHERE year IS NOT NULL GROUP BY year
"""


def stream_top_rated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain the top ten movies by mean rating, among those with at least 20 rows."""
    history, movies = read_tables(spark, data_dir, "ratings", "movies")
    return totals.live_top_rated(
        history, movies, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_TOP_RATED_SQL = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, movie_id)::INT AS place,
       movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (FROM history UNION ALL BY NAME FROM feed) LEFT JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL GROUP BY movie_id, title HAVING count(*) >= 20 QUALIFY place <= 10
"""


def stream_cohort_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain monthly event counts and mean ratings by initial movie cohort."""
    history = read_table(spark, data_dir, "ratings")
    return totals.live_cohort_volume(
        history, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_COHORT_VOLUME_SQL = f"""
WITH {COHORTS_CTE}, {FEED_CTE}
SELECT date_trunc('month', day)::DATE AS month_start, coalesce(cohort, 'none') AS cohort,
       count(*) AS n_rows, avg(rating) AS mean_rating
FROM feed LEFT JOIN cohorts USING (movie_id)
WHERE movie_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def stream_daily_movie_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Compute each movie's daily count and mean by event time, excluding events over a day late."""
    return daily.daily_movie_scores(
        spark, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_DAILY_MOVIE_SCORES_SQL = f"""
WITH {FEED_CTE}
SELECT movie_id, day AS rating_date, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM feed
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  AND floor(epoch(arrived_at)) - ts BETWEEN 0 AND 86400
GROUP BY movie_id, day
"""


def stream_trending_movies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Return the feed's top 20 movies by rating count in each seven-day sliding window."""
    return daily.trending_movies(
        spark, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {FEED_CTE},
windowed AS (
    SELECT day + unnest(range(7))::INT AS last_date, movie_id, rating FROM feed
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND year BETWEEN 1970 AND 9998)
SELECT last_date,
       row_number() OVER (PARTITION BY last_date ORDER BY count(*) DESC, movie_id)::INT AS place,
       movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM windowed GROUP BY last_date, movie_id QUALIFY place <= 20
"""


def stream_distinct_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each rating."""
    return deduplication.deduplicate_ratings(
        spark, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_DISTINCT_RATINGS_SQL = """
SELECT delivery_id, user_id, movie_id, rating, ts FROM rating_feed
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id, rating, ts ORDER BY arrived_at, delivery_id) = 1
"""


def stream_first_impressions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain each movie's initial cohort (high or low) as ratings arrive out of order."""
    source = FileStreamSource(table_path(data_dir, "ratings"), **pace)
    return first_impressions.live_cohorts(
        spark, source, resolve_work_dir(spark, work_dir)
    )


STREAM_FIRST_IMPRESSIONS_SQL = f"WITH {COHORTS_CTE} SELECT * FROM cohorts"


def stream_band_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **pace: int
) -> DataFrame:
    """Return the feed events that move a user into a different activity band."""
    history = read_table(spark, data_dir, "ratings")
    return band_changes.band_changes(
        history, _feed_source(data_dir, pace), resolve_work_dir(spark, work_dir)
    )


STREAM_BAND_CHANGES_SQL = f"""
WITH {BANDS_CTE},
counted AS (
    SELECT delivery_id, user_id,
           coalesce(n_movies, 0)
               + row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, delivery_id) AS n
    FROM rating_feed LEFT JOIN user_bands USING (user_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT delivery_id, user_id, n AS n_movies, band AS new_band
FROM counted LEFT JOIN bands ON n = lo + 1 WHERE band IS NOT NULL OR n = 1001
"""
