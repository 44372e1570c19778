"""Queries comparing ratings across user activity bands."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics import bands
from tallyreel.plans.sql_views import BANDS_CTE, HISTORY_CTE
from tallyreel.sources.tables import read_table

_BAND_MEANS = f"""{HISTORY_CTE}, {BANDS_CTE},
band_means AS (
    SELECT band, movie_id, count(rating) AS n_ratings, avg(rating) AS band_mean
    FROM history JOIN user_bands USING (user_id)
    WHERE band IS NOT NULL AND movie_id IS NOT NULL GROUP BY band, movie_id)"""


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's count of rated movies and the corresponding activity band."""
    return bands.activity_bands(read_table(spark, data_dir, "ratings"))


ACTIVITY_BANDS_SQL = f"WITH {BANDS_CTE} SELECT * FROM user_bands"


def band_movie_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating per band alongside its overall mean."""
    return bands.compare_band_movie_means(read_table(spark, data_dir, "ratings"))


BAND_MOVIE_COMPARISON_SQL = f"""
WITH {_BAND_MEANS},
overall AS (SELECT movie_id, avg(rating) AS overall_mean FROM history GROUP BY movie_id)
SELECT * FROM band_means JOIN overall USING (movie_id)
"""


def single_rating_account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much accounts that rated only one movie contribute to each movie's rating."""
    return bands.single_rating_user_influence(read_table(spark, data_dir, "ratings"))


ONE_OFF_ACCOUNT_INFLUENCE_SQL = f"""
WITH {HISTORY_CTE}, {BANDS_CTE}
SELECT movie_id, count(rating) AS n_ratings, count(rating) FILTER (n_movies = 1) AS n_one_off,
       avg(rating) FILTER (n_movies = 1) AS one_off_mean,
       avg(rating) FILTER (n_movies IS DISTINCT FROM 1) AS others_mean,
       n_one_off / n_ratings AS one_off_share
FROM history LEFT JOIN user_bands USING (user_id)
WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING n_one_off > 0
"""


def band_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's mean rating, weighting all movies equally."""
    return bands.band_mean_rating(read_table(spark, data_dir, "ratings"))


BAND_MEAN_RATING_SQL = f"""
WITH {_BAND_MEANS}
SELECT band, label, count(band_mean) AS n_movies, avg(band_mean) AS mean_rating
FROM bands LEFT JOIN band_means USING (band) GROUP BY band, label
"""


def band_paired_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band pair's mean rating difference on shared movies, controlling for selection."""
    return bands.paired_differences(read_table(spark, data_dir, "ratings"))


BAND_PAIRED_DIFFERENCES_SQL = f"""
WITH {_BAND_MEANS},
band_pairs AS (
    SELECT a.band AS band_a, b.band AS band_b FROM bands a JOIN bands b ON a.band < b.band),
gaps AS (
    SELECT a.band AS band_a, b.band AS band_b, b.band_mean - a.band_mean AS gap
    FROM band_means a JOIN band_means b USING (movie_id))
SELECT band_a, band_b, count(gap) AS n_movies, avg(gap) AS mean_difference,
       stddev_samp(gap) / sqrt(n_movies) AS std_error
FROM band_pairs LEFT JOIN gaps USING (band_a, band_b) GROUP BY band_a, band_b
"""
