"""Comparisons between genres. A movie is counted in each of its genres."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyreel.analytics.catalogue import explode_by_genre
from tallyreel.analytics.disagreement import rating_dispersion, spread_correlations
from tallyreel.analytics.profiles import rating_counts
from tallyreel.analytics.selection import filter_not_null, filter_scored, with_year
from tallyreel.functions.tallies import (
    merge_totals_aggs,
    rating_totals_aggs,
    mean_from_totals,
)
from tallyreel.functions.titles import genre_list
from tallyreel.operators.density import kernel_density
from tallyreel.operators.skew import find_hot_keys, join_lookup

# Sentinel values for subtotals in grouping and join keys; neither is a valid genre or year.
_ALL_GENRES = ""
_ALL_YEARS = 0
# Estimated number of groups per rating, including subtotals. Used only for task sizing.
_GROUPS_PER_RATING = 6


def disagreement_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Correlate movies' rating dispersion with their rating count within each genre."""
    dispersion = explode_by_genre(rating_dispersion(ratings), movies)
    return spread_correlations(dispersion, ["genre"]).drop("concordant", "discordant")


def popularity_density_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    lo: float = 0,
    hi: float = 200,
    points: int = 200,
) -> DataFrame:
    """Estimate the kernel density of row counts per rated movie within each genre."""
    counts = explode_by_genre(rating_counts(ratings, "movie_id"), movies)
    return kernel_density(counts, "n_ratings", lo, hi, points, by=["genre"]).select(
        "genre", "point", "x", col("n_values").alias("n_movies"), "bandwidth", "density"
    )


def genre_year_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a genre and year cube of rating volume, exact distinct users and mean rating.

    Subtotals across genres count each rating once, not once per genre. Movie metrics are computed
    separately from user counts because they can be pre-aggregated to one row per movie and year
    before exploding by genre.
    """
    valid_ratings = with_year(filter_scored(ratings, "movie_id"))
    genre_lookup = movies.select(
        "movie_id", array_append(genre_list(), _ALL_GENRES).alias("genres")
    )
    exploded_genre = explode("genres").alias("genre")
    exploded_year = explode(array("year", lit(_ALL_YEARS)))

    totals = (
        valid_ratings.groupBy("movie_id", "year")
        .agg(*rating_totals_aggs())
        .withColumn("year", exploded_year)
        .repartition("movie_id")
        .groupBy("movie_id", "year")
        .agg(*merge_totals_aggs())
        .join(genre_lookup, "movie_id")
        .select("*", exploded_genre)
        .groupBy("genre", "year")
        .agg(*merge_totals_aggs(), count("*").alias("n_movies"))
    )
    interactions = filter_not_null(valid_ratings, "user_id").select(
        "movie_id", "user_id", "year"
    )
    user_genres = join_lookup(interactions, genre_lookup, "movie_id").drop("movie_id")
    # Partition by user before exploding, so each task deduplicates only a small set of users.
    user_counts = (
        find_hot_keys(interactions, "user_id")
        .partition(user_genres, growth=_GROUPS_PER_RATING)
        .select("user_id", "year", exploded_genre)
        .withColumn("year", exploded_year)
        .groupBy("genre", "year")
        .agg(count_distinct("user_id").alias("n_users"))
    )

    has_genre = col("genre") != _ALL_GENRES
    has_year = col("year") != _ALL_YEARS
    level = (
        when(has_genre & has_year, "genre_year")
        .when(has_genre, "genre")
        .when(has_year, "year")
        .otherwise("all")
    )
    return totals.join(user_counts, ["genre", "year"], "left").select(
        level.alias("level"),
        when(has_genre, col("genre")).alias("genre"),
        when(has_year, col("year")).alias("year"),
        "n_ratings",
        zeroifnull("n_users").alias("n_users"),
        "n_movies",
        mean_from_totals().alias("mean_rating"),
    )
