"""Parse the movie catalogue and join it with ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    when,
)

from tallyreel.analytics.selection import filter_not_null
from tallyreel.functions.titles import genre_list, release_year, title_name
from tallyreel.operators.skew import join_sized_lookup, join_lookup


def parse_catalogue(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre (null if it has none), with name and release year."""
    return movies.select(
        "movie_id",
        "genres",
        title_name().alias("name"),
        release_year().alias("release_year"),
    ).select(
        "movie_id", explode_outer(genre_list()).alias("genre"), "name", "release_year"
    )


def explode_by_genre(movie_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode a DataFrame with one row per movie into one row per movie and ``genre``."""
    return (
        movie_stats.join(movies.select("movie_id", "genres"), "movie_id")
        .withColumn("genre", explode(genre_list()))
        .drop("genres")
    )


def with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's ``genres`` array to each rating, dropping ratings of uncatalogued movies."""
    genre_lookup = movies.select("movie_id", genre_list().alias("genres"))
    return join_lookup(ratings, genre_lookup, "movie_id")


def filter_catalogued(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only ratings whose movie is in the catalogue."""
    return join_sized_lookup(
        ratings, movies.select("movie_id"), movies.count(), "movie_id", "left_semi"
    )


def with_titles(top_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` to a top-k result, or null for uncatalogued movies.

    Only the k ids and their titles are broadcast; the catalogue is scanned without a shuffle.
    """
    top_ids = broadcast(top_movies.select("movie_id"))
    titles = movies.select("movie_id", "title").join(top_ids, "movie_id", "left_semi")
    return top_movies.join(broadcast(titles), "movie_id", "left")


def coverage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Classify each movie id in either table as rated, unrated or uncatalogued.

    Also returns each movie's row count and distinct user count.
    """
    movie_counts = (
        filter_not_null(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    status = (
        when(col("listed").isNull(), "uncatalogued")
        .when(col("n_rows").isNull(), "unrated")
        .otherwise("rated")
    )
    return (
        movies.select("movie_id", "title", lit(True).alias("listed"))
        .join(movie_counts, "movie_id", "full")
        .select("movie_id", status.alias("status"), "title", "n_rows", "n_users")
        .fillna(0, ["n_rows", "n_users"])
    )
