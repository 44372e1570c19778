"""Rankings by mean rating and by rating count. Ties are always broken by ascending id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallyreel.analytics.catalogue import explode_by_genre
from tallyreel.analytics.profiles import rating_counts
from tallyreel.analytics.selection import (
    filter_not_null,
    filter_min_support,
    filter_scored,
    with_finite_ratings,
    with_year,
)
from tallyreel.functions.scores import round_for_ranking
from tallyreel.functions.tallies import (
    merge_totals_aggs,
    rating_totals_aggs,
    mean_from_totals,
)
from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.operators.ranking import top_k, top_k_per_group
from tallyreel.sources.scratch import materialize

# Default size of a top-rated list, and minimum row count for a movie to be eligible.
LIST_LENGTH = 10
MIN_RATINGS = 20


def most_active(ratings: DataFrame, by: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` ids by row count. The result may include a null id."""
    return top_k(rating_counts(ratings, by), [-col("n_ratings"), by], k).select(
        by, "place", "n_ratings"
    )


def movie_rating_totals(ratings: DataFrame, *by: str) -> DataFrame:
    """Aggregate rating totals by movie and any additional ``by`` columns."""
    return (
        with_finite_ratings(ratings, "movie_id")
        .groupBy("movie_id", *by)
        .agg(*rating_totals_aggs())
    )


def top_rated(
    ratings: DataFrame, k: int = LIST_LENGTH, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top ``k`` movies by mean rating among those with at least ``min_ratings`` rows."""
    return top_rated_from_totals(movie_rating_totals(ratings), k, min_ratings)


def top_rated_from_totals(
    totals: DataFrame, k: int = LIST_LENGTH, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute ``top_rated`` from ``movie_rating_totals``. Movies with a null mean sort last."""
    sort_keys = [col("mean_rating").isNull(), *_ranking_order()]
    return top_k(_filter_eligible_movies(totals, min_ratings), sort_keys, k).select(
        "movie_id", "place", "n_ratings", "mean_rating"
    )


def ranking_key() -> Column:
    """Return a sort key that orders ``movie_rating_totals`` like ``top_rated``, highest first."""
    mean = mean_from_totals()
    return struct(mean.isNull().alias("unscored"), (-mean).alias("deficit"), "movie_id")


def top_movie_totals(
    totals: DataFrame, k: int, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the rating totals of the movies that ``top_rated_from_totals`` would select."""
    return totals.filter(col("n_rows") >= min_ratings).orderBy(ranking_key()).limit(k)


def top_rated_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``k`` movies by mean rating in each genre, with their titles."""
    eligible_movies = filter_not_null(
        _filter_eligible_movies(movie_rating_totals(ratings), min_ratings),
        "mean_rating",
    )
    return (
        top_k_per_group(
            explode_by_genre(eligible_movies, movies), ["genre"], _ranking_order(), k
        )
        .join(movies.select("movie_id", "title"), "movie_id")
        .select("genre", "place", "movie_id", "title", "n_ratings", "mean_rating")
    )


def top_rated_by_year(
    ratings: DataFrame, k: int = LIST_LENGTH, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top ``k`` movies by each year's mean rating, with their previous year's rank.

    ``previous_place`` is the rank among all movies eligible that year, so it can exceed ``k``.
    """
    eligible_movies = filter_not_null(
        _filter_eligible_movies(
            movie_rating_totals(with_year(ratings), "year"), min_ratings
        ),
        "mean_rating",
    )
    ranked = with_window_measures(
        materialize(eligible_movies.withColumn("deficit", -col("mean_rating"))),
        ["year"],
        ["deficit", "movie_id"],
        place=row_number(),
    )
    previous_year_ranks = ranked.select(
        (col("year") + 1).alias("year"),
        "movie_id",
        col("place").alias("previous_place"),
    )
    return (
        ranked.filter(col("place") <= k)
        .join(previous_year_ranks, ["year", "movie_id"], "left")
        .withColumn("place", col("place").cast("int"))
        .select(
            "year", "place", "movie_id", "n_ratings", "mean_rating", "previous_place"
        )
    )


def weighted_ranking(ratings: DataFrame, prior_weight: int = MIN_RATINGS) -> DataFrame:
    """Rank all movies by Bayesian average, adding ``prior_weight`` ratings at the overall mean."""
    totals = materialize(
        filter_scored(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(*rating_totals_aggs())
    )
    overall_mean = totals.agg(*merge_totals_aggs()).select(mean_from_totals()).scalar()
    score = (col("total") + prior_weight * overall_mean) / (
        col("n_ratings") + prior_weight
    )
    scores = totals.select(
        "movie_id",
        "n_ratings",
        mean_from_totals().alias("mean_rating"),
        score.alias("score"),
    ).withColumn("deficit", -round_for_ranking("score"))
    return with_window_measures(
        scores, [], ["deficit", "movie_id"], place=row_number()
    ).drop("deficit")


def _filter_eligible_movies(totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep movies with at least ``min_ratings`` rows, counting rows with a null rating."""
    means = totals.withColumn("mean_rating", mean_from_totals()).drop(
        "n_ratings", "total"
    )
    return filter_min_support(
        means.withColumnRenamed("n_rows", "n_ratings"), min_ratings
    )


def _ranking_order() -> list[Column]:
    return [-col("mean_rating"), col("movie_id")]
