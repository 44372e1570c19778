"""Predict from a movie's earliest ratings whether its later ratings will be high.

The train/test split is chronological, by the end of each movie's early period, so the model is
tested on movies newer than any in the training set.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    zeroifnull,
)

from tallyreel.analytics.cohorts import FIRST_N, initial_and_later_means, first_ratings
from tallyreel.analytics.selection import filter_scored
from tallyreel.functions.scores import HIGH_SCORE
from tallyreel.models.tastes import on_scale
from tallyreel.operators.ordered import group_sum, with_window_measures, row_number
from tallyreel.operators.skew import join_lookup
from tallyreel.sources.scratch import materialize

# Shrink each user's bias toward zero as if they had this many additional average ratings.
_USER_BIAS_PRIOR = 5


def predict_lasting_success(
    ratings: DataFrame,
    first_n: int = FIRST_N,
    min_ratings: int = 30,
    threshold: float = HIGH_SCORE,
    training_percent: int = 70,
) -> DataFrame:
    """Return initial_mean, the ``later_high`` label and its ``probability`` for each test movie.

    The model is a logistic regression on the early ratings: their mean, standard deviation and
    trend, and the average bias of their raters, estimated on training movies.
    """
    if min_ratings <= first_n:
        raise ValueError(
            "min_ratings must exceed first_n, so that every movie has later ratings."
        )
    valid_ratings = filter_scored(ratings, "movie_id", "ts")
    early_ratings = materialize(first_ratings(valid_ratings, first_n))
    eligible = initial_and_later_means(valid_ratings, early_ratings).filter(
        col("n_later") >= min_ratings - first_n
    )
    movies = _label_outcomes(
        materialize(eligible), first_n, threshold, training_percent
    )
    examples = materialize(
        movies.join(
            _early_features(early_ratings, _estimate_user_bias(valid_ratings, movies)),
            "movie_id",
        )
    ).withColumn("features", array_to_vector("features"))

    training = examples.filter("training")
    held_out = examples.filter("NOT training")
    n_training, n_positive = training.agg(count("*"), count_if("later_high")).first()
    if 0 < n_positive < n_training:
        labelled = training.withColumn("label", col("later_high").cast("double"))
        model = LogisticRegression(regParam=0.5 / n_training, tol=1e-5).fit(labelled)
        held_out = model.transform(held_out)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((n_positive + 1) / (n_training + 2))
    return held_out.select(
        "movie_id", "initial_mean", "later_high", probability.alias("probability")
    )


def success_errors(predictions: DataFrame, threshold: float = HIGH_SCORE) -> DataFrame:
    """Return one row with the MSE of the model and of a baseline that thresholds initial_mean."""

    def mse(prediction: Column) -> Column:
        return avg(
            F.pow(prediction.cast("double") - col("later_high").cast("double"), 2)
        )

    return predictions.agg(
        count("*").alias("n_held_out"),
        mse(col("probability")).alias("model_mse"),
        mse(col("initial_mean") >= threshold).alias("baseline_mse"),
    )


def _label_outcomes(
    movies: DataFrame, first_n: int, threshold: float, training_percent: int
) -> DataFrame:
    """Return each eligible movie's lifetime and initial means, label and ``training`` flag."""
    ranked = with_window_measures(
        movies.withColumn("known_at", col("last_early.ts")),
        [],
        ["known_at", "movie_id"],
        turn=row_number(),
        n=group_sum(lit(1)),
    )
    later_share = col("n_later") / (col("n_later") + first_n)
    lifetime_mean = (
        col("initial_mean") * (1 - later_share) + col("later_mean") * later_share
    )
    return materialize(
        ranked.select(
            "movie_id",
            lifetime_mean.alias("lifetime_mean"),
            "initial_mean",
            (col("later_mean") >= threshold).alias("later_high"),
            (col("turn") * 100 <= col("n") * training_percent).alias("training"),
        )
    )


def _estimate_user_bias(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate each user's average offset from the movie mean, using training movies only."""
    residual = on_scale(col("rating")) - on_scale(col("lifetime_mean"))
    return (
        join_lookup(
            ratings,
            movies.filter("training").select("movie_id", "lifetime_mean"),
            "movie_id",
        )
        .groupBy("user_id")
        .agg((F.sum(residual) / (count("*") + _USER_BIAS_PRIOR)).alias("generosity"))
    )


def _early_features(early_ratings: DataFrame, user_biases: DataFrame) -> DataFrame:
    score = on_scale(col("rating"))
    features = array(
        avg(score),
        stddev_pop(score),
        covar_pop(score, "seq"),
        avg(zeroifnull("generosity")),
    )
    return (
        join_lookup(early_ratings, user_biases, "user_id", "left")
        .groupBy("movie_id")
        .agg(features.alias("features"))
    )
