"""Association rule mining: users who like a set of movies also like another movie."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, concat_ws, explode, size

from tallyreel.analytics.selection import get_latest_ratings
from tallyreel.functions.scores import HIGH_SCORE
from tallyreel.operators.itemsets import frequent_itemsets
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 20,
    support_divisor: int = 200,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from frequent itemsets of any size.

    A rule must be supported by at least ``min_users`` users and ``1 / support_divisor`` of eligible
    users. A user likes a movie if their current rating of it is high, and is eligible if they like
    two or more.

    Returns liked_ids (sorted, comma-separated), movie_id, n_liking, n_both, confidence and lift.
    """
    likes = get_latest_ratings(ratings).filter(col("rating") >= HIGH_SCORE)
    likes = materialize(likes.select("user_id", "movie_id"))
    eligible_users = materialize(likes.groupBy("user_id").count().filter("count > 1"))
    n_users = eligible_users.count()
    eligible_likes = join_sized_lookup(
        likes, eligible_users, n_users, "user_id", "left_semi"
    )
    min_users = max(min_users, math.ceil(n_users / support_divisor))
    itemsets = frequent_itemsets(eligible_likes, n_users, min_users).toDF(
        "movies", "n_users"
    )
    singletons = itemsets.filter(size("movies") == 1).select(
        col("movies")[0], "n_users"
    )
    movie_support = singletons.toDF("movie_id", "n_fans")
    rules = (
        itemsets.toDF("movies", "n_both")
        .withColumn("movie_id", explode("movies"))
        .withColumn("movies", array_remove("movies", col("movie_id")))
        .join(itemsets.withColumnRenamed("n_users", "n_liking"), "movies")
        .filter(col("n_both") >= min_confidence * col("n_liking"))
    )
    confidence = col("n_both") / col("n_liking")
    return join_sized_lookup(
        rules, movie_support, movie_support.count(), "movie_id"
    ).select(
        concat_ws(",", col("movies").cast("array<string>")).alias("liked_ids"),
        "movie_id",
        "n_liking",
        "n_both",
        confidence.alias("confidence"),
        (confidence * n_users / col("n_fans")).alias("lift"),
    )
