"""Structural analysis of the bipartite graph of users and the movies they rated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyreel.analytics.selection import filter_scored
from tallyreel.operators.graph import bipartite_core, connected_components
from tallyreel.operators.skew import find_hot_keys, join_lookup
from tallyreel.sources.scratch import materialize


def dense_core(
    ratings: DataFrame, min_movies: int = 20, min_users: int = 10
) -> DataFrame:
    """Return the users and movies left after iteratively pruning those below the minimum degree."""
    min_degrees = {"user_id": min_movies, "movie_id": min_users}
    core = bipartite_core(_user_movie_edges(ratings).distinct(), min_degrees)
    kind = when(col("side") == "user_id", "user").otherwise("movie")
    return core.select(kind.alias("kind"), col("node").alias("entity_id"), "degree")


def movie_components(ratings: DataFrame) -> DataFrame:
    """Return each movie's connected component, identified by its smallest movie id, and its size.

    Each user node is first contracted into an anchor, the user's smallest movie id, which is then
    linked to the user's other movies. This keeps the edge count linear in the number of ratings.
    """
    edges = _user_movie_edges(ratings)
    anchors = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    hot_keys = find_hot_keys(edges, "user_id")
    anchor_edges = join_lookup(edges, anchors, hot_keys).select("movie_id", "anchor")
    roots = connected_components(anchor_edges, hot_keys.n_rows)
    users_per_anchor = anchors.groupBy(col("anchor").alias("movie_id")).agg(
        count("*").alias("users")
    )
    members = materialize(
        edges.select("movie_id")
        .distinct()
        .join(users_per_anchor, "movie_id", "left")
        .join(roots.withColumnRenamed("node", "movie_id"), "movie_id", "left")
        .withColumn("root", coalesce("root", "movie_id"))
    )
    components = members.groupBy("root").agg(
        F.min("movie_id").alias("component_id"),
        count("*").alias("n_movies"),
        F.sum("users").alias("n_users"),
    )
    return join_lookup(members.drop("users"), components, "root").drop("root")


def _user_movie_edges(ratings: DataFrame) -> DataFrame:
    return filter_scored(ratings, "user_id", "movie_id").select("user_id", "movie_id")
