"""Baseline model separating movie quality from user bias: rating = mean + user + movie."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from tallyreel.analytics.selection import with_year
from tallyreel.operators.blocks import BlockedMatrix, SumSpec, blocks_for
from tallyreel.operators.skew import find_hot_keys, join_lookup
from tallyreel.operators.vectors import vector_of
from tallyreel.sources.scratch import IterationCheckpoint, materialize, scratch_scope


def fit_biases(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-8,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit user and movie biases by least squares, with L2 regularisation of strength ``penalty``.

    ``ratings`` is the materialized output of ``get_latest_ratings``.

    User biases have a closed form given the movie biases, so they are eliminated and the reduced
    system is solved by preconditioned conjugate gradients. This takes far fewer passes than
    alternating least squares. Iteration stops when every movie's preconditioned residual is within
    ``tolerance``.

    Returns kind (user or movie), entity_id, n_cells and adjusted_mean (global mean plus bias).
    """
    global_mean = ratings.agg(avg("rating")).first()[0] or 0.0
    entries = ratings.select(
        "user_id", "movie_id", (col("rating") - global_mean).alias("value")
    )
    n_blocks = blocks_for(entries, entries.count())
    hot_keys = find_hot_keys(entries, "user_id", n_blocks)
    user_bias_spec = SumSpec(
        lambda values, movie: (values - next(movie), np.ones_like(values)),
        lambda sums: np.column_stack([sums[:, 0] / (sums[:, 1] + penalty), sums[:, 1]]),
    )
    residual_spec = SumSpec(lambda values, user: [values - next(user)])

    with BlockedMatrix(entries, "movie_id", "user_id", n_blocks, [hot_keys]) as matrix:
        zero_biases = entries.groupBy("movie_id").agg(
            count("*").alias("n_cells"), vector_of(["0D"])
        )
        residuals = matrix.round_trip(
            zero_biases, user_bias_spec, residual_spec
        ).selectExpr("movie_id", "n_cells", "vector[0] AS residual")
        movie_biases = _solve_conjugate_gradient(
            matrix, materialize(residuals), penalty, tolerance, max_steps
        )
        user_biases = matrix.gather(
            movie_biases.select("movie_id", vector_of(["bias"])), user_bias_spec
        )
        user_biases = user_biases.selectExpr(
            "user_id", "vector[0] AS bias", "bigint(vector[1]) AS n_cells"
        )

    def format_biases(kind: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("entity_id"),
            "n_cells",
            (col("bias") + global_mean).alias("adjusted_mean"),
        )

    return format_biases("user", user_biases).union(
        format_biases("movie", movie_biases)
    )


def decompose_years(ratings: DataFrame, biases: DataFrame) -> DataFrame:
    """Decompose each year's mean rating into movie effects, user effects and a residual.

    ``ratings`` is the materialized table on which ``biases`` was fitted. A year's mean_rating is
    the global mean plus its movie_mix, user_mix and unexplained components.
    """
    global_mean = lit(ratings.agg(avg("rating")).first()[0])
    enriched = with_year(ratings)
    for kind in ("user", "movie"):
        key = f"{kind}_id"
        bias = col("adjusted_mean") - global_mean
        lookup = (
            biases.filter(col("kind") == kind).select("entity_id", bias).toDF(key, kind)
        )
        enriched = join_lookup(enriched, lookup, find_hot_keys(ratings, key))
    residual = col("mean_rating") - global_mean - col("movie_mix") - col("user_mix")
    return (
        enriched.groupBy("year")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            avg("movie").alias("movie_mix"),
            avg("user").alias("user_mix"),
        )
        .withColumn("unexplained", residual)
    )


def _solve_conjugate_gradient(
    matrix: BlockedMatrix,
    initial_residuals: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run conjugate gradients with one row per movie and one reduction to the driver per step."""
    bias, residual = col("bias"), col("residual")
    direction = col("direction")
    matvec = col("image")
    diagonal = col("n_cells") + penalty
    state = initial_residuals.withColumns(
        {"bias": lit(0.0), "direction": residual / diagonal}
    )
    user_mean_spec = SumSpec(
        lambda values, movie: (next(movie), np.ones_like(values)),
        lambda sums: sums[:, :1] / (sums[:, 1:] + penalty),
    )
    movie_sum_spec = SumSpec(lambda _, user: user)
    checkpoint = IterationCheckpoint()
    for _ in range(max_steps):
        directions = state.drop("image").withColumn("vector", array(direction))
        with scratch_scope():
            state = checkpoint.save(
                matrix.round_trip(directions, user_mean_spec, movie_sum_spec)
                .withColumn("image", diagonal * direction - col("vector")[0])
                .drop("vector", "squares")
            )
        max_residual, sq_norm, curvature, cross_term, matvec_sq_norm = state.agg(
            F.max(F.abs(residual) / diagonal),
            F.sum(residual * residual / diagonal),
            F.sum(direction * matvec),
            F.sum(residual * matvec / diagonal),
            F.sum(matvec * matvec / diagonal),
        ).first()
        step_size = sq_norm / curvature if curvature else 0.0
        state = state.withColumns(
            {
                "bias": bias + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        if not max_residual or max_residual <= tolerance:
            return state.select("movie_id", "n_cells", "bias")
        next_sq_norm = (
            sq_norm
            - 2 * step_size * cross_term
            + step_size * step_size * matvec_sq_norm
        )
        state = state.withColumn(
            "direction", residual / diagonal + next_sq_norm / sq_norm * direction
        )
    raise RuntimeError(f"The biases did not converge in {max_steps} steps.")
