"""Data drift of each feed batch against its baseline: the history plus all earlier batches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from tallyreel.analytics.selection import filter_not_null, with_finite_ratings
from tallyreel.functions.tallies import rating_totals_aggs
from tallyreel.operators.frames import union_all
from tallyreel.operators.ordered import with_window_measures, running_sum
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_COLUMNS


def drift_report(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Report incomplete row rates (batch and baseline), new id counts and rating drift per batch.

    A row is incomplete (``broken_share``) if any value is null. ``score_distance`` is the
    Kolmogorov-Smirnov distance between the batch and baseline rating distributions.
    ``mean_offset`` compares each rating with its movie's baseline mean, so it is unaffected by
    changes in which movies are rated.
    """
    # Historical rows have a null batch number, so they sort first in every ordering below.
    all_ratings = with_finite_ratings(
        union_all([feed.select("batch_no", *RATING_COLUMNS), history])
    )
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in RATING_COLUMNS))
    histogram = materialize(
        all_ratings.groupBy("batch_no", "rating").agg(
            *rating_totals_aggs(), count_if(is_incomplete).alias("n_broken")
        )
    )
    movie_totals = materialize(
        filter_not_null(all_ratings, "movie_id")
        .groupBy("batch_no", "movie_id")
        .agg(*rating_totals_aggs())
    )
    count_cols = ("n_rows", "n_ratings", "n_broken")
    batch_totals = materialize(
        histogram.groupBy("batch_no")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumns(
            {
                f"past_{name}": F.sum(name).over(_previous_batches_window())
                for name in count_cols
            }
        )
        .filter("batch_no IS NOT NULL")
    )
    report = batch_totals.select(
        "batch_no",
        "n_rows",
        (col("n_broken") / col("n_rows")).alias("broken_share"),
        (col("past_n_broken") / col("past_n_rows")).alias("past_broken_share"),
    )
    new_id_counts = [
        _count_new_ids(all_ratings, "user"),
        _count_new_ids(movie_totals, "movie"),
    ]
    for metric in [
        *new_id_counts,
        _score_distances(histogram, batch_totals),
        _mean_offsets(movie_totals),
    ]:
        report = report.join(metric, "batch_no", "left")
    return report.fillna(0, ["new_users", "new_movies"])


def _previous_batches_window(*by: str) -> WindowSpec:
    """Return a window over all earlier batches, assuming one row per batch in each partition."""
    return (
        Window.partitionBy(*by)
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_new_ids(df: DataFrame, entity: str) -> DataFrame:
    return (
        filter_not_null(df, f"{entity}_id")
        .groupBy(f"{entity}_id")
        .agg(when(every(isnotnull("batch_no")), F.min("batch_no")).alias("batch_no"))
        .groupBy("batch_no")
        .agg(count("*").alias(f"new_{entity}s"))
    )


def _score_distances(histogram: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each batch and its baseline.

    Each rating count contributes to its own batch's CDF and to every later batch's baseline CDF.
    """
    comparable_batches = batch_totals.filter("n_ratings > 0 AND past_n_ratings > 0")
    batch_list = comparable_batches.agg(
        collect_list(struct("batch_no", "n_ratings", "past_n_ratings"))
    )
    source_batch_no = col("batch_no")
    batch = col("batch")
    signed_count = when(
        source_batch_no == batch["batch_no"], batch["n_ratings"]
    ).otherwise(-batch["past_n_ratings"])
    cdf_steps = materialize(
        filter_not_null(histogram, "rating")
        .withColumn("batches", batch_list.scalar())
        .withColumn("batch", explode("batches"))
        .filter(source_batch_no.isNull() | (source_batch_no <= batch["batch_no"]))
        .groupBy("batch.batch_no", "rating")
        .agg(F.sum(col("n_ratings") / signed_count).alias("step"))
    )
    cdf_diffs = with_window_measures(
        cdf_steps, ["batch_no"], ["rating"], gap=running_sum("step")
    )
    return cdf_diffs.groupBy("batch_no").agg(
        F.max(F.abs("gap")).alias("score_distance")
    )


def _mean_offsets(movie_totals: DataFrame) -> DataFrame:
    n, total = col("n_ratings"), col("total")
    baseline_mean = F.sum(total).over(_previous_batches_window("movie_id")) / F.sum(
        n
    ).over(_previous_batches_window("movie_id"))
    return (
        filter_not_null(
            movie_totals.filter(n > 0).withColumn("surplus", total - n * baseline_mean),
            "surplus",
        )
        .groupBy("batch_no")
        .agg((F.sum("surplus") / F.sum(n)).alias("mean_offset"))
    )
