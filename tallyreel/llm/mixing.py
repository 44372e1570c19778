"""Mixing sources by a curriculum: weights that change in the course of training.

A source's weight is its rate of demand at each time from 0 to 1. The integral of that rate decides
how much of the source the mix takes. The source's documents, shuffled and repeated as needed, are
laid end to end, and each is placed at the time when the cumulative demand reaches its middle.
Sorting by that time gives the training order. Everything runs on built-in functions, and neither
a source's documents nor the list of sources has to fit one task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyreel.operators import ordered
from tallyreel.operators.frames import with_summary
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def document_sizes(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """A stored table of ``doc_id``, ``source``, ``size`` in words, and a ``key`` for the row."""
    return materialize(
        docs.select(
            col(doc_id).alias("doc_id"),
            col(source).alias("source"),
            word_count(text).alias("size"),
            _row_key(doc_id, source, text).alias("key"),
        )
    )


def plan_mix(
    sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: float = 4.0
) -> DataFrame:
    """Add to ``document_sizes`` the ``positions``, from 0 to 1, at which each row is trained on.

    ``schedules`` has one row per ``source``, null being a source like any other, with its
    non-negative ``weights`` at two or more evenly spaced times; between them the weight is linear.
    The sources share ``budget`` times the size of the corpus by their integrated weights. None gets
    more than ``max_epochs`` times its ``source_size``; the excess goes to the others by weight.
    Documents are taken whole, so a source meets its ``target`` to within half a document.

    Every row stays, repeated or not, with or without an id. One that is empty, or whose source has
    no schedule or no weight, has no positions. Rows are shuffled by hash, so reruns agree. No
    rows give no rows.
    """
    sources = materialize(_source_targets(sizes, schedules, budget, max_epochs))
    n_sources, row_bytes = sources.agg(
        count("*"), F.max(64 + octet_length(to_json("group")) + 16 * F.size("demand"))
    ).first()
    laid_out = ordered.with_window_measures(
        sizes, ["source"], ["key"], end=ordered.running_sum("size")
    )
    grouped = laid_out.withColumn("group", struct("source"))
    middles = transform(
        sequence(lit(0), lit(math.ceil(max_epochs) - 1)),
        lambda epoch: epoch * col("source_size") + col("end") - col("size") / 2,
    )
    wanted = F.filter(
        middles, lambda middle: (middle < col("target")) & (col("size") > 0)
    )
    positions = transform(
        transform(wanted, lambda middle: middle / col("target") * col("weight")),
        _invert_cumulative_demand,
    )
    return join_sized_lookup(
        grouped, sources, n_sources, "group", bytes_per_row=row_bytes or 0
    ).select(
        *sizes.columns, "end", "source_size", "target", positions.alias("positions")
    )


def assign_training_order(plan: DataFrame) -> DataFrame:
    """One row per use of a document, with its ``position`` and its ``step``, counted from 1."""
    uses = materialize(
        plan.select("*", explode("positions").alias("position")).drop("positions")
    )
    return ordered.with_window_measures(
        uses, [], ["position", "key"], step=ordered.row_number()
    )


def apply_mix_plan(
    docs: DataFrame,
    plan: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs``, dropped and repeated as planned, range-sorted into training order."""
    uses = materialize(plan.select("key", explode("positions").alias("position")))
    n_uses = uses.count()
    rows = docs.select(
        _row_key(doc_id, source, text).alias("key"), struct("*").alias("row")
    )
    # Repeated rows share a key, and one of them serves the uses of all.
    if not plan.groupBy("key").count().filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(["key"])
    return (
        join_sized_lookup(rows, uses, n_uses, "key")
        .orderBy("position", "key")
        .select("row.*")
    )


def _row_key(doc_id: str, source: str, text: str) -> Column:
    """Tells rows apart even where ids are null or shared, and sorts them as if at random."""
    return struct(xxhash64(doc_id, source, text).alias("draw"), col(doc_id).alias("id"))


def _source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Share the budget by weight under the caps, in closed form.

    With the sources in the order in which they fill up, suppose that those before a source are full
    and the others share the rest. The greatest share per weight found so is the true one.
    """
    weights = col("weights").cast("array<double>")
    valid = (F.size(weights) > 1) & forall(weights, lambda w: (w >= 0) & (w < math.inf))
    invalid = raise_error(
        "A source needs one schedule of two or more finite weights from 0 up."
    )
    schedules = (
        schedules.groupBy(struct("source").alias("group"))
        .agg(F.first("weights").alias("weights"), count("*").alias("n"))
        .select("group", when(valid & (col("n") == 1), weights).otherwise(invalid))
        .toDF("group", "weights")
    )
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select(struct("source").alias("group"), "source_size")
        .join(schedules, "group", "left")
        .withColumn("weights", coalesce("weights", lit([0.0, 0.0])))
        .withColumn("demand", _cumulative_demand(col("weights")))
        .withColumn("weight", element_at("demand", -1))
        .withColumn("full_at", try_divide("source_size", "weight"))
    )
    size = col("source_size")
    weight = col("weight")
    corpus_size = sources.agg(F.sum(size)).first()[0] or 0
    filling = ordered.with_window_measures(
        sources.filter(weight > 0).withColumn("last_first", -col("full_at")),
        [],
        ["last_first", "group"],
        open_weight=ordered.running_sum(weight),
        open_size=ordered.running_sum(size),
        all_size=ordered.group_sum(size),
    )
    rest = budget * corpus_size - max_epochs * (col("all_size") - col("open_size"))
    level = filling.agg(F.max(rest / col("open_weight")).alias("level"))
    target = least(max_epochs * size, coalesce("level", lit(0.0)) * weight)
    return (
        with_summary(sources, level)
        .withColumn("target", target)
        .drop("level", "full_at")
    )


def _cumulative_demand(weights: Column) -> Column:
    """The integral of the weight from time 0 to each knot; the trapezoid rule is exact here."""
    n_spans = F.size(weights) - 1
    return aggregate(
        sequence(lit(1), n_spans),
        array(lit(0.0)),
        lambda sums, i: array_append(
            sums, sums[i - 1] + (weights[i - 1] + weights[i]) / (2 * n_spans)
        ),
    )


def _invert_cumulative_demand(amount: Column) -> Column:
    """When the cumulative demand reaches ``amount``; within a span it is a quadratic in time."""
    weights = col("weights")
    demand = col("demand")
    n_spans = F.size(weights) - 1
    span = F.size(F.filter(demand, lambda reached: reached < amount)) - 1
    first = weights[span]
    slope = weights[span + 1] - weights[span]
    area = (amount - demand[span]) * n_spans
    # This form of the root stays accurate when the slope is zero or tiny.
    into_span = (
        2 * area / (first + sqrt(greatest(first * first + 2 * slope * area, lit(0))))
    )
    return least((span + into_span) / n_spans, lit(1.0))
