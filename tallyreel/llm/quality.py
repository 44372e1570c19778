"""Document quality classifier using gradient-boosted trees over full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from tallyreel.llm.batches import map_rows, sanitize_text
from tallyreel.llm.boosting import BoostingConfig, Forest, fit_forest
from tallyreel.llm.text_statistics import TextStatistics, text_statistics
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize

_N_STATISTICS = len(TextStatistics._fields)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a classifier for a 0/1 ``label`` on a hash sample of up to ``sample_rows`` labelled ids.

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for an
    id are averaged, and an id with multiple rows in ``docs`` contributes one training example.
    If there are no labels, every text scores 0.5.
    """
    texts = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    targets = materialize(
        labels.select(col(doc_id).alias("id"), col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    # Prefilter by hash so that tasks don't each send ``sample_rows`` rows to the global limit.
    hash_fraction = xxhash64("id") / 2.0**64 + 0.5
    prefiltered = targets.filter(hash_fraction * targets.count() <= 2 * sample_rows)
    sample = prefiltered.orderBy(hash_fraction, "id").limit(sample_rows)
    examples = (
        map_rows(
            join_sized_lookup(texts, sample, sample_rows, "id").select(
                "id", "label", "text"
            ),
            lambda rows: (
                (row_id, target, text_statistics(content))
                for row_id, target, content in rows
            ),
            "id BIGINT, label DOUBLE, statistics ARRAY<DOUBLE>",
        )
        .groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_STATISTICS)
    )
    return fit_forest(features, examples["label"].to_numpy(), config)


def quality_score(forest: Forest, text: Column | str) -> Column:
    """Predict the probability of label 1 from the text alone. Null text is scored as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([text_statistics(text.as_py()) for text in texts])
        return pa.array(forest.probabilities(features.reshape(-1, _N_STATISTICS)))

    # Mark the UDF non-deterministic so that Spark does not re-evaluate it inside a filter.
    return arrow_udf(score_batch, "double").asNondeterministic()(sanitize_text(text))
