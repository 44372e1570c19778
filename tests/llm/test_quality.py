"""Tests for the quality classifier: boosted trees, held-out accuracy, and edge cases."""

import random
import zlib

import numpy as np
import pytest

from tallyreel.llm import quality, queries
from tallyreel.llm.boosting import BoostingConfig, fit_forest
from tallyreel.llm.text_statistics import text_statistics
from tests.llm.helpers import read_rows, random_text, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_trees_learn_interaction_and_vectorized_traversal_matches_reference():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0.6)).astype(float)
    forest = fit_forest(x[:2000], y[:2000], BoostingConfig(n_trees=30))
    assert ((forest.probabilities(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97

    def predict_row(row):
        logit = forest.base
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            logit += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-logit))

    assert forest.probabilities(x[:50]) == pytest.approx(
        [predict_row(row) for row in x[:50]]
    )


def test_text_statistics_match_known_values():
    stats = text_statistics("Go go go!\nGo go go!\nÉ | 7")
    assert (stats.capitals, stats.digits, stats.separators) == (3 / 13, 1 / 25, 1 / 9)
    assert (stats.distinct_words, stats.repeated_line_chars) == (6 / 9, 9 / 25)
    assert not any(text_statistics(""))


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    actual = queries.quality_scores(spark, medium_dir).collect()
    assert len(actual) == len(read_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    for label in (0, 1):
        held_out_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.8


def test_handles_edge_cases_and_limits_training_sample_size(
    spark, either_size, monkeypatch
):
    rng, sample_sizes = random.Random(1), []
    rows = [(i, random_text(rng, 40) if i % 2 else "$$$ " * i) for i in range(200)]
    edge_cases = [
        (None, None),
        (None, ""),
        (3, random_text(rng, 200_000)),
        *[rows[1]] * 100,
    ]
    labels = [(i, i % 2) for i in range(400)] + [(None, 1), (5, None), (7, 0)]

    def fit_forest_spy(x, y, config):
        sample_sizes.append(len(y))
        return fit_forest(x, y, config)

    monkeypatch.setattr(quality, "fit_forest", fit_forest_spy)
    docs = table(spark, rows + edge_cases)
    forest = quality.fit_quality(
        docs, table(spark, labels, LABELS_SCHEMA), sample_rows=120
    )
    scores = dict(docs.select("text", quality.quality_score(forest, "text")).collect())
    assert sample_sizes == [120] and scores[None] == scores[""]
    assert all((scores[text] > 0.5) == i % 2 for i, text in rows[1:])


def test_score_defaults_to_half_without_training_labels(spark):
    forest = quality.fit_quality(table(spark, []), table(spark, [], LABELS_SCHEMA))
    score = quality.quality_score(forest, "text")
    assert table(spark, [(1, "words")]).select(score).collect() == [(0.5,)]
    assert table(spark, []).select(score).collect() == []
