"""Tests for curriculum mixing: targets, positions against numerical integration, and edge cases."""

import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tallyreel.llm import mixing, queries
from tests.comparing import assert_same_rows
from tests.llm.helpers import run_at_all_scales, read_rows, table

SOURCE_TEXTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULES_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets, redistributing excess budget until none exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: remaining_budget * w / uncapped_weight
            for s, w in weights.items()
            if s not in capped
        }
        if not (over_cap := [s for s in targets if targets[s] > max_epochs * sizes[s]]):
            return targets | capped
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def test_source_mix_meets_targets_with_contiguous_training_steps(spark, medium_dir):
    docs = read_rows(medium_dir, "documents")
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs:
        sizes[doc["source"]] += count_words(doc["text"])
    targets = compute_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    actual = queries.source_mix(spark, medium_dir).collect()
    source_stats = {
        source: (sizes[source], float(target)) for source, target in targets.items()
    }
    expected = [
        (doc["doc_id"], count_words(doc["text"]), *source_stats[doc["source"]])
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert row.taken == row.size * len(row.steps) <= 2 * row.size
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(r.size for r in actual if r.source == source) / 2
        )
    steps = sorted(step for row in actual for step in row.steps)
    assert steps == list(range(1, len(steps) + 1))


def test_positions_match_inverse_cdf_of_source_schedule(spark):
    schedules = {
        "rises": [0.0, 0.0, 6.0],
        "dips": [2.0, 0.0, 0.0, 1.0],
        None: [9.0, 9.0],
    }
    rows = [
        (i, "w\t" * (i % 7 + 1), source)
        for source in ("rises", "dips")
        for i in range(150)
    ]
    rows += [(None, "a b \x0b c", None)] * 3 + [(1, None, "dips"), (2, " ", "rises")]
    rows += [(3, "one two", "unplanned"), (4, "word " * 300, "unwanted")]

    def build_plan(docs):
        weights = table(
            docs.sparkSession,
            [*schedules.items(), ("unwanted", [0.0] * 2)],
            SCHEDULES_SCHEMA,
        )
        return mixing.plan_mix(
            mixing.document_sizes(docs), weights, budget=1.2, max_epochs=2.5
        )

    sizes, times = Counter(), np.linspace(0, 1, 6001)
    for _, text, source in rows:
        sizes[source] += count_words(text)
    rates = {
        s: np.interp(times, np.linspace(0, 1, len(w)), w) for s, w in schedules.items()
    }
    integrals = {s: np.append(0, np.cumsum(r[1:] + r[:-1])) for s, r in rates.items()}
    targets = compute_capped_targets(
        sizes, {s: integral[-1] for s, integral in integrals.items()}, 1.2, 2.5
    )
    actual, large_data_result = run_at_all_scales(
        spark, build_plan, rows, SOURCE_TEXTS_SCHEMA
    )
    assert_same_rows(actual, large_data_result)
    assert_same_rows(
        [row[:3] for row in actual], [(i, s, count_words(text)) for i, text, s in rows]
    )
    for row in actual:
        assert row.target == pytest.approx(targets.get(row.source, 0))
        midpoints = [
            epoch * sizes[row.source] + row.end - row.size / 2 for epoch in range(3)
        ]
        expected_cdf = [
            midpoint / row.target
            for midpoint in midpoints
            if midpoint < row.target and row.size
        ]
        integral = integrals.get(row.source, times)
        actual_cdf = np.interp(row.positions, times, integral / integral[-1])
        assert actual_cdf == pytest.approx(expected_cdf, abs=1e-6)


def test_word_count_does_not_truncate_long_text(spark):
    docs = table(spark, [(1, "word " * 500_000)])
    assert docs.select(mixing.word_count("text")).collect() == [(500_000,)]


def test_rejects_negative_weight(spark):
    sizes = mixing.document_sizes(table(spark, [(1, "word", "a")], SOURCE_TEXTS_SCHEMA))
    with pytest.raises(SparkRuntimeException, match="weights from 0 up"):
        mixing.plan_mix(sizes, table(spark, [("a", [1.0, -1.0])], SCHEDULES_SCHEMA))
