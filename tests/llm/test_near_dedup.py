"""Tests for near-duplicate grouping against brute-force comparison of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyreel.llm import near_dedup, queries
from tallyreel.llm.odd_sketch import SimilarityConfig, hamming_distances
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    run_at_all_scales,
    read_rows,
    random_text,
    min_reachable_nodes,
    table,
)


def expected_groups(rows, shingle_size):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    component_ids = min_reachable_nodes(
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * (n_shared := len(x & y)) >= 80 * (len(x) + len(y) - n_shared)
    )
    assignments = [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]
    return [
        (doc_id, size, component, component == doc_id)
        for doc_id, size, component in assignments
    ]


def perturb_text(rng, text, n_changes):
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("jaccard", [0.8, 0.9, 0.98])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(jaccard):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    distances = []
    for _ in range(100):
        union = rng.integers(2**64, size=1000, dtype=np.uint64)
        n_exclusive = round(500 * (1 - jaccard))
        (bands_a, sketch_a), (bands_b, sketch_b) = map(
            config.summarise, (union[n_exclusive:], union[:-n_exclusive])
        )
        assert (bands_a == bands_b).any()
        distances.append(hamming_distances(sketch_a, sketch_b[None])[0])
    assert max(distances) <= config.max_differing_bits
    errors = np.abs(config.estimate(np.array(distances)) - jaccard)
    assert errors.mean() < (1 - jaccard) ** 0.5 / 20


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_same_rows(
        queries.document_groups(spark, sample_dir).collect(), expected_groups(rows, 4)
    )


def test_handles_borderline_groups_chains_and_edge_cases_with_small_tiles(spark):
    rng = random.Random(1)
    original = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    long_text = random_text(rng, 50_000)
    for _ in range(25):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts = [perturb_text(rng, original, rng.randint(1, 5)) for _ in range(120)] + chain
    texts += [chain[0].upper()] * 60 + [
        long_text,
        perturb_text(rng, long_text, 100),
        long_text[:9000],
    ]
    texts += [None, "", " \n", "One two", "one\x0bTWO ", "one", "É", "é", "a b", "a b"]
    # Sharing 4 of 5 shingles meets the 80% threshold exactly; 3 of 4 falls below it.
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "q r s t u v w x",
        "q r s t u v w",
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    rows += [
        rows[0],
        (None, original),
        (None, None),
        (rows[1][0], "another text, same id"),
    ]

    def find_duplicates(docs):
        return near_dedup.near_duplicate_groups(
            docs, tile_sketches=16, tile_shingles=10_000
        )

    for actual in run_at_all_scales(spark, find_duplicates, rows):
        assert_same_rows(actual, expected_groups(rows, 5))


def test_large_near_duplicate_group_needs_at_most_one_comparison_per_document(
    spark, monkeypatch
):
    rng = random.Random(2)
    comparison_counts = []
    original_confirm = near_dedup._NearDuplicateSearch.confirm
    original = random_text(rng, 200)

    def confirm_spy(search, candidates):
        comparison_counts.append(
            candidates.selectExpr("sum(size(partners))").first()[0] or 0
        )
        return original_confirm(search, candidates)

    monkeypatch.setattr(near_dedup._NearDuplicateSearch, "confirm", confirm_spy)
    rows = [(i, perturb_text(rng, original, 1)) for i in range(1000)]
    deduplicated = near_dedup.drop_near_duplicates(
        table(spark, rows + rows[:1])
    ).collect()
    assert [(row.doc_id, row.text, row.kept) for row in deduplicated] == [
        (*rows[0], "extra")
    ]
    assert sum(comparison_counts) < 1000
