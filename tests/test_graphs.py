"""Test bipartite cores, connected components and association rules against plain Python."""

import random

import pytest

from tallyreel.models.rules import mine_association_rules
from tallyreel.operators import itemsets
from tallyreel.operators.graph import bipartite_core, min_reachable_nodes
from tallyreel.session import LINKS_PER_TASK
from tallyreel.sources.tables import RATINGS_SCHEMA
from tests import brute_force as brute
from tests.comparing import assert_same_rows
from tests.conftest import override_conf
from tests.datasets import create_df


def test_bipartite_core_prunes_nodes_iteratively(spark, either_size):
    cycle = [(a, b) for a in (0, -1) for b in (0, -1)]
    chain = [(i + step, i) for i in range(9) for step in (0, 1)][1:]
    core = bipartite_core(
        create_df(spark, cycle + chain, "a BIGINT, b BIGINT"), {"a": 2, "b": 2}
    )
    assert_same_rows(
        core.collect(), [(side, node, 2) for side in "ab" for node in (0, -1)]
    )


def test_each_long_chain_forms_one_connected_component(spark, either_size):
    nodes = random.Random(1).sample(range(10**6), 4000)
    edges = list(zip(nodes, nodes[2:]))
    with override_conf(spark, {LINKS_PER_TASK: "200"}):
        labels = dict(
            min_reachable_nodes(create_df(spark, edges, "a BIGINT, b BIGINT")).collect()
        )
    for chain in (nodes[::2], nodes[1::2]):
        assert {labels[node] for node in chain} == {min(chain)}


def test_association_rules_with_large_itemsets_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_OWNERS_PER_BLOCK", 2)
    monkeypatch.setattr(itemsets, "_CANDIDATES_PER_TASK", 2)
    rng = random.Random(8)
    rows = [
        (u, m, rng.choice([3.0, 3.5, 5.0]), 0)
        for u in range(40)
        for m in (-3, 2, 10, 7, 100)
    ]
    rules = mine_association_rules(
        create_df(spark, rows * 2, RATINGS_SCHEMA), min_users=5
    ).collect()
    assert any(row.liked_ids.count(",") > 1 for row in rules)
    assert_same_rows(rules, brute.association_rules(rows, 5))
