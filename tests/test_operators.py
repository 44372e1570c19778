"""Test correctness and partition balance of skew-safe joins, windows and rank correlation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    lag,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tallyreel.operators import kendall, ordered
from tallyreel.operators.frames import repeat_rows
from tallyreel.operators.kendall import kendall_tau
from tallyreel.operators.skew import find_hot_keys, join_lookup
from tests import brute_force as brute
from tests.comparing import assert_same_rows
from tests.conftest import LARGE_DATA_CONF, override_conf
from tests.datasets import create_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE 100 + id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS position",
    )


def max_partition_share(df, *keys):
    sizes = df.groupBy(*keys).count()
    return sizes.agg(F.max("count") / F.sum("count")).first()[0]


def test_hot_keys_are_detected_and_salted_into_small_groups(skewed):
    skew_info = find_hot_keys(skewed, "key")
    hot_keys = skewed.filter(skew_info.is_hot).select("key").distinct()
    assert {row.key for row in hot_keys.collect()} == {7, None}
    assert max_partition_share(skew_info.spread(skewed), *skew_info.salted_keys) < 1 / 8


def test_uniform_or_small_tables_have_no_hot_keys(spark, skewed):
    assert not find_hot_keys(spark.range(200_000).selectExpr("id % 10 AS key"), "key")
    assert not find_hot_keys(skewed.limit(900), "key")
    assert not find_hot_keys(skewed.limit(0), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, as_if_huge, skewed, how):
    lookup = create_df(
        spark, [(7, "a"), (7, "b"), (102, "c"), (None, "d")], "key BIGINT, tag STRING"
    )
    salted = join_lookup(skewed, lookup, "key", how)
    native = skewed.join(lookup, "key", how)
    assert salted.exceptAll(native).isEmpty() and native.exceptAll(salted).isEmpty()


def test_join_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        join_lookup(skewed, skewed, "key", "full")


@pytest.mark.parametrize("by", [["key"], []])
def test_skew_safe_windows_match_native_windows(spark, as_if_huge, by):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, 1, 1, 1, i % 40]), i, rng.choice([None, 1.5, -2.0]))
        for i in range(600)
    ]
    df = create_df(spark, rows, "key BIGINT, position BIGINT, amount DOUBLE")
    result = ordered.with_window_measures(
        df,
        by,
        ["position"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("amount"),
        total=ordered.group_sum("amount"),
        before=ordered.lag("position"),
        after=ordered.lead("position"),
    )
    window = Window.partitionBy(*by).orderBy("position")
    expected = df.select(
        "*",
        row_number().over(window),
        F.sum(zeroifnull("amount")).over(window),
        F.sum(zeroifnull("amount")).over(Window.partitionBy(*by)),
        lag("position").over(window),
        lead("position").over(window),
    )
    assert_same_rows(result.collect(), expected.collect())


def test_row_number_distributes_duplicate_rows_across_partitions(skewed):
    numbered = ordered.with_window_measures(
        skewed, ["key"], ["position"], number=ordered.row_number()
    )
    hot_key_df = numbered.withColumn("task", spark_partition_id()).filter("key = 7")
    assert hot_key_df.agg(count_distinct("number"), F.max("number")).first() == (
        30_000,
        30_000,
    )
    assert max_partition_share(hot_key_df, "task") < 0.5


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = create_df(
        spark, [(1, 0), (2, 3), (3, 200_001)], "key BIGINT, copies BIGINT"
    )
    repeated = repeat_rows(counts, "copies").withColumn("task", spark_partition_id())
    assert dict(repeated.groupBy("key").count().collect()) == {2: 3, 3: 200_001}
    assert max_partition_share(repeated, "task") < 0.5


@pytest.mark.parametrize("by", [["name", "number"], []])
def test_kendall_tau_matches_brute_force(spark, either_size, by):
    rng = random.Random(4)
    groups = (
        [("big", 1)] * 12
        + [(None, 2**60)] * 6
        + [(None, 2**60 + 1), ("a", None), ("a", 1)]
    )
    rows = [
        (
            *rng.choice(groups),
            rng.choice([0.5, -0.0, 0.0, rng.random()]),
            rng.randrange(40),
        )
        for _ in range(900)
    ]
    rows += [("flat", 1, float(i), 3) for i in range(5)] + [
        ("one", 1, 1.0, 1),
        ("big", 1, None, 1),
    ]
    points = defaultdict(list)
    for *group, x, y in rows[:-1]:
        points[tuple(group) if by else ()].append((x, y))
    df = create_df(spark, rows, "name STRING, number BIGINT, x DOUBLE, y BIGINT")
    result = kendall_tau(df, "x", "y", by).selectExpr(
        *by, "n", "bigint(concordant)", "bigint(discordant)", "tau_b"
    )
    assert_same_rows(
        result.collect(), [(*g, len(p), *brute.kendall(p)) for g, p in points.items()]
    )


def test_kendall_partitions_grid_exceeding_task_limit(spark, monkeypatch):
    monkeypatch.setattr(kendall, "_GRID_CELLS_PER_TASK", 10)
    rng = random.Random(6)
    points = [(rng.randrange(90), rng.randrange(90)) for _ in range(1500)]
    with override_conf(spark, LARGE_DATA_CONF):
        result = kendall_tau(create_df(spark, points, "x INT, y INT"), "x", "y").first()
    assert (int(result.concordant), int(result.discordant)) == brute.kendall(points)[:2]


@pytest.mark.parametrize("by", [["key"], []])
def test_kendall_pair_counts_can_exceed_int64(spark, by):
    weight = 10**12 + 1
    df = create_df(
        spark,
        [(0, 1, 1, weight), (0, 2, 3, weight), (0, 3, 2, weight)],
        "key INT, x INT, y INT, w BIGINT",
    )
    result = kendall_tau(df, "x", "y", by, weight="w").first()
    assert (result.concordant, result.discordant) == (2 * weight**2, weight**2)
    assert result.tau_b == pytest.approx(1 / 3)
