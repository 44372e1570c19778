"""Test how often the studies shuffle the ratings. All ratings here are synthetic."""

import pytest

from tallyreel import session
from tallyreel.operators.skew import PIECE, find_hot_keys
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.datasets import create_df


@pytest.fixture(params=[0, 300], ids=["even", "blockbuster"])
def paths(request, spark, as_if_huge, monkeypatch, tmp_path):
    """Write ratings and movies to Parquet and return their paths.

    The ratings include duplicates and nulls, and need more tasks than there are shuffle
    partitions. The catalogue covers most of the rated movies.
    """
    monkeypatch.setattr(session, "_MOST_ROWS_PER_TASK", 2000)
    rows = [(n % 397, n % 41, n % 41 % 4 + n % 3 / 2, n * 9999) for n in range(17_000)]
    rows += [
        (n % 150 or None, 3, n % 7 / 2, n % 11 or None)
        for n in range(request.param * 10)
    ]
    rows += [*rows[:9], (None, 1, 2.0, 0), (1, None, 2.0, 0), (1, 1, None, 2**31)]
    catalogue = [(movie, None, None) for movie in (3, *range(35))]
    create_df(spark, rows, RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    create_df(spark, catalogue, MOVIES_SCHEMA).write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    return f"{tmp_path}/ratings.parquet", f"{tmp_path}/movies.parquet"


def expected_cells(ratings):
    rows = [
        row for row in ratings.collect() if None not in row[:3] and row.movie_id < 35
    ]
    rows.sort(key=lambda row: (row.ts is not None, row.ts or 0, row.rating))
    latest = {(row.movie_id, row.user_id): row.rating // 1 for row in rows}
    return [(*cell, value) for cell, value in latest.items()]


def test_only_candidate_hot_keys_are_counted(spark, as_if_huge, monkeypatch):
    # Key 0 is just above the threshold (1/8 of the rows), key 1 exactly at it, and null well above.
    key_expr = "CASE WHEN id < 1001 THEN 0 WHEN id < 2001 THEN 1 WHEN id >= 4000 THEN id END AS key"
    keys_df = spark.range(8000).selectExpr(key_expr)
    group_counts = []
    original_rollup = type(keys_df).rollup

    def rollup_spy(df, *columns):
        if df.sparkSession is spark:
            group_counts.append(df.select(*columns).distinct().count())
        return original_rollup(df, *columns)

    monkeypatch.setattr(type(keys_df), "rollup", rollup_spy)
    skew_info = find_hot_keys(keys_df, "key")
    assert {row.key for row in keys_df.filter(skew_info.is_hot).collect()} == {0, None}
    assert (skew_info.n_rows, skew_info.salts) == (8000, 8)
    assert sum(group_counts) < 400


def test_salting_colocates_user_movie_pairs_and_distributes_null_users(
    spark, as_if_huge
):
    rows = [(user, 1, 3.0, ts) for user in (None, 1, 2) for ts in range(50)]
    ratings = create_df(spark, rows, RATINGS_SCHEMA)
    salted = find_hot_keys(ratings, "movie_id").deal(ratings, "user_id")
    n_salts = dict(
        salted.select("user_id", PIECE).distinct().groupBy("user_id").count().collect()
    )
    assert n_salts[1] == n_salts[2] == 1 and n_salts[None] > 8
