"""Test that physical plans include the optimizations queries need to scale on a large cluster."""

import re

import pytest

from tallyreel.plans.registry import QUERIES
from tests.comparing import executed_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_rated_movies", "movie_id:bigint,rating:double"),
        ("most_active_users", "user_id:bigint"),
        ("movie_popularity_distribution", "movie_id:bigint"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    plan = executed_plan(QUERIES[name](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


@pytest.mark.parametrize(
    "name", ["first_ratings", "initial_cohorts", "top_rated_by_genre"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(QUERIES[name](spark, sample_dir))
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = executed_plan(QUERIES["rating_sessions"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*GreaterThanOrEqual\(ts,", plan
    )
