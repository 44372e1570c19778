"""Test that queries with a SQL definition match it and avoid cross joins and row-at-a-time UDFs."""

import re

from tallyreel.plans.registry import QUERIES, sql_definition
from tests.comparing import assert_matches_sql, executed_plan
from tests.conftest import for_queries


@for_queries(*filter(sql_definition, QUERIES))
def test_query_matches_sql_definition(query, result, data_dir):
    assert_matches_sql(result, sql_definition(query), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(result)
    )
