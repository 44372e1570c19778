"""Synthetic text and DataFrame builders, and test runners for the corpus operators."""

import random
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyreel.session import LINKS_PER_TASK
from tallyreel.sources.scratch import run_concurrently
from tallyreel.sources.tables import table_path
from tests.conftest import LARGE_DATA_CONF

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "id key row line node group size score position block bucket pool kept removed".split()


def to_arrow(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(to_arrow(rows, schema)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_at_all_scales(
    spark: SparkSession,
    operator: Callable[[DataFrame], DataFrame],
    rows: list,
    schema: str = TEXTS_SCHEMA,
) -> list[list]:
    """Return results from the small- and large-data code paths; assert empty input gives no rows."""
    large_data_session = spark.newSession()
    for setting in (LARGE_DATA_CONF | {LINKS_PER_TASK: "40"}).items():
        large_data_session.conf.set(*setting)
    *results, empty_result = run_concurrently(
        spark,
        lambda: operator(table(spark, rows, schema)).collect(),
        lambda: operator(table(large_data_session, rows, schema)).collect(),
        lambda: operator(table(spark, [], schema)).collect(),
    )
    assert empty_result == []
    return results


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def min_reachable_nodes(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
