"""Spark session builder and accessors for the library's session configuration."""

import math

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tallyreel.hotKeyRows"
BROADCAST_BYTES = "spark.tallyreel.broadcastBytes"
LINKS_PER_TASK = "spark.tallyreel.linksPerTask"

_ROWS_PER_QUEUED_TASK = 250_000
_MOST_ROWS_PER_TASK = 1_000_000


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every Column dominates planning time in iterative jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative jobs generate more classes per iteration than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split, regardless of relative skew."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def edges_per_task(spark: SparkSession) -> int:
    """Return the edge count at which graph contraction stops and a single task takes over."""
    return int(spark.conf.get(LINKS_PER_TASK, "100000"))


def estimate_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks for a given row count, capped at ``shuffle_partitions``.

    Adaptive query execution does not coalesce partitions after an explicit repartition, so small
    tables get at most one task per core and very small tables get a single task.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows / max(hot_key_rows(spark), 1)
    )
    return min(
        shuffle_partitions(spark),
        math.ceil(max(parallelism, rows / _ROWS_PER_QUEUED_TASK, 1)),
    )


def estimate_memory_bounded_tasks(spark: SparkSession, rows: int) -> int:
    """Return ``estimate_tasks``, increased as needed to limit rows per task for in-memory steps."""
    return max(estimate_tasks(spark, rows), math.ceil(rows / _MOST_ROWS_PER_TASK))


def fits_broadcast(spark: SparkSession, rows: int, bytes_per_row: int) -> bool:
    """Return whether a table's estimated size is below the broadcast threshold."""
    return rows * bytes_per_row < int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))
