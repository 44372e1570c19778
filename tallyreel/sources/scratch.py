"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts lineage, and gives the optimizer a true
size to plan joins with.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyreel.sources.files import ManagedDirectory

T = TypeVar("T")

_log = logging.getLogger(__name__)
_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyreel-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's work directory: ``chosen``, or a new path under the shared directory."""
    work_dir = (
        chosen or ManagedDirectory(spark, get_shared_dir(spark), "tallyreel-job").path
    )
    _log.info("The job keeps its tables in %s", work_dir)
    return work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table kept until its scope or the application ends."""
    return _write_scratch(df, _scope.get())[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Required for long-running jobs."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently in the caller's scratch scope to improve utilization."""
    # Each call copies the caller's Spark properties, which threads must not share.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


class IterationCheckpoint:
    """A checkpoint of the DataFrame passed between iterations of a job.

    Each save deletes the previous checkpoint, so at most two copies exist at a time. Checkpoints
    belong to the scratch scope in which the loop began, so each iteration can use its own scope.
    """

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None
        self._scope = _scope.get()

    def save(self, df: DataFrame) -> DataFrame:
        saved_df, scratch_dir = _write_scratch(df, self._scope)
        if self._folder:
            self._folder.remove()
        self._folder = scratch_dir
        return saved_df


def _write_scratch(
    df: DataFrame, scope: list[ManagedDirectory] | None
) -> tuple[DataFrame, ManagedDirectory]:
    spark = df.sparkSession
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), "tallyreel-scratch")
    df.write.parquet(scratch_dir.path)
    if scope is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir.path), scratch_dir
