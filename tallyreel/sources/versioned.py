"""Versioned Parquet tables with exactly-once writes, keyed by batch label.

Each batch is written to its own directory and becomes visible once a small commit file references
it. A failure between the two steps leaves the table unchanged, and rewriting a committed label is
a no-op. Files are never modified or deleted, so no atomic directory rename is needed and all
earlier versions remain readable. A table supports only one writer at a time.

    <table>/commits/<version>.json
    <table>/data/attempt=<id>/version=<version>/part-*.parquet
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, desc, lit, rank
from pyspark.sql.types import StructType

from tallyreel.sources.files import Location

VERSION = "version"
COMPACTION_THRESHOLD = 32


@dataclass(frozen=True)
class Commit:
    """A committed batch. ``folder`` is relative to the table root, or None for an empty batch."""

    version: int
    label: str
    folder: str | None
    replaces_all: bool


class VersionedTable:
    """A Parquet table whose rows are read back with the ``version`` that added them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = (
            StructType.fromDDL(f"{schema}, {VERSION} INT") if schema else None
        )
        self._partition_by = list(partition_by)
        self._commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        while (file := self._commit_file(len(self._commits))).exists():
            self._commits.append(Commit(**json.loads(file.read_text())))
        return list(self._commits)

    def live_commits(self, before: str | None = None) -> list[Commit]:
        """Return the commits in the snapshot: the last full overwrite and all later appends."""
        active_commits: list[Commit] = []
        for commit in self.commits():
            if commit.label == before:
                break
            if commit.replaces_all:
                active_commits.clear()
            active_commits.append(commit)
        return active_commits

    def find(self, label: str) -> Commit | None:
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch labelled ``before``."""
        return self.read_commits(self.live_commits(before))

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self.read_commits(
            [commit for commit in self.commits() if commit.label == label]
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows added by the given commits."""
        paths = [
            f"{self._root.path}/{commit.folder}" for commit in commits if commit.folder
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.option("basePath", f"{self._root.path}/data")
        if self._schema is None:
            return reader.parquet(*paths).drop("attempt")
        return reader.schema(self._schema).parquet(*paths).select(*self._schema.names)

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df`` unless ``label`` is already committed."""
        self._write(label, df, replaces_all=False)

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with ``df`` unless ``label`` is already committed."""
        self._write(label, df, replaces_all=True)

    def append_batches(
        self, labels: Sequence[str], df: DataFrame, label_col: Column
    ) -> None:
        """Append all uncommitted batches in a single pass over ``df``, with one commit per batch.

        ``label_col`` evaluates to each row's batch label.
        """
        committed = {commit.label for commit in self.commits()}
        pending = [label for label in labels if label not in committed]
        if not pending:
            return
        first_version = len(self._commits)
        attempt_path = _new_attempt_path()
        version_col = array_position(lit(pending), label_col) + (first_version - 1)
        versioned_df = df.filter(label_col.isin(pending)).withColumn(
            VERSION, version_col
        )
        self._save(
            versioned_df.select(*self._schema.names),
            attempt_path,
            [VERSION, *self._partition_by],
        )
        for version, label in enumerate(pending, first_version):
            self._commit(
                version,
                label,
                f"{attempt_path}/{VERSION}={version}",
                replaces_all=False,
            )

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        after: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Compact the live commits into one using ``merge_fn`` if there are more than ``after``."""
        active_commits = self.live_commits()
        if len(active_commits) > after:
            self.replace(
                f"compacted-{active_commits[-1].version}",
                merge_fn(self.read_commits(active_commits)),
            )

    def _write(self, label: str, df: DataFrame, replaces_all: bool) -> None:
        if self.find(label):
            return
        version = len(self._commits)
        batch_dir = f"{_new_attempt_path()}/{VERSION}={version}"
        self._save(df.drop(VERSION), batch_dir, self._partition_by)
        self._commit(version, label, batch_dir, replaces_all)

    def _save(self, df: DataFrame, relative_dir: str, partition_by: list[str]) -> None:
        if partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(f"{self._root.path}/{relative_dir}")

    def _commit(
        self, version: int, label: str, batch_dir: str, replaces_all: bool
    ) -> None:
        written_dir = batch_dir if (self._root / batch_dir).exists() else None
        commit = Commit(version, label, written_dir, replaces_all)
        self._commit_file(version).create_text(json.dumps(asdict(commit)))
        self._commits.append(commit)

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:08d}.json"


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return each key's rows from the latest version containing it (a merge-on-read upsert)."""
    latest_first = Window.partitionBy(*keys).orderBy(desc(VERSION))
    return (
        df.withColumn("age", rank().over(latest_first))
        .filter("age = 1")
        .drop("age", VERSION)
    )


def _new_attempt_path() -> str:
    return f"data/attempt=a{uuid.uuid4().hex}"
