"""Command-line interface and table publishing shared by all studies."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyreel.session import build_session
from tallyreel.sources.inputs import fingerprint, read_movies, read_ratings
from tallyreel.sources.versioned import VERSION, VersionedTable

RESULT = "result"
READERS = {"ratings": read_ratings, "movies": read_movies}

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Study:
    """A batch job whose ``compute`` maps ``inputs`` to named tables, with RESULT as the main one.

    ``grouped_by`` is the key the study first groups the ratings by. Studies that run together
    share one cached copy of the ratings per key; the ``user_id`` copy has no timestamp column.
    """

    name: str
    compute: Callable[..., Tables]
    inputs: tuple[str, ...] = ("ratings",)
    grouped_by: str | None = None

    def label(self, fingerprints: Mapping[str, str]) -> str:
        """Build a run label from the fingerprints of this study's inputs."""
        return "-".join(fingerprints[name] for name in self.inputs)

    def is_finished(self, spark: SparkSession, output_dir: str, label: str) -> bool:
        return self._table(spark, output_dir, RESULT).find(label) is not None

    def publish(
        self, inputs: Mapping[str, DataFrame], output_dir: str, label: str
    ) -> None:
        """Write all tables under ``output_dir``, committing RESULT last as the completion marker."""
        tables = self.compute(*[inputs[name] for name in self.inputs])
        for name in sorted(tables, key=lambda name: name == RESULT):
            self._table(tables[name].sparkSession, output_dir, name).replace(
                label, tables[name]
            )

    def read(
        self,
        spark: SparkSession,
        output_dir: str,
        table_name: str = RESULT,
        label: str | None = None,
    ) -> DataFrame:
        """Read a published table for the given run label, or its latest version by default."""
        table = self._table(spark, output_dir, table_name)
        if not (table.find(label) if label else table.commits()):
            raise FileNotFoundError(
                f"{self.name} has published no {table_name} in {output_dir}"
            )
        return (table.read_batch(label) if label else table.read()).drop(VERSION)

    def main(self, argv: Sequence[str] | None = None) -> None:
        """Run from the command line: print the tables, or publish them if ``--output`` is given."""
        parser = argparse.ArgumentParser(
            prog=self.name, description=self.compute.__doc__
        )
        for name in self.inputs:
            parser.add_argument(
                f"--{name}", required=True, help="headed CSV file or folder"
            )
        parser.add_argument(
            "--output", help="folder to publish in, instead of printing"
        )
        args = parser.parse_args(argv)
        spark = build_session(self.name)
        paths = {name: getattr(args, name) for name in self.inputs}
        inputs = {name: READERS[name](spark, path) for name, path in paths.items()}
        if args.output:
            label = self.label(
                {name: fingerprint(spark, path) for name, path in paths.items()}
            )
            self.publish(inputs, args.output, label)
            return
        for name, table in self.compute(*inputs.values()).items():
            print(name)
            table.show(truncate=False)

    def _table(
        self, spark: SparkSession, output_dir: str, table_name: str
    ) -> VersionedTable:
        return VersionedTable(spark, f"{output_dir}/{self.name}/{table_name}")
