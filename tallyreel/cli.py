"""The command line: list the named queries, run one, or load CSV files into a data folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyreel.maintenance.current_ratings import CurrentRatings
from tallyreel.plans.registry import QUERIES, QUERY_MODULES
from tallyreel.session import build_session
from tallyreel.sources import csv_files
from tallyreel.sources.tables import table_path
from tallyreel.streaming.csv_ingest import CsvIngest
from tallyreel.streaming.inbox import FileStreamSource

_CSV_TABLES = {"ratings": csv_files.RATINGS_CSV, "movies": csv_files.MOVIES_CSV}
_QUERY_OPTIONS = ("work_dir", "files_per_batch", "poll_seconds")


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyreel").setLevel(logging.INFO)
    args.action(args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyreel", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="describe the named queries").set_defaults(
        action=_list
    )

    run = commands.add_parser("run", help="run a named query on a data folder")
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--output", help="new folder for the result, instead of printing it"
    )
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument(
        "--work-dir", help="where the query keeps its tables; reuse it to resume"
    )
    run.set_defaults(action=_run)

    load = commands.add_parser(
        "load", help="turn CSV files into a table of a data folder"
    )
    load.add_argument("table", choices=_CSV_TABLES)
    load.add_argument("--csv", required=True, help="file or folder; headers may differ")
    load.add_argument("--data", required=True, help="folder of Parquet tables")
    load.set_defaults(action=_load)

    ingest = commands.add_parser(
        "ingest", help="load each ratings CSV file of a folder once"
    )
    ingest.add_argument("--csv", required=True, help="folder in which files arrive")
    ingest.add_argument(
        "--work-dir", required=True, help="holds the tables; reuse it to resume"
    )
    ingest.set_defaults(action=_ingest)

    compact = commands.add_parser(
        "compact", help="fold merged batches into the current ratings"
    )
    compact.add_argument(
        "--work-dir", required=True, help="that of current_ratings_upsert"
    )
    compact.set_defaults(action=_compact)

    for command in (run, ingest):
        command.add_argument(
            "--files-per-batch", type=int, help="streams: files in a micro-batch"
        )
        command.add_argument(
            "--poll-seconds", type=int, help="streams: keep watching for files"
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    for module in QUERY_MODULES:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name, query in QUERIES.items():
            if inspect.getmodule(query) is module:
                print(f"  {name:34}{query.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    query = QUERIES[args.query]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    try:
        inspect.signature(query).bind_partial(**options)
    except TypeError as error:
        raise SystemExit(f"{args.query} {error}") from None
    result = query(build_session(args.query), args.data, **options)
    if args.output:
        result.write.save(args.output, args.format, header=True, escape='"')
    else:
        result.show(truncate=60)


def _load(args: argparse.Namespace) -> None:
    lines = csv_files.read_lines(build_session(f"load_{args.table}"), args.csv)
    parsed = csv_files.parse_lines(lines, _CSV_TABLES[args.table]).drop("line_text")
    if args.table == "movies":
        parsed = csv_files.deduplicate_movies(parsed)
    parsed.write.parquet(table_path(args.data, args.table))


def _ingest(args: argparse.Namespace) -> None:
    ingest = CsvIngest(build_session("ingest"), args.work_dir)
    ingest.run(FileStreamSource(args.csv, args.files_per_batch, args.poll_seconds))
    ingest.summary().show(truncate=False)


def _compact(args: argparse.Namespace) -> None:
    CurrentRatings(build_session("compact"), args.work_dir).compact(max_batches=1)
