"""Read CSV files by column name. Column order and header formatting may differ between files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    struct,
    transform,
    trim,
    xxhash64,
)

from tallyreel.functions.csv_text import (
    parse_decimal,
    parse_integer,
    parse_text,
    split_fields,
    unquote,
)
from tallyreel.operators.frames import union_all
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BYTES_PER_FILE_ROW = 256


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition: header name, output column name and value parser."""

    header: str
    name: str
    parse: Callable[[Column], Column]


RATINGS_CSV = (
    CsvColumn("userId", "user_id", parse_integer),
    CsvColumn("movieId", "movie_id", parse_integer),
    CsvColumn("rating", "rating", parse_decimal),
    CsvColumn("timestamp", "ts", parse_integer),
)
MOVIES_CSV = (
    CsvColumn("movieId", "movie_id", parse_integer),
    CsvColumn("title", "title", parse_text),
    CsvColumn("genres", "genres", parse_text),
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def read_csv(spark: SparkSession, path: str, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse a CSV file or directory into a materialized table with the given columns.

    Values are parsed as in ``parse_lines``, without the cost of numbering the lines. Raises
    ``MissingColumnError`` if any header is missing a column.
    """
    lines = with_source_metadata(spark.read.text(path))
    first_line = min_by(struct("file_id", "line_text"), "position")
    headers = materialize(
        lines.filter("block = 0")
        .withColumn("position", monotonically_increasing_id())
        .groupBy(xxhash64("file_id"))
        .agg(first_line.alias("first"))
        .select(
            "first.file_id",
            xxhash64("first.line_text").alias("header"),
            "first.line_text",
        )
        .transform(_with_column_indexes, columns)
    )
    _require_columns(headers, columns)
    parsed_df = materialize(
        _join_file_metadata(lines, headers, ["file_id"])
        .withColumn("is_header", xxhash64("line_text") == col("header"))
        .transform(_parse_records, columns, keep=["is_header"])
    )
    # Headers repeated within a file are kept as all-null rows, like any other malformed line.
    n_repeated_headers = parsed_df.filter("is_header").count() - headers.count()
    return union_all(
        [
            parsed_df.filter("NOT is_header").drop("is_header"),
            spark.range(n_repeated_headers).select(),
        ]
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as (file_id, line_no, line_text); file_id is the file URI."""
    return number_lines(with_source_metadata(spark.read.text(path)))


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each line of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based, per-file line numbers to the output of ``with_source_metadata``.

    Large files are still read in parallel: lines are numbered within each block, then offset by
    the line count of the preceding blocks.
    """
    indexed_lines = materialize(
        lines.withColumn("position", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("block")
    n_preceding = F.sum("lines").over(cumulative_window) - col("lines")
    block_offsets = materialize(
        indexed_lines.groupBy("file_id", "block")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select("file_id", "block", (n_preceding + 1 - col("first")).alias("shift"))
    )
    return _join_file_metadata(
        indexed_lines, block_offsets, ["file_id", "block"]
    ).select("file_id", (col("position") + col("shift")).alias("line_no"), "line_text")


def parse_lines(lines: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse each non-blank line after a file's header, keeping file_id, line_no and line_text.

    No line is rejected: values that are invalid, missing or absent from the header become null.
    """
    headers = materialize(
        _with_column_indexes(lines.filter("line_no = 1").drop("line_no"), columns)
    )
    records = _join_file_metadata(lines.filter("line_no > 1"), headers, ["file_id"])
    return _parse_records(records, columns, keep=["file_id", "line_no", "line_text"])


def write_typed(lines: DataFrame, columns: Sequence[CsvColumn], path: str) -> DataFrame:
    """Write parsed lines, with source file and line number, to a new Parquet table and return it."""
    parsed_df = parse_lines(lines, columns).drop("line_text")
    parsed_df.write.parquet(path)
    return lines.sparkSession.read.schema(parsed_df.schema).parquet(path)


def deduplicate_movies(parsed_df: DataFrame) -> DataFrame:
    """Drop rows with a null movie ID and keep the last record per ID, by file and line number."""
    last_record = F.max(struct("file_id", "line_no", "title", "genres"))
    return (
        parsed_df.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(last_record.alias("last"))
        .select("movie_id", "last.title", "last.genres")
    )


def _with_column_indexes(headers: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Replace ``line_text`` with each column's first index in the header, or null if absent."""
    header = ltrim("line_text", lit(_BYTE_ORDER_MARK))
    trim_chars = lit(" " + _BYTE_ORDER_MARK)
    names = transform(
        split_fields(header), lambda f: lower(trim(unquote(f), trim_chars))
    )

    def find_index(column: CsvColumn) -> Column:
        position = nullifzero(array_position("names", column.header.lower()))
        return (position.cast("int") - 1).alias(column.name)

    indexed_df = headers.withColumn("names", names).select(
        "*", *[find_index(column) for column in columns]
    )
    return indexed_df.drop("line_text", "names")


def _parse_records(
    records: DataFrame, columns: Sequence[CsvColumn], keep: list[str]
) -> DataFrame:
    """Replace the column indexes of each non-blank line with the parsed field values."""
    return (
        records.filter(trim("line_text") != "")
        .withColumn("fields", split_fields(col("line_text")))
        .select(*keep, *[unquote(get("fields", c.name)).alias(c.name) for c in columns])
        .select(*keep, *[c.parse(col(c.name)).alias(c.name) for c in columns])
    )


def _require_columns(headers: DataFrame, columns: Sequence[CsvColumn]) -> None:
    invalid_header = headers.filter(
        " OR ".join(f"{column.name} IS NULL" for column in columns)
    ).first()
    if invalid_header:
        missing = ", ".join(
            column.header for column in columns if invalid_header[column.name] is None
        )
        raise MissingColumnError(f"{invalid_header.file_id} has no column {missing}")


def _join_file_metadata(
    lines: DataFrame, metadata_df: DataFrame, on: list[str]
) -> DataFrame:
    """Join materialized file or block metadata, avoiding a shuffle unless there are many files."""
    return join_sized_lookup(
        lines, metadata_df, metadata_df.count(), on, "left", _BYTES_PER_FILE_ROW
    )
