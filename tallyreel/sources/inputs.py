"""Read a study's ratings and movies inputs from CSV files with headers or from Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64
from pyspark.sql.types import StructType

from tallyreel.sources import tables
from tallyreel.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    CsvColumn,
    MissingColumnError,
    read_csv,
)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from a CSV file or directory with columns userId, movieId, rating and timestamp.

    A path ending in ``.parquet`` is read as an already typed table.
    """
    return _read(spark, path, RATINGS_CSV, tables.RATINGS_SCHEMA)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movies from a CSV file or directory with columns movieId, title and genres.

    A path ending in ``.parquet`` is read as an already typed table.
    """
    return _read(spark, path, MOVIES_CSV, tables.MOVIES_SCHEMA)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hex digest of the input files' paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def _read(
    spark: SparkSession, path: str, columns: Sequence[CsvColumn], schema: str
) -> DataFrame:
    if not path.rstrip("/").endswith(".parquet"):
        return read_csv(spark, path, columns)
    df = spark.read.parquet(path)
    if missing := [column.name for column in columns if column.name not in df.columns]:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    return df.to(StructType.fromDDL(schema))
