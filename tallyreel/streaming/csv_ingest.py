"""Ingest ratings CSV files exactly once as they arrive, quarantining invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    regexp_extract,
    regexp_replace,
    when,
    zeroifnull,
)

from tallyreel.operators.frames import union_all
from tallyreel.sources.csv_files import (
    RATINGS_CSV,
    number_lines,
    parse_lines,
    with_source_metadata,
)
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from tallyreel.sources.versioned import VersionedTable
from tallyreel.streaming.inbox import FileStreamSource

_SOURCE_METADATA_SCHEMA = "source_file STRING, line_no BIGINT"
_CHUNK_OFFSET_PATTERN = r"/skipped_lines=([0-9]{1,18})/[^/]*$"


class CsvIngest:
    """Ingest each CSV file using its own header. A line is valid if all four values parse.

    A producer may split a large file into chunks that repeat its header, writing each one to a
    ``<file>/skipped_lines=<n>`` directory. Rows are then stored with the original file path and
    line numbers.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark = spark
        self._work_dir = work_dir
        self.ratings = VersionedTable(
            spark, f"{work_dir}/ratings", f"{_SOURCE_METADATA_SCHEMA}, {RATINGS_SCHEMA}"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{work_dir}/quarantine",
            f"{_SOURCE_METADATA_SCHEMA}, line_text STRING",
        )

    def run(self, source: FileStreamSource) -> None:
        source.run(
            with_source_metadata(source.read_text(self._spark)),
            self._load,
            self._work_dir,
        )

    def summary(self, group_by: Column | str = "source_file") -> DataFrame:
        """Return valid/invalid counts and valid rows' mean rating and max timestamp per group."""
        return (
            union_all(
                [self.ratings.read(), self.quarantine.read().select("source_file")]
            )
            .groupBy(group_by)
            .agg(
                count("rating").alias("n_good"),
                count_if(col("rating").isNull()).alias("n_bad"),
                avg("rating").alias("mean_rating"),
                F.max("ts").alias("max_ts"),
            )
        )

    def _load(self, label: str, batch_df: DataFrame) -> None:
        is_invalid = expr(" OR ".join(f"{name} IS NULL" for name in RATING_COLUMNS))
        line_offset = zeroifnull(
            regexp_extract("file_id", _CHUNK_OFFSET_PATTERN, 1).try_cast("bigint")
        )
        parsed_df = materialize(
            parse_lines(number_lines(batch_df), RATINGS_CSV)
            .withColumn(
                "source_file", regexp_replace("file_id", _CHUNK_OFFSET_PATTERN, "")
            )
            .withColumn("line_no", col("line_no") + line_offset)
            .drop("file_id")
            .withColumn("line_text", when(is_invalid, col("line_text")))
        )
        self.ratings.append(label, parsed_df.filter(~is_invalid).drop("line_text"))
        self.quarantine.append(
            label, parsed_df.filter(is_invalid).drop(*RATING_COLUMNS)
        )
