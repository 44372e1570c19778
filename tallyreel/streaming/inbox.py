"""File source and trigger configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyreel.sources.files import Location
from tallyreel.sources.scratch import materialize, scratch_scope
from tallyreel.sources.tables import RATING_FEED_SCHEMA

BatchHandler = Callable[[str, DataFrame], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads an input directory or a single file.

    Files are processed oldest first, ``files_per_batch`` at a time, or all at once if unset. The
    query stops after processing the available files unless ``poll_seconds`` is set.
    """

    path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read_parquet(
        self, spark: SparkSession, schema: str = RATING_FEED_SCHEMA
    ) -> DataFrame:
        return self._reader(spark).schema(schema).parquet(self._source(spark))

    def read_text(self, spark: SparkSession) -> DataFrame:
        return (
            self._reader(spark)
            .option("recursiveFileLookup", True)
            .text(self._source(spark))
        )

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        work_dir: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes ``handler`` each micro-batch and a label stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Evaluating an aggregated batch updates the state store. Materialize it so this
                # happens exactly once, even on a replay where the handler has nothing to write.
                handler(
                    f"batch-{batch_id}",
                    batch_df if mode == "append" else materialize(batch_df),
                )

        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .foreachBatch(process_batch)
        )
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()

    def run(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        work_dir: str,
        mode: str = "append",
    ) -> None:
        """Start the streaming query and wait for it to terminate."""
        self.start(stream_df, handler, work_dir, mode).awaitTermination()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def _source(self, spark: SparkSession) -> str:
        # Spark's file stream source accepts a single file only as a glob pattern.
        if Location(spark, self.path).is_file():
            return f"{self.path[:-1]}[{self.path[-1]}]"
        return self.path
