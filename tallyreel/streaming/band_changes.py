"""Emit an event whenever a delivery moves its user into another activity band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from tallyreel.analytics.bands import BAND_LIMITS, assign_band, count_movies_per_user
from tallyreel.analytics.selection import filter_not_null
from tallyreel.maintenance.batches import HISTORY
from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.sources.lookups import filter_by_batch_keys
from tallyreel.sources.scratch import materialize
from tallyreel.sources.versioned import VERSION, VersionedTable
from tallyreel.streaming.inbox import FileStreamSource

_ARRIVAL_TYPE = "STRUCT<arrived_at: TIMESTAMP_NTZ, delivery_id: BIGINT>"
_COUNTS_SCHEMA = f"user_id BIGINT, n_movies BIGINT, last_arrival {_ARRIVAL_TYPE}"
_EVENTS_SCHEMA = "delivery_id BIGINT, user_id BIGINT, n_movies BIGINT, new_band INT"


class OutOfOrderError(RuntimeError):
    """Raised when a delivery precedes one already processed for the same user."""


def band_changes(
    history_df: DataFrame,
    source: FileStreamSource,
    work_dir: str,
    limits: Sequence[int] = BAND_LIMITS,
) -> DataFrame:
    """Append an event when a user's count exceeds a limit. Above the last limit, the band is null.

    Counts are initialized from ``history_df``. Deliveries are ordered by arrival time, then ID.
    Events cannot be retracted, so a batch with out-of-order deliveries is rejected before any of
    it is written, and is rejected again on every restart.
    """
    spark = history_df.sparkSession
    counts_table = VersionedTable(spark, f"{work_dir}/user_counts", _COUNTS_SCHEMA)
    events_table = VersionedTable(spark, f"{work_dir}/band_changes", _EVENTS_SCHEMA)
    counts_table.replace(HISTORY, count_movies_per_user(history_df).orderBy("user_id"))

    def process_batch(label: str, batch_df: DataFrame) -> None:
        arrival_key = struct("arrived_at", "delivery_id")
        batch_counts = materialize(
            batch_df.groupBy("user_id").agg(
                count("*").alias("n_movies"),
                F.min(arrival_key).alias("first_arrival"),
                F.max(arrival_key).alias("last_arrival"),
            )
        )
        stored_counts = filter_by_batch_keys(
            counts_table.read(before=label), batch_counts, ["user_id"]
        )
        previous_counts = materialize(_merge_counts(stored_counts))
        _validate_arrival_order(
            previous_counts, batch_counts.select("user_id", "first_arrival")
        )
        counts_table.append(label, batch_counts.drop("first_arrival"))
        change_events = (
            with_window_measures(
                batch_df, ["user_id"], ["arrived_at", "delivery_id"], turn=row_number()
            )
            # Beyond this row the user has exceeded every limit, regardless of their previous count.
            .filter(col("turn") <= limits[-1] + 1)
            .join(previous_counts, "user_id", "left")
            .withColumn("n_movies", zeroifnull("n_movies") + col("turn"))
            .filter((col("n_movies") - 1).isin(*limits))
            .select("delivery_id", "user_id", "n_movies")
            .withColumn("new_band", assign_band("n_movies", limits))
        )
        events_table.append(label, change_events)
        counts_table.compact(lambda df: _merge_counts(df).orderBy("user_id"))

    source.run(
        filter_not_null(source.read_parquet(spark), "user_id", "movie_id"),
        process_batch,
        work_dir,
    )
    return events_table.read().drop(VERSION)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id").agg(
        F.sum("n_movies").alias("n_movies"), F.max("last_arrival").alias("last_arrival")
    )


def _validate_arrival_order(
    previous_counts: DataFrame, batch_arrivals: DataFrame
) -> None:
    if (
        late_row := previous_counts.join(batch_arrivals, "user_id")
        .filter("first_arrival <= last_arrival")
        .first()
    ):
        raise OutOfOrderError(
            f"Delivery {late_row.first_arrival.delivery_id} came out of arrival order, after delivery "
            f"{late_row.last_arrival.delivery_id} of user {late_row.user_id}. Run the job again in a new "
            "work folder, with all files so far in one batch."
        )
