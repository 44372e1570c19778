"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyreel.plans import streams
from tallyreel.plans.registry import QUERIES, sql_definition
from tallyreel.sources.tables import (
    MOVIES_SCHEMA,
    RATING_FEED_SCHEMA,
    RATINGS_SCHEMA,
    table_path,
)
from tallyreel.sources.versioned import VersionedTable
from tallyreel.streaming.csv_ingest import CsvIngest
from tallyreel.streaming.inbox import FileStreamSource
from tallyreel.streaming.totals import live_top_rated
from tests import brute_force as brute
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import MANY_FILES_CONF, override_conf
from tests.datasets import DAY, EPOCH, to_arrow, create_df, corrupt_files_without_values


def append_file(data_dir, rows, table="rating_feed"):
    """Atomically add a Parquet file to a table, with a later mtime than its existing files."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / ".arriving"
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (time.time(), time.time() - 100 + file_index))
    staging_path.rename(table_dir / f"{file_index}.parquet")


def make_feed_rows(*events):
    """Build an Arrow feed table from (arrival day in July 2023, days late, movie ID) tuples."""
    rows = []
    for day, days_late, movie_id in events:
        arrived_at = datetime(2023, 7, day, 12)
        ts = int((arrived_at - EPOCH).total_seconds()) - days_late * DAY
        rows.append((day * 100 + len(rows), 1, arrived_at, 1, movie_id, 4.0, ts))
    return to_arrow(rows, RATING_FEED_SCHEMA)


def test_polling_stream_processes_new_files_with_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    output_table = VersionedTable(spark, f"{tmp_path}/work/ratings")

    def wait_for_commit(label):
        deadline = time.monotonic() + 120
        while not output_table.find(label):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    append_file(tmp_path, make_feed_rows((1, 0, 10)))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_distinct_ratings,
            session,
            tmp_path,
            f"{tmp_path}/work",
            poll_seconds=1,
        )
        try:
            wait_for_commit("batch-0")
            append_file(tmp_path, make_feed_rows((3, 2, 10), (3, 0, 11)))
            wait_for_commit("batch-1")
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result().select("delivery_id").collect(), [(100,), (301,)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "work/checkpoint/offsets/0").read_text()
    )
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_daily_scores_and_excluded_rows_account_for_every_delivery(
    spark, odd_dir, tmp_path
):
    scores = streams.stream_daily_movie_scores(spark, odd_dir, str(tmp_path))
    excluded_rows = VersionedTable(spark, f"{tmp_path}/set_aside").read()
    aggregated_count = sum(row.n_ratings for row in scores.collect())
    assert [(aggregated_count + excluded_rows.count(),)] == brute.rows(
        odd_dir, "SELECT count(*) FROM rating_feed"
    )


def write_reversed_feed(source_dir, target_dir):
    """Copy the dataset, splitting its feed into three files in reverse arrival order."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns("rating_feed.parquet")
    )
    feed = pq.read_table(table_path(source_dir, "rating_feed")).sort_by("arrived_at")
    for chunk in (feed[1800:], feed[1200:1800], feed[:1200]):
        append_file(target_dir, chunk)


@pytest.mark.parametrize(
    "name", ["stream_daily_movie_scores", "stream_distinct_ratings"]
)
def test_out_of_order_files_match_batch_result(spark, odd_dir, tmp_path, name):
    data_dir = str(tmp_path / "data")
    write_reversed_feed(odd_dir, data_dir)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, files_per_batch=1),
        sql_definition(name),
        data_dir,
    )


def test_band_changes_reject_out_of_order_file_before_commit(spark, odd_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    write_reversed_feed(odd_dir, data_dir)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of arrival order"):
            streams.stream_band_changes(spark, data_dir, work_dir, files_per_batch=1)
        for table in ("user_counts", "band_changes"):
            assert (
                VersionedTable(spark, f"{work_dir}/{table}").commits()[-1].label
                == "batch-0"
            )


def test_daily_scores_do_not_use_state_store(spark, tmp_path):
    append_file(tmp_path, make_feed_rows((1, 0, 10), (2, 0, 11)))
    assert (
        streams.stream_daily_movie_scores(spark, tmp_path, f"{tmp_path}/work").count()
        == 2
    )
    assert not (tmp_path / "work/checkpoint/state").exists()


def test_top_rated_scans_all_aggregates_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    rows = [(1, movie_id, 4.99 - movie_id / 1000, 0) for movie_id in range(200)] * 20
    history = create_df(spark, rows, RATINGS_SCHEMA)
    movies = create_df(spark, [], MOVIES_SCHEMA)

    def run_top_rated(work_subdir):
        source = FileStreamSource(
            table_path(tmp_path, "rating_feed"), files_per_batch=1
        )
        ranking = live_top_rated(
            history, movies, source, f"{tmp_path}/{work_subdir}", reserve=12
        )
        return [row.movie_id for row in ranking.orderBy("place").collect()]

    append_file(tmp_path, make_feed_rows((1, 0, 0)))
    with override_conf(spark, MANY_FILES_CONF):
        assert run_top_rated("work") == list(range(1, 11))
    shutil.copytree(tmp_path / "work", tmp_path / "spoiled")
    corrupt_files_without_values(tmp_path / "spoiled/tallies", "movie_id", [1])
    append_file(tmp_path, make_feed_rows((2, 0, 1)))
    assert run_top_rated("spoiled") == list(range(2, 12))
    append_file(tmp_path, make_feed_rows((3, 0, 2)))
    assert run_top_rated("work") == list(range(3, 13))


def test_trending_skips_aggregate_files_of_unaffected_days(spark, tmp_path):
    append_file(
        tmp_path, make_feed_rows(*[(1, days_late, 10) for days_late in range(400)])
    )
    with override_conf(spark, MANY_FILES_CONF):
        streams.stream_trending_movies(spark, tmp_path, f"{tmp_path}/work")
    end_day = (datetime(2023, 7, 1) - EPOCH).days
    corrupt_files_without_values(
        tmp_path / "work/day_tallies", "day", range(end_day - 6, end_day + 1)
    )
    append_file(tmp_path, make_feed_rows((2, 1, 10)))
    trending = streams.stream_trending_movies(spark, tmp_path, f"{tmp_path}/work")
    assert trending.filter("last_date = DATE '2023-07-01'").first().n_ratings == 8


def test_trending_rewrites_only_affected_windows(spark, tmp_path):
    append_file(tmp_path, make_feed_rows((1, 0, 10), (20, 0, 10)))
    append_file(tmp_path, make_feed_rows((30, 28, 11)))
    streams.stream_trending_movies(
        spark, tmp_path, f"{tmp_path}/work", files_per_batch=1
    )
    second_batch = (
        VersionedTable(spark, f"{tmp_path}/work/trending")
        .read_batch("batch-1")
        .collect()
    )
    expected = [(day, 10) for day in range(2, 8)] + [(day, 11) for day in range(2, 9)]
    assert_same_rows(
        [(row.last_date.day, row.movie_id) for row in second_batch], expected
    )


def test_csv_ingest_loads_each_file_exactly_once(spark, tmp_path, stop_before_commit):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "a.csv").write_text(
        'userId,movieId,rating,timestamp\n1,2,4.0,10\n\n1,"2,3,4\n1,2,3,11\n'
    )
    stop_before_commit("quarantine", version=0)
    with pytest.raises(StreamingQueryException):
        CsvIngest(spark, f"{tmp_path}/work").run(FileStreamSource(str(input_dir)))

    (input_dir / "b.csv").write_text(
        "Timestamp,Rating,MovieID,UserID\r\n20,NaN,2,1\r\n"
    )
    ingest = CsvIngest(spark, f"{tmp_path}/work")
    for _ in range(2):
        ingest.run(FileStreamSource(str(input_dir)))
    summary = [(Path(row[0]).name, *row[1:]) for row in ingest.summary().collect()]
    assert_same_rows(summary, [("a.csv", 2, 1, 3.5, 11), ("b.csv", 0, 1, None, None)])
    quarantined = ingest.quarantine.read().select("line_no", "line_text").collect()
    assert_same_rows(quarantined, [(4, '1,"2,3,4'), (2, "20,NaN,2,1")])
