"""Tests that store writes are idempotent, order-independent and safe to interrupt."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyreel.maintenance import validation
from tallyreel.maintenance.catalogue_store import CatalogueStore
from tallyreel.maintenance.current_ratings import CurrentRatings
from tallyreel.maintenance.profile_store import ProfileStore
from tallyreel.maintenance.ratings_by_year import RatingsByYear
from tallyreel.plans import loading, stores
from tallyreel.plans.registry import QUERIES, sql_definition
from tallyreel.sources.files import Location
from tallyreel.sources.tables import RATINGS_SCHEMA, read_table, read_tables, table_path
from tallyreel.sources.versioned import (
    COMPACTION_THRESHOLD,
    VersionedTable,
    get_latest_records,
)
from tests.comparing import assert_matches_sql, assert_same_rows, executed_plan
from tests.conftest import MANY_FILES_CONF, override_conf
from tests.datasets import create_df, corrupt_files_without_values

KEY_VALUE_SCHEMA = "key INT, value STRING"


def make_feed(spark, rows):
    """Build a feed with sequential delivery IDs from (batch_no, user, movie, rating, ts) tuples."""
    rows_with_ids = [(delivery_id, *row) for delivery_id, row in enumerate(rows)]
    return create_df(
        spark, rows_with_ids, f"delivery_id BIGINT, batch_no INT, {RATINGS_SCHEMA}"
    )


def test_versioned_table_ignores_uncommitted_and_duplicate_batches(
    spark, tmp_path, stop_before_commit
):
    def open_table():
        return VersionedTable(spark, f"{tmp_path}/pairs", KEY_VALUE_SCHEMA)

    assert open_table().read().count() == 0
    open_table().append(
        "a", create_df(spark, [(1, "old"), (2, "old")], KEY_VALUE_SCHEMA)
    )
    stop_before_commit("pairs", version=1)
    with pytest.raises(InterruptedError):
        open_table().append("b", create_df(spark, [(1, "lost")], KEY_VALUE_SCHEMA))
    assert open_table().read().count() == 2

    for value in ("new", "repeated"):
        open_table().append("b", create_df(spark, [(1, value)], KEY_VALUE_SCHEMA))
    open_table().compact(lambda df: get_latest_records(df, "key"), after=1)
    assert_same_rows(open_table().read().collect(), [(1, "new", 2), (2, "old", 2)])
    assert_same_rows(
        open_table().read(before="b").collect(), [(1, "old", 0), (2, "old", 0)]
    )


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, f"{tmp_path}/commit")
    commit_file.create_text("first")
    with pytest.raises(FileExistsError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first"


@pytest.mark.parametrize(
    ("name", "table", "version"),
    [
        ("ratings_store_by_year", "store", 2),
        ("current_ratings_upsert", "store", 3),
        ("catalogue_upsert", "store", 1),
        ("ratings_validation", "quarantine", 0),
        ("movie_profiles_refresh", "score_counts", 2),
        ("movie_profiles_refresh", "profiles", 3),
    ],
)
def test_store_resumes_after_interruption_and_reruns_idempotently(
    spark, odd_dir, tmp_path, stop_before_commit, name, table, version
):
    stop_before_commit(table, version)
    with pytest.raises(InterruptedError):
        QUERIES[name](spark, odd_dir, f"{tmp_path}/store")
    assert_matches_sql(
        QUERIES[name](spark, odd_dir, f"{tmp_path}/store"),
        sql_definition(name),
        odd_dir,
    )
    files_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(
        QUERIES[name](spark, odd_dir, f"{tmp_path}/store"),
        sql_definition(name),
        odd_dir,
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    "name",
    ["ratings_store_by_year", "current_ratings_upsert", "movie_profiles_refresh"],
)
def test_partially_loaded_batch_is_completed_on_next_run(
    spark, odd_dir, tmp_path, name
):
    partial_dir = str(tmp_path / "early")
    work_dir = str(tmp_path / "store")
    shutil.copytree(
        odd_dir, partial_dir, ignore=shutil.ignore_patterns("rating_feed.parquet")
    )
    feed = pq.read_table(table_path(odd_dir, "rating_feed")).sort_by("batch_no")
    pq.write_table(feed[:-300], table_path(partial_dir, "rating_feed"))
    QUERIES[name](spark, partial_dir, work_dir)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir, work_dir), sql_definition(name), odd_dir
    )


def test_small_merge_does_not_rewrite_or_shuffle_stored_ratings(spark, tmp_path):
    store = CurrentRatings(spark, str(tmp_path))
    store.load_history(
        create_df(
            spark, [(user_id, 10, 3.0, 5) for user_id in range(100)], RATINGS_SCHEMA
        )
    )
    store.merge_feed(make_feed(spark, [(n, n * 10, 10, 4.0, n) for n in range(1, 15)]))
    outcomes = store.with_outcomes()
    counts = Counter(row.outcome for row in outcomes.collect())
    assert counts == {"kept": 95, "updated": 5, "inserted": 5}
    assert store.table.read().count() == 114
    assert "Exchange hashpartitioning" not in executed_plan(outcomes)


def test_profile_refresh_skips_files_of_unaffected_movies(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    with override_conf(spark, MANY_FILES_CONF):
        store.load_history(
            create_df(
                spark,
                [(1, movie_id, 2.0, 5) for movie_id in range(400)],
                RATINGS_SCHEMA,
            )
        )
    for table in ("current_ratings", "score_counts"):
        corrupt_files_without_values(tmp_path / table, "movie_id", [7])
    store.apply_feed(make_feed(spark, [(1, 1, 7, 3.0, 6), (1, 2, 7, 3.0, 6)]))
    assert store.read().filter("movie_id = 7").collect() == [(7, 2, 3.0, 0.0)]


def test_feed_batches_are_order_independent(spark, odd_dir, tmp_path):
    ratings, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    store = ProfileStore(spark, str(tmp_path))
    store.load_history(ratings)
    for batch_numbers in ([3, 9], [1], [0, 1, 2]):
        store.apply_feed(feed.filter(col("batch_no").isin(batch_numbers)))
        store.ratings.compact(max_batches=2)
    assert_matches_sql(store.read(), stores.MOVIE_PROFILES_REFRESH_SQL, odd_dir)
    reopened_store = CurrentRatings(spark, f"{tmp_path}/current_ratings")
    assert_matches_sql(
        reopened_store.with_outcomes(), stores.CURRENT_RATINGS_UPSERT_SQL, odd_dir
    )
    sql_without_outcome = (
        f"SELECT * EXCLUDE outcome FROM ({stores.CURRENT_RATINGS_UPSERT_SQL})"
    )
    assert_matches_sql(reopened_store.read(), sql_without_outcome, odd_dir)


def test_batch_rewrites_only_changed_profiles(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.load_history(
        create_df(
            spark, [(1, 10, 1e18, 5), (2, 10, 3.0, 5), (1, 11, 2.0, 5)], RATINGS_SCHEMA
        )
    )
    update_row = (1, 1, 10, 3.0, 6)
    stale_row = (2, 1, 11, 5.0, 4)
    insert_row = (3, 3, 10, 0.0, 1)
    store.apply_feed(make_feed(spark, [update_row, stale_row, insert_row]))
    commits = store.profiles.commits()[1:]
    rows_per_commit = [
        store.profiles.read_commits([commit]).drop("version").collect()
        for commit in commits
    ]
    assert rows_per_commit == [[(10, 2, 3.0, 0.0)], [], [(10, 3, 2.0, 3**0.5)]]


def test_profiles_remain_correct_after_compaction(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.load_history(create_df(spark, [(0, 10, 1.0, 0)], RATINGS_SCHEMA))
    feed = make_feed(
        spark, [(n, n % 2, 10, float(n), n) for n in range(1, COMPACTION_THRESHOLD + 4)]
    )
    for last_batch_no in (COMPACTION_THRESHOLD + 2, COMPACTION_THRESHOLD + 3):
        store.apply_feed(feed.filter(col("batch_no") <= last_batch_no))
        assert_same_rows(
            store.read().collect(), [(10, 2, last_batch_no - 0.5, 0.5**0.5)]
        )
    assert len(store.profiles.live_commits()) == len(store.counts.live_commits()) == 2


def test_catalogue_updates_are_order_independent(spark, odd_dir, tmp_path):
    movies, updates = read_tables(spark, odd_dir, "movies", "movie_updates")
    store = CatalogueStore(spark, str(tmp_path))
    store.load_history(movies)
    for condition in ("update_id >= 30", "update_id < 30", "update_id < 10"):
        store.merge(condition, updates.filter(condition))
    assert_matches_sql(store.with_outcomes(), stores.CATALOGUE_UPSERT_SQL, odd_dir)


def test_year_filter_prunes_other_partitions(spark, tmp_path):
    store = RatingsByYear(spark, str(tmp_path))
    store.load_history(
        create_df(
            spark, [(1, 1, 4.0, 946684799), (1, 2, 4.0, 946684800)], RATINGS_SCHEMA
        )
    )
    store.append_feed(
        make_feed(spark, [(1, 1, 3, 4.0, 940000000), (1, 1, 4, 4.0, None)])
    )
    for file in tmp_path.rglob("*.parquet"):
        if "year=1999" not in str(file):
            # Corrupt the other partitions so the read fails unless they are pruned.
            file.write_bytes(b"not parquet")
    assert {row.movie_id for row in store.read().filter("year = 1999").collect()} == {
        1,
        3,
    }


def test_validation_reports_status_counts_and_clean_rows_pass_revalidation(
    spark, odd_dir, tmp_path
):
    status_counts = (
        loading.ratings_validation(spark, odd_dir, str(tmp_path))
        .groupBy("status")
        .count()
    )
    store = validation.ValidationStore(spark, str(tmp_path))
    assert dict(store.read("report").collect()) == dict(status_counts.collect())
    revalidated = validation.classify_rows(
        store.read("clean"), read_table(spark, odd_dir, "movies")
    )
    assert revalidated.select("status", "copies").distinct().collect() == [("ok", 1)]
