"""Test CSV ingestion and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyreel.sources import scratch
from tallyreel.sources.csv_files import MissingColumnError, read_lines
from tallyreel.sources.inputs import fingerprint, read_movies, read_ratings
from tallyreel.sources.tables import normalize_ratings
from tests.comparing import assert_same_rows
from tests.conftest import override_conf
from tests.datasets import create_df

SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_each_csv_in_directory_is_parsed_with_its_own_header(
    spark, either_size, tmp_path
):
    # The invalid values and unclosed quote are synthetic test data.
    (tmp_path / "a.csv").write_text(
        'userId,movieId,rating,timestamp\n1,2,3.5,4\n \n5,7.0,N/A,+07\n1,"2'
    )
    (tmp_path / "b.csv").write_text(
        '"RATING",app, movieid ,timestamp,UserID\r\n.5,"a,b",20,40,10\r\n', "utf-8-sig"
    )
    expected = [(1, 2, 3.5, 4), (5, None, None, 7), (None,) * 4, (10, 20, 0.5, 40)]
    assert_same_rows(read_ratings(spark, str(tmp_path)).collect(), expected)


def test_titles_preserve_commas_quotes_and_spaces(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        'movieId,title,genres\n1,"A ""B"", C (1999)",Drama|Comedy\n2, x ,\n'
    )
    expected = [(1, 'A "B", C (1999)', "Drama|Comedy"), (2, " x ", None)]
    assert_same_rows(read_movies(spark, f"{tmp_path}/m.csv").collect(), expected)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    with override_conf(spark, SMALL_BLOCKS_CONF):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000 and all(
        row.line_no == int(row.line_text) for row in lines
    )


def test_only_the_first_header_of_a_split_file_is_dropped(spark, tmp_path):
    csv_text = "timestamp,rating,movieId,userId\n" + "4,3,2,1\n" * 500
    (tmp_path / "joined.csv").write_text(csv_text * 3)
    with override_conf(spark, SMALL_BLOCKS_CONF):
        ratings = read_ratings(spark, str(tmp_path)).collect()
    assert_same_rows(ratings, [(1, 2, 3.0, 4)] * 1500 + [(None,) * 4] * 2)


def test_missing_column_error_includes_column_names(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,score,timestamp\n1,2,3,4\n")
    with pytest.raises(MissingColumnError, match="r.csv has no column rating"):
        read_ratings(spark, f"{tmp_path}/r.csv")
    spark.range(1).toDF("movie_id").write.parquet(f"{tmp_path}/m.parquet")
    with pytest.raises(MissingColumnError, match="no column title, genres"):
        read_movies(spark, f"{tmp_path}/m.parquet")


def test_normalize_ratings_casts_columns_to_ratings_schema(spark):
    raw = create_df(
        spark,
        [("16777217", "x", "4.5", 9)],
        "who STRING, what STRING, stars STRING, at INT",
    )
    ratings = normalize_ratings(raw, "who", "what", "stars", "at")
    assert ratings.collect() == [(16777217, None, 4.5, 9)]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x")
    original = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original
    (tmp_path / "a.csv").write_text("xy")
    assert fingerprint(spark, str(tmp_path)) != original


def is_materialized(df):
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        checkpoint = scratch.IterationCheckpoint()
        first_df = checkpoint.save(outer_df)
        second_df = checkpoint.save(first_df.selectExpr("id + 1 AS id"))
        assert is_materialized(second_df) and not is_materialized(first_df)
    assert is_materialized(outer_df) and not is_materialized(second_df)
    assert spark.conf.get("spark.checkpoint.dir") in outer_df.inputFiles()[0]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
