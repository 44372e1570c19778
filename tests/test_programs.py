"""Test the studies and CLI end to end, from CSV input to published tables."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tallyreel import cli
from tallyreel.plans import rankings, studies
from tallyreel.plans.registry import QUERIES, sql_definition
from tallyreel.sources.csv_files import MissingColumnError
from tallyreel.studies import run_all, top_rated
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb

STUDIES = {study.name: study for study in run_all.STUDIES}

# Each entry is (study, side table, reference query, columns to select from the query's SQL).
SIDE_TABLES = [
    (
        "movie_popularity_distribution",
        "most_rated",
        "most_rated_movies",
        "* EXCLUDE title",
    ),
    ("user_activity_distribution", "most_active", "most_active_users", "*"),
    (
        "movie_score_distribution",
        "mean_ratings",
        "movie_profiles",
        "movie_id, mean_rating",
    ),
    (
        "user_score_distribution",
        "mean_ratings",
        "user_profiles",
        "user_id, mean_rating",
    ),
    ("activity_band_study", "bands", "band_mean_rating", "*"),
]


@pytest.fixture
def csv_files(sample_dir, tmp_path):
    """Export the sample ratings and movies as CSV files with headers and return their paths."""
    conn = connect_duckdb(sample_dir)
    paths = f"{tmp_path}/ratings.csv", f"{tmp_path}/movies.csv"
    columns = "ts AS timestamp, user_id AS userId, movie_id AS movieId, rating"
    conn.sql(f"SELECT {columns} FROM ratings").to_csv(paths[0])
    conn.sql("SELECT movie_id AS movieId, title, genres FROM movies").to_csv(paths[1])
    return paths


def test_full_run_resumes_and_publishes_every_study(
    spark, sample_dir, csv_files, tmp_path, stop_before_commit
):
    output = tmp_path / "out"
    stop_before_commit("top_rated_movies/result", version=0)
    with pytest.raises(InterruptedError):
        run_all.run_studies(spark, *csv_files, str(output))
    with pytest.raises(FileNotFoundError):
        top_rated.STUDY.read(spark, str(output))

    existing_paths = set(output.rglob("*"))
    counts = dict(run_all.run_studies(spark, *csv_files, str(output)).collect())
    new_paths = set(output.rglob("*")) - existing_paths
    assert {path.relative_to(output).parts[0] for path in new_paths} == {
        "top_rated_movies"
    }
    assert len(counts) == 9
    for name, study in STUDIES.items():
        expected = QUERIES[name](spark, sample_dir).collect()
        assert counts[name] == len(expected)
        assert_same_rows(study.read(spark, str(output)).collect(), expected, 1e-6)
    for name, table, query, columns in SIDE_TABLES:
        sql = f"SELECT {columns} FROM ({sql_definition(query)})"
        assert_matches_sql(
            STUDIES[name].read(spark, str(output), table), sql, sample_dir
        )


def test_full_run_reports_row_counts_for_empty_input(spark, empty_dir):
    counts = dict(studies.full_study_run(spark, empty_dir).collect())
    assert sorted(counts.values()) == [0, 0, 0, 0, 0, 1, 2, 200, 2000]


def test_study_is_recomputed_when_input_changes(spark, csv_files, tmp_path):
    output = f"{tmp_path}/out"
    top_rated.STUDY.main(["--ratings", csv_files[0], "--output", output])
    with open(csv_files[0], "a") as ratings_file:
        ratings_file.write("1,1,424242,5.0\n" * 20)
    run_all.run_studies(spark, *csv_files, output, studies=[top_rated.STUDY])
    assert (
        top_rated.STUDY.read(spark, output).filter("place = 1").first().movie_id
        == 424242
    )


def test_nothing_is_published_if_a_column_is_missing(spark, csv_files, tmp_path):
    Path(csv_files[1]).write_text("id,title,genres\n1,a,b\n")
    with pytest.raises(MissingColumnError, match="movieId"):
        run_all.main(
            [
                "--ratings",
                csv_files[0],
                "--movies",
                csv_files[1],
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_study_runs_as_script_without_package_installed_on_workers(csv_files, tmp_path):
    launcher = (
        f"import runpy, sys; sys.path.append({str(Path(cli.__file__).parents[1])!r}); "
        "runpy.run_module('tallyreel.studies.activity_bands', run_name='__main__')"
    )
    conf_args = (
        f"--conf spark.sql.shuffle.partitions=4 --conf spark.checkpoint.dir={tmp_path}"
    )
    process = subprocess.run(
        [sys.executable, "-c", launcher, "--ratings", csv_files[0]],
        cwd=tmp_path,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell", "PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "|point|" in process.stdout and "500 < n <= 1000" in process.stdout


def test_cli_loads_csv_and_runs_query(spark, sample_dir, csv_files, tmp_path):
    data = f"{tmp_path}/data"
    output = f"{tmp_path}/out"
    header, *lines = Path(csv_files[1]).read_text().splitlines()
    Path(csv_files[1]).write_text(
        "\n".join([header, "7,Superseded,", ",No id,", *lines])
    )
    for table, path in zip(("ratings", "movies"), csv_files):
        cli.main(["load", table, "--csv", path, "--data", data])
    cli.main(["run", "most_rated_movies", "--data", data, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), rankings.MOST_RATED_MOVIES_SQL, sample_dir
    )


def test_cli_lists_all_queries_and_rejects_unsupported_options(capsys):
    cli.main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit, match="poll_seconds"):
        cli.main(["run", "movie_profiles", "--data", "unused", "--poll-seconds", "5"])
