"""Fixtures for the shared Spark session and the datasets that every query is tested on."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fnmatch import fnmatch

import pytest

from tallyreel.plans.registry import QUERIES
from tallyreel.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    LINKS_PER_TASK,
    build_session,
)
from tallyreel.sources.files import Location
from tests import datasets

# Force the large-data code paths on small inputs: lower the hot-key threshold, disable broadcasts.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS: "3",
    LINKS_PER_TASK: "6",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Disable AQE coalescing so that even a small table is written as one file per shuffle partition.
MANY_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def pytest_collection_modifyitems(items):
    """Run tests that use ``result`` last, giving their background queries time to finish."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyreel-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@contextmanager
def override_conf(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs):
    """Run a test against the sample, edge-case (skewed and dirty) and empty datasets."""
    return data_dirs[request.param]


def for_queries(*names):
    """Parametrize a test to receive the ``result`` of each named query."""
    return pytest.mark.parametrize("query", names)


@pytest.fixture
def result(query_runs, query, data_dir):
    """Return the query's result on the dataset. Edge-case data runs with ``LARGE_DATA_CONF``."""
    return query_runs[query, data_dir].result()


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, data_dirs):
    """Precompute the selected tests' queries concurrently, as one small query leaves cores idle."""

    def run_query(query, data_dir):
        session = spark.newSession()
        for setting in LARGE_DATA_CONF.items() if data_dir == data_dirs["odd"] else ():
            session.conf.set(*setting)
        result_df = QUERIES[query](session, data_dir)
        result_df.collect()
        return result_df

    cases = [
        test.callspec.params
        for test in request.session.items
        if "result" in test.fixturenames
    ]
    run_keys = dict.fromkeys(
        (case["query"], data_dirs[case["data_dir"]]) for case in cases
    )
    with ThreadPoolExecutor(3) as pool:
        yield {key: pool.submit(run_query, *key) for key in run_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def stop_before_commit(monkeypatch, tmp_path):
    """Inject a one-time failure after a table's data is written but before the given commit."""

    def inject_failure(table: str, version: int) -> None:
        original_create_text = Location.create_text

        def failing_create_text(self, text):
            if fnmatch(self.path, f"{tmp_path}*/{table}/commits/{version:08d}.json"):
                monkeypatch.setattr(Location, "create_text", original_create_text)
                raise InterruptedError("stopped before the commit")
            original_create_text(self, text)

        monkeypatch.setattr(Location, "create_text", failing_create_text)

    return inject_failure
