"""Tests for Python worker memory usage on executors, using synthetic documents."""

import os
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyreel.llm import language
from tallyreel.llm.batches import map_rows
from tests.llm.helpers import random_text
from tests.llm.test_pipeline import write_documents

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1 << 20


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory):
    """Write about 6 MB of text to a single file so that one task reads it all."""
    rng = random.Random(0)
    rows = [
        (i, random_text(rng, 200) * 50, "aa" if i < 5 else None, "a")
        for i in range(120)
    ]
    return write_documents(tmp_path_factory.mktemp("memory") / "long", rows)


@pytest.mark.parametrize("name", ["language_id", "near_dedup", "packing"])
def test_stage_limits_arrow_batch_size(spark, long_texts, monkeypatch, name):
    session = spark.newSession()
    docs = session.read.parquet(f"{long_texts}/documents.parquet")
    n_bytes, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(docs).mapInArrow
    arrow_udf = F.arrow_udf

    def record_batch_size(batch):
        n_bytes.add(batch.nbytes)
        n_oversized.add(batch.nbytes > 2 * MB)
        return batch

    def map_in_arrow_spy(df, func, schema):
        if df.sparkSession is not session:
            return map_in_arrow(df, func, schema)
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    def arrow_udf_spy(func, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            return func(record_batch_size(texts))

        return arrow_udf(wrapper, return_type)

    # Queries from other tests run concurrently and must not be measured.
    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(
        language, "F", SimpleNamespace(**vars(F) | {"arrow_udf": arrow_udf_spy})
    )
    assert dict(corpus_pipeline.STAGES)[name](session, docs, long_texts).count() > 0
    assert n_bytes.value > 6 * MB
    assert n_oversized.value == 0


@pytest.mark.parametrize("chosen, in_force", [(None, "1m"), ("256k", "256k")])
def test_run_preserves_session_batch_limit(
    spark, long_texts, monkeypatch, chosen, in_force
):
    session, observed_limits = spark.newSession(), []
    if chosen:
        session.conf.set(BATCH_BYTES_KEY, chosen)

    def pack_spy(*args):
        pieces = corpus_pipeline.pack_sequences(*args)
        observed_limits.append(session.conf.get(BATCH_BYTES_KEY, None))
        return pieces.limit(0)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", pack_spy)])
    corpus_pipeline.run(session, long_texts)
    assert observed_limits == [in_force]
    assert session.conf.get(BATCH_BYTES_KEY, None) == chosen


def test_worker_releases_arrow_memory_after_task(spark):
    def get_rss(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_arrays(rows):
        list(rows)
        arrays = [pa.repeat(1, MB // 8) for _ in range(100)]
        yield os.getpid(), get_rss(os.getpid()), sum(array.nbytes for array in arrays)

    schema = "pid INT, busy BIGINT, used BIGINT"
    [(pid, task_rss, arrow_bytes)] = map_rows(
        spark.range(1, numPartitions=1), allocate_arrays, schema
    ).collect()
    assert task_rss - get_rss(pid) > 0.8 * arrow_bytes
