"""End-to-end corpus pipeline test, using synthetic documents that exercise every stage."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tallyreel.llm.tokens import TOKEN_DTYPE, Vocabulary
from tallyreel.sources.scratch import run_concurrently
from tests.llm.helpers import CONFLICTING_COLUMNS, to_arrow, random_text

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
    + ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)
)
FOOTER = "the line that stands under so many of the texts"


def write_documents(data_dir, rows):
    data_dir.mkdir()
    pq.write_table(to_arrow(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


def test_stage_outputs_propagate_to_packed_tokens(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_texts = {
        i: "\n".join(random_text(rng, 90) for _ in range(3)) for i in [*range(60), None]
    }
    dirty_texts = {
        100: random_text(rng, 200, "αβγδεζ"),
        101: None,
        102: "",
        103: clean_texts[1],
        104: clean_texts[2].replace("\n", " and so on\n") + " and so on",
    }
    with_footer = {
        i: f"{clean_texts[i]}\n{FOOTER}{'!' * (i % 3)}" for i in range(10, 30)
    }
    texts = clean_texts | dirty_texts | with_footer
    sources = ["a", "b", None]
    rows = [
        (i, text, None if i == 100 else "aa", rng.choice(sources))
        for i, text in texts.items()
    ]
    full_dir = write_documents(tmp_path / "full", rows + rows[:1])
    empty_dir = write_documents(tmp_path / "empty", [])
    stage_inputs = {}

    def instrument_stage(name, stage):
        def stage_spy(session, docs, data_dir):
            stage_inputs[data_dir, name] = docs.collect()
            assert docs.columns == to_arrow([], DOCUMENTS_SCHEMA).column_names
            return stage(session, docs, data_dir)

        return name, stage_spy

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*s) for s in corpus_pipeline.STAGES],
    )
    pieces, empty_result = run_concurrently(
        spark,
        lambda: corpus_pipeline.run(spark, full_dir).collect(),
        lambda: corpus_pipeline.run(spark, empty_dir).collect(),
    )
    assert empty_result == []
    assert {doc.doc_id for doc in stage_inputs[full_dir, "line_dedup"]} == {
        *clean_texts,
        103,
        104,
    }
    assert {doc.doc_id for doc in stage_inputs[full_dir, "near_dedup"]} == {
        *clean_texts,
        104,
    }
    deduplicated = stage_inputs[full_dir, "source_mix"]
    mixed = stage_inputs[full_dir, "packing"]
    assert len(deduplicated) == len(clean_texts)
    assert {doc.doc_id: doc.text for doc in deduplicated} == clean_texts | {
        10: with_footer[10]
    }
    assert all(doc.n_chars == len(doc.text) for doc in deduplicated)
    assert (
        set(mixed) <= set(deduplicated)
        and abs(len(mixed) - 1.5 * len(deduplicated)) <= 2
    )
    vocabulary = Vocabulary()
    expected = Counter()
    actual = Counter()
    for doc in mixed:
        ids = [*vocabulary.encode([doc.text.encode()])[0], 0]
        expected.update((doc.doc_id, *token) for token in enumerate(ids))
    for piece in pieces:
        ids = np.frombuffer(piece.ids, TOKEN_DTYPE)
        actual.update((piece.doc_id, *token) for token in enumerate(ids, piece.start))
    assert actual == expected
