"""Tests for language identification: held-out accuracy, rejection, and edge cases."""

import random
import zlib

import numpy as np
import pytest

from tallyreel.llm import language, queries
from tests.llm.helpers import read_rows, random_text, table

LABELLED_TEXTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages. The first is written in two scripts.
ALPHABETS = [("aa", "etaoin"), ("aa", "етаоин"), ("bb", "kzwuyj")]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, random_text(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS
        for i in range(60)
    ]
    rows += [(None, None, "aa"), (1, "123 !", "cc"), (2, "αβγ δεζ", None)] + [
        rows[-1]
    ] * 200
    return language.fit_languages(table(spark, rows, LABELLED_TEXTS_SCHEMA))


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(medium_dir, "documents")}
    actual = queries.predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in actual]) < 0.005


def test_each_script_of_a_language_has_its_own_centroid(model):
    assert set(model.languages) == {"aa", "bb"}
    for lang, alphabet in ALPHABETS:
        predicted_lang, score, rejected = model.guess(
            random_text(random.Random(1), 200, alphabet)
        )
        assert (predicted_lang, rejected) == (lang, False) and score > 0.85


def test_predict_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 ... \0 ☃": ("und", True),
        "KUZY": ("bb", False),
        random_text(rng, 200, "αβγδεζ") + " kuzy": ("bb", True),
        random_text(rng, 50, "etaoin")
        + " "
        + random_text(rng, 200_000, "kzwuyj"): ("bb", False),
    }
    docs = table(spark, [(None, text) for text in expected] * 2)
    actual = docs.select("text", model.predict("text")).collect()
    assert len(actual) == 2 * len(expected)
    for text, prediction in actual:
        assert (prediction.lang_pred, prediction.rejected) == expected[text]
        assert (prediction.score == 0) == (prediction.lang_pred == "und")


def test_fit_and_predict_handle_empty_input(spark):
    empty_df = table(spark, [], LABELLED_TEXTS_SCHEMA)
    model = language.fit_languages(empty_df)
    assert model.guess("some words") == ("und", 0.0, False)
    assert model.guess("123") == ("und", 0.0, True)
    assert empty_df.select(model.predict("text")).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    model = language.fit_languages(
        table(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_TEXTS_SCHEMA)
    )
    assert model.guess("same")[0] == "yy"


def test_rejects_too_many_labels(spark):
    rows = [(i, "text", str(i)) for i in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="at most"):
        language.fit_languages(table(spark, rows, LABELLED_TEXTS_SCHEMA))
