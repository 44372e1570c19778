"""Tests for block matrix aggregations and their shuffles, checked against dense linear algebra."""

import numpy as np
import pytest
from tallyreel.operators.blocks import PRODUCT, BlockedMatrix
from tallyreel.operators.skew import find_hot_keys
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import RATINGS_SCHEMA
from tests.datasets import create_df


@pytest.mark.parametrize("split", ["", "c", "rc"])
def test_round_trip_matches_gram_product(spark, as_if_huge, split):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((30, 40)) < 0.03
    nonzero_mask[0] = nonzero_mask[:, 0] = True
    dense = rng.normal(size=nonzero_mask.shape) * nonzero_mask
    vectors = rng.normal(size=(30, 3))
    entries = [
        (r - 5, c << 33, float(value))
        for (r, c), value in np.ndenumerate(dense)
        if value
    ]
    entries_df = create_df(spark, entries, "r BIGINT, c BIGINT, value DOUBLE")
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist(), -5), "r BIGINT, vector ARRAY<DOUBLE>"
    )
    hot_keys = [find_hot_keys(entries_df, key) for key in split]
    assert all(hot_keys)
    with BlockedMatrix(entries_df, "r", "c", 3, hot_keys) as matrix:
        actual = sorted(matrix.round_trip(vectors_df, PRODUCT, PRODUCT).collect())
    np.testing.assert_allclose(
        [row.vector for row in actual], dense @ dense.T @ vectors
    )
