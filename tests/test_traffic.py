"""Tests for serialization and data transfer in iterative model fitting, using synthetic ratings."""

import numpy as np
import pytest

from tallyreel import session
from tallyreel.operators.blocks import PRODUCT, BlockedMatrix
from tallyreel.operators.skew import find_hot_keys
from tallyreel.operators.vectors import pack_array, unpack_array
from tallyreel.sources.tables import RATINGS_SCHEMA
from tests.datasets import create_df, write_tables


def test_pack_array_is_lossless_and_compresses_trailing_zeros():
    values = np.random.default_rng(0).normal(0, 0.25, (5000, 6))
    quantized = np.rint(values * 2**32) / 2**32
    edge_cases = (
        np.array([np.nan, -0.0, np.inf]),
        np.array([-(2**63), 2**63 - 1]),
        np.empty((0, 3)),
    )
    for array in (
        values,
        quantized.T,
        values > 0,
        np.arange(9, dtype=np.int32),
        *edge_cases,
    ):
        unpacked = unpack_array(memoryview(pack_array(array)))
        assert (unpacked.dtype, unpacked.shape) == (array.dtype, array.shape)
        assert unpacked.tobytes() == array.tobytes()
    assert len(pack_array(quantized)) < 4.4 * quantized.size


@pytest.mark.parametrize("split", ["", "r", "rc"])
def test_relay_returns_leading_components_and_sums_remainder(spark, as_if_huge, split):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((30, 40)) < 0.03
    nonzero_mask[0] = nonzero_mask[:, 0] = True
    dense = rng.normal(size=nonzero_mask.shape) * nonzero_mask
    vectors = rng.normal(size=(30, 3))
    cells = [(r, c, float(value)) for (r, c), value in np.ndenumerate(dense) if value]
    entries = create_df(spark, cells, "r BIGINT, c BIGINT, value DOUBLE")
    row_vectors = spark.createDataFrame(
        enumerate(vectors.tolist()), "r BIGINT, vector ARRAY<DOUBLE>"
    )
    hot_keys = [find_hot_keys(entries, key) for key in split]
    assert all(hot_keys)
    with BlockedMatrix(entries, "r", "c", 3, hot_keys) as matrix:
        leading, remainder = (
            sorted(df.collect())
            for df in matrix.relay(row_vectors, PRODUCT, 2, PRODUCT)
        )
    np.testing.assert_allclose(
        [row.vector for row in leading], dense @ dense.T @ vectors[:, :2]
    )
    assert sum(row.vector[0] for row in remainder) == pytest.approx(
        (vectors[:, 2] @ dense).sum()
    )
