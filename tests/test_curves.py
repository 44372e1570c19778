"""Test spline interpolation and kernel density estimation against dense reference solutions."""

import pytest
from pyspark.errors import PythonException

from tallyreel.operators.density import kernel_density
from tallyreel.operators.spline import smooth_series
from tallyreel.plans import bands
from tallyreel.plans.registry import sql_definition
from tests.brute_force import rows, spline
from tests.comparing import assert_same_rows
from tests.conftest import for_queries
from tests.datasets import create_df

KNOTS_SCHEMA = "x DOUBLE, y DOUBLE"


def evaluate_curve(spark, knots, points, **options):
    curve = smooth_series(
        create_df(spark, knots, KNOTS_SCHEMA), "x", ["y"], points=points, **options
    )
    return {row.x: row.y for row in curve.collect()}


@pytest.mark.parametrize(
    "xs", [(0, 1, 3, 7), (0, 1, 3, 4, 7), (0, 0.1, 0.2, 0.3, 6.9, 7)]
)
def test_spline_reproduces_a_cubic_on_uneven_knots(spark, xs):
    expected = {i / 2: (i / 2) ** 3 for i in range(15)}
    assert evaluate_curve(spark, [(x, x**3) for x in xs], 15) == pytest.approx(
        expected, abs=1e-9
    )


def test_negative_values_are_clipped_only_when_requested(spark):
    spike = [(0, 0), (1, 0), (2, 10), (3, 0), (4, 0)]
    raw = evaluate_curve(spark, spike, 9)
    clipped = evaluate_curve(spark, spike, 9, non_negative=["y"])
    assert (raw[0.5], clipped[0.5], clipped[1.5]) == pytest.approx((-4.0625, 0, 6.5625))


def test_spline_lowers_degree_for_short_series_and_skips_nulls(spark):
    assert evaluate_curve(
        spark, [(0, 0), (1, 1), (2, None), (4, 16)], 3
    ) == pytest.approx({0: 0, 2: 4, 4: 16})
    assert evaluate_curve(spark, [(0, 1), (4, 3)], 3) == {0: 1, 2: 2, 4: 3}
    assert evaluate_curve(spark, [(5, 2), (None, 9)], 3) == {5: 2}


def test_duplicate_x_is_rejected(spark):
    with pytest.raises(PythonException, match="same x"):
        evaluate_curve(spark, [(0, 0), (1, 1), (1, 2), (3, 0)], 5)


def test_density_of_known_counts(spark):
    counts = create_df(spark, [(4,), (3,), (2,), (1,), (2,)], "n BIGINT")
    density = (
        kernel_density(counts, "n", 0, 4, 3)
        .select("x", "density", "bandwidth")
        .collect()
    )
    expected = [
        (0.0, 0.056886, 0.826376),
        (2.0, 0.291123, 0.826376),
        (4.0, 0.153438, 0.826376),
    ]
    assert_same_rows(density, expected, tolerance=1e-6)


def test_density_of_equal_counts_is_undefined(spark):
    density = kernel_density(create_df(spark, [(3,), (3,)], "n BIGINT"), "n", 0, 4, 3)
    assert (
        density.select("density", "bandwidth", "mean").collect()
        == [(None, None, 3.0)] * 3
    )


@for_queries("movie_score_distribution", "user_score_distribution")
def test_score_distribution(query, result, data_dir):
    histogram = rows(
        data_dir, sql_definition(query.replace("distribution", "histogram"))
    )
    knots = [(bucket, total) for bucket, _, total in histogram]
    assert_same_rows(result.collect(), spline(knots, 500, floor=0), 1e-7)


@for_queries("activity_band_study")
def test_activity_band_study(result, data_dir):
    knots = [
        (band, mean) for band, _, _, mean in rows(data_dir, bands.BAND_MEAN_RATING_SQL)
    ]
    assert_same_rows(result.collect(), spline(knots, 1000))
