"""Compare the distributed LOESS surface with a brute-force fit at each target, using synthetic towns."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hearthline.operators import surface
from hearthline.operators.cells import along_curve, kth_neighbour_distances
from hearthline.operators.surface import fit_loess_surface
from hearthline.plans.heat_map import LOESS_SPAN, Lattice
from tests import brute_force
from tests.builders import from_pandas
from tests.helpers import to_pandas

AXES = ["lon", "lat"]


@pytest.fixture
def random():
    return np.random.default_rng(3)


def fit_actual_and_expected_surfaces(
    spark, points: np.ndarray, values: np.ndarray, targets
) -> tuple[np.ndarray, np.ndarray]:
    df = from_pandas(
        spark, pd.DataFrame(np.column_stack([points, values]), columns=[*AXES, "rate"])
    )
    targets_df = (
        from_pandas(spark, pd.DataFrame(targets, columns=AXES))
        if isinstance(targets, np.ndarray)
        else targets
    )
    actual = to_pandas(fit_loess_surface(df, targets_df, AXES, "rate", LOESS_SPAN))
    return actual.fitted.to_numpy(float), brute_force.surface(
        points, values, actual[AXES].values
    )


@pytest.mark.parametrize("spread, noise", [(0.002, 10), (0.001, 5)])
def test_surface_is_within_tolerance_for_tight_clusters(spark, random, spread, noise):
    labels = random.integers(0, 12, 6000)
    points = (
        random.uniform([-63.8, 44.45], [-63.4, 44.85], (12, 2))[labels]
        + random.normal(size=(6000, 2)) * spread
    )
    values = random.uniform(200, 400, 12)[labels] + random.normal(size=6000) * noise
    actual, expected = fit_actual_and_expected_surfaces(
        spark, points, values, Lattice().nodes(spark).where("(ix * 201 + iy) % 23 = 0")
    )
    in_range_fits = [
        np.where((fit >= 100) & (fit <= 750), fit, np.nan) for fit in (actual, expected)
    ]
    assert np.isfinite(in_range_fits[1]).mean() > 0.1
    assert np.isclose(*in_range_fits, rtol=1e-3, equal_nan=True).mean() > 0.995


def test_surface_matches_brute_force_on_large_skewed_input(spark, random):
    clustered = (
        random.normal(size=(6, 2))[random.integers(0, 6, 100_000)]
        + random.normal(size=(100_000, 2)) * 0.4
    )
    points = np.vstack([clustered, np.repeat(clustered[:1], 50_000, axis=0)]) * 0.04
    values = (
        300
        + 40 * np.sin(points / 0.04).sum(axis=1)
        + random.normal(size=len(points)) * 30
    )
    targets = np.vstack(
        [
            points[:1],
            random.uniform(*np.quantile(points, [0.01, 0.99], axis=0), size=(100, 2)),
        ]
    )
    np.testing.assert_allclose(
        *fit_actual_and_expected_surfaces(spark, points, values, targets), rtol=1e-5
    )


def test_frequency_weights_match_repeated_rows(spark, random):
    points = random.random((800, 2))
    values = random.normal(300, 30, 800)
    counts = random.integers(0, 6, 800)
    df = from_pandas(
        spark, pd.DataFrame(points, columns=AXES).assign(rate=values, readings=counts)
    )
    targets_df = from_pandas(
        spark, pd.DataFrame(random.uniform(0.1, 0.9, (40, 2)), columns=AXES)
    )
    actual = to_pandas(
        fit_loess_surface(df, targets_df, AXES, "rate", LOESS_SPAN, count="readings")
    )
    expected = brute_force.surface(
        np.repeat(points, counts, axis=0),
        np.repeat(values, counts),
        actual[AXES].values,
    )
    np.testing.assert_allclose(actual.fitted, expected, rtol=1e-6)


def test_quadratic_fit_is_undefined_for_points_on_two_lines(spark, random):
    x = random.random(2000)
    points = np.column_stack([x, x / 2 + 0.01 * random.integers(0, 2, 2000)])
    actual, _ = fit_actual_and_expected_surfaces(
        spark, points, random.normal(300, 5, 2000), points[:50]
    )
    assert np.isnan(actual).all()


def test_kth_neighbour_distances_are_exact_with_ties_and_coarse_initial_cells(
    spark, random
):
    points = np.argwhere(np.ones((60, 60))) / 8
    counts = random.integers(1, 9, 3600)
    df = from_pandas(
        spark, pd.DataFrame({"x": points[:, 0], "y": points[:, 1], "n": counts})
    )
    targets = np.vstack([points[::97], random.uniform(-1, 9, (100, 2))])
    distances = np.sqrt(
        np.square(targets[:, None] - np.repeat(points, counts, axis=0)).sum(axis=2)
    )
    actual = kth_neighbour_distances(
        along_curve(df, points.min(axis=0), points.max(axis=0)),
        targets,
        1500,
        coarse_run=300,
    )
    np.testing.assert_array_equal(actual, np.sort(distances, axis=1)[:, 1499])


def test_cost_per_target_is_sublinear_in_neighbour_count(random, monkeypatch):
    def moments_spy(targets, radii, points, aggregates):
        point_counts.append(len(points))
        return original_moments(targets, radii, points, aggregates)

    point_counts = []
    original_moments = surface._moments
    monkeypatch.setattr(surface, "_moments", moments_spy)
    targets = np.array([[0.5, 0.5]])
    radii = np.array([0.45])
    costs = []
    for size in (60_000, 960_000):
        points, aggregates = random.random((size, 2)), np.column_stack(
            [np.ones(size), random.random(size)]
        )
        batch = pa.record_batch(
            [*points.T, *aggregates.T], names=["x", "y", "n", "total"]
        )
        point_counts.clear()
        (sums,) = surface._accumulate_normal_equations(
            SimpleNamespace(value=(targets, 1.0, radii)), [batch]
        )
        expected = original_moments(targets, radii, points, aggregates)[0]
        np.testing.assert_allclose(
            sums.to_pandas().iloc[0, 2:-1], expected[:-1], atol=1e-9 * expected[0]
        )
        costs.append(sum(point_counts))
    assert costs[1] < 6 * costs[0]
