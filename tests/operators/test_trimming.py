"""Compare histogram-based trimmed standard deviations with those from a full sort."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthline.operators import trimming
from hearthline.operators.trimming import trimmed_deviations, materialize_with_stats
from tests.builders import frame, from_pandas


@pytest.mark.parametrize("slices", [16, trimming.NUM_BINS])
def test_trimmed_deviations_match_full_sort(spark, monkeypatch, slices):
    def refine_with_size_check(*args) -> pd.DataFrame:
        refined_bins = original_refine(*args)
        assert len(refined_bins) <= 2 * len(columns) * (slices + 1)
        return refined_bins

    rng = np.random.default_rng(5)
    original_refine = trimming._cut_again
    monkeypatch.setattr(trimming, "_cut_again", refine_with_size_check)
    columns = {
        "tight": -63.5 + rng.normal(size=3000) * 1e-6,
        "tied": rng.integers(0, 4, 3000).astype(float),
        "far_off": np.append(rng.normal(size=2990), rng.choice([-1e9, 1e9], 10)),
    }
    counts = np.append(7000, rng.integers(1, 9, 2999))
    weighted_df = from_pandas(spark, pd.DataFrame(columns | {"n": counts}))
    trim_count = math.ceil(counts.sum() / 10)
    expected = [
        np.sort(np.repeat(values, counts))[trim_count:-trim_count].std(ddof=1)
        for values in columns.values()
    ]
    actual = trimmed_deviations(
        *materialize_with_stats(weighted_df, list(columns)), 0.1, slices
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], 0),
        ([(5.0, 1)], 0),
        ([(1.0, 1), (2.0, 1)], 0),
        ([(0.0, 1), (0.1, 8), (9.0, 1)], 0),
        ([(1.0, 2), (3.0, 2)], math.sqrt(2)),
    ],
)
def test_handles_empty_and_small_inputs(spark, rows, expected):
    weighted_df = frame(spark, "value double, n bigint", rows)
    assert trimmed_deviations(*materialize_with_stats(weighted_df, ["value"]), 0.1) == [
        pytest.approx(expected)
    ]
