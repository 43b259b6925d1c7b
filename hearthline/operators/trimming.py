"""Exact trimmed standard deviations of frequency-weighted values, without sorting or shuffling the values.

Each column's range is split into bins, which Spark aggregates. Only the two bins that contain a trim boundary
are subdivided, until each holds a single value. Each pass collects a bounded number of aggregates to the driver,
regardless of the number of rows or duplicate values.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    when,
    width_bucket,
)

from hearthline.sources.scratch import materialize

NUM_BINS = 16_384


class ColumnStats(NamedTuple):
    """Minimum, approximate median and maximum of ``columns``, over ``n_entries`` rows with total weight ``n_rows``."""

    columns: Sequence[str]
    n_entries: int
    n_rows: int
    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray


def materialize_with_stats(
    counted: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, ColumnStats]:
    """Materialize rows with frequency weight ``n``, and collect statistics for ``columns`` in the same pass.

    The columns must hold finite doubles. Their statistics are NaN if the input is empty.
    """
    templates = ("min(`{}`)", "percentile_approx(`{}`, 0.5, 99)", "max(`{}`)")
    metrics = [
        "count(*)",
        "zeroifnull(sum(n))",
        *(template.format(column) for template in templates for column in columns),
    ]
    observation = Observation()
    materialized = materialize(
        counted.observe(
            observation, *(expr(metric).alias(metric) for metric in metrics)
        )
    )
    n_entries, n_rows, *values = map(observation.get.get, metrics)
    return materialized, ColumnStats(
        columns, n_entries, n_rows, *np.array(values, float).reshape(len(templates), -1)
    )


def trimmed_deviations(
    counted: DataFrame, extent: ColumnStats, share: float, slices: int = NUM_BINS
) -> list[float]:
    """Return each column's sample standard deviation after trimming the fraction ``share`` of rows from each tail.

    The number of trimmed rows is rounded up. The result is 0 if fewer than two distinct values remain.
    ``counted`` is scanned once per pass.
    """
    n_trimmed = math.ceil(round(extent.n_rows * share, 6))
    values = counted.select(
        posexplode(array(*extent.columns)).alias("axis", "value"), "n"
    )
    # Centre on the approximate median to avoid losing precision when squaring.
    offsets = values.withColumn(
        "offset", col("value") - get(lit(extent.middle.tolist()), "axis")
    )
    initial_bins = {
        "axis": range(len(extent.columns)),
        "low": extent.low,
        "high": extent.high,
        "n": extent.n_rows,
    }
    bins = pd.DataFrame(initial_bins | {"offset": 0.0, "square": 0.0})
    while True:
        cumulative_n = bins.groupby("axis").n.cumsum()
        bins["kept"] = cumulative_n.clip(upper=extent.n_rows - n_trimmed) - (
            cumulative_n - bins.n
        ).clip(lower=n_trimmed)
        needs_split = (bins.kept > 0) & (bins.kept < bins.n) & (bins.low < bins.high)
        if not needs_split.any():
            return [
                _sample_stddev(axis_bins[axis_bins.kept > 0])
                for _, axis_bins in bins.groupby("axis")
            ]
        sub_bins = _cut_again(offsets, bins[needs_split], slices)
        bins = pd.concat([bins[~needs_split], sub_bins]).sort_values(
            ["axis", "low"], ignore_index=True
        )


def _cut_again(offsets: DataFrame, divided: pd.DataFrame, slices: int) -> pd.DataFrame:
    """Subdivide the bins in ``divided``, returning each sub-bin with the mean ``offset`` and ``square`` of its rows."""
    value, bucket_exprs = col("value"), []
    for i, (axis, low, high) in enumerate(
        divided[["axis", "low", "high"]].itertuples(index=False)
    ):
        # The maximum value gets its own bucket, so every pass makes progress.
        bucket = width_bucket(value, lit(low), lit(high), slices) + i * (slices + 2)
        bucket_exprs.append(
            when((col("axis") == axis) & value.between(low, high), bucket)
        )
    agg_exprs = ["min(value) AS low", "max(value) AS high", "sum(n) AS n"]
    agg_exprs += [
        "sum(n * offset) / sum(n) AS offset",
        "sum(n * offset * offset) / sum(n) AS square",
    ]
    bucketed = offsets.withColumn("place", coalesce(*bucket_exprs)).where(
        "place IS NOT NULL"
    )
    return (
        bucketed.groupBy("axis", "place")
        .agg(*map(expr, agg_exprs))
        .drop("place")
        .toArrow()
        .to_pandas()
    )


def _sample_stddev(slices: pd.DataFrame) -> float:
    if slices.empty or slices.low.min() == slices.high.max():
        return 0.0
    n = slices.kept.sum()
    total = slices.kept @ slices.offset
    sum_squares = slices.kept @ slices.square
    return math.sqrt(max(sum_squares - total * total / n, 0) / (n - 1))
