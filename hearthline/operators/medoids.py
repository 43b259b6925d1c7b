"""K-medoids clustering of rows with numeric and categorical features, using Gower's distance.

Computing all pairwise distances is quadratic. Following Ng and Han's CLARANS, each pass samples new
candidates from the full dataset, and Spark sums the cost of every medoid-candidate swap over all rows.
The best swap is applied until several consecutive passes find no sufficient improvement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from hearthline.operators.arrays import to_matrix, iter_row_chunks
from hearthline.sources.scratch import materialize

# Candidates sampled per pass, and the number of consecutive passes without a swap before stopping.
NUM_CANDIDATES = 256
MAX_PASSES_WITHOUT_IMPROVEMENT = 2

# A medoid swap must reduce the total distance by this fraction to justify another pass.
MIN_IMPROVEMENT = 0.002

# Distances are scaled to integers before summing, so totals do not depend on row order.
COST_SCALE = 1_000_000

# Each row needs thousands of intermediate values, so cap the rows processed at once regardless of batch size.
MAX_BATCH_ROWS = 512


class FeatureArrays(NamedTuple):
    """Feature matrices of min-max scaled numeric values and hashed categorical values. Missing values are NaN."""

    numbers: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> FeatureArrays:
        column_groups = (
            [name for name in rows.column_names if name.startswith(prefix)]
            for prefix in ["number", "label"]
        )
        return cls(*(to_matrix(rows, names) for names in column_groups))

    def distances_to(self, other: FeatureArrays) -> np.ndarray:
        """Return pairwise Gower distances: the mean difference over features present in both rows, or 1 if none are."""
        present, other_present = (
            (~np.isnan(np.hstack(features))).astype(float) for features in (self, other)
        )
        label_offset = self.numbers.shape[1]
        distances = np.ones((len(present), len(other_present)))
        for chunk in iter_row_chunks(np.arange(len(present)), len(other_present)):
            label_matches = np.zeros((len(chunk), len(other_present)), np.int16)
            for left, right in zip(self.labels[chunk].T, other.labels.T, strict=True):
                label_matches += left[:, None] == right
            difference = (
                present[chunk, label_offset:] @ other_present[:, label_offset:].T
                - label_matches
            )
            for left, right in zip(self.numbers[chunk].T, other.numbers.T, strict=True):
                difference += np.fmax(np.abs(left[:, None] - right), 0)
            num_shared = present[chunk] @ other_present.T
            distances[chunk] = np.divide(
                difference,
                num_shared,
                out=np.ones_like(num_shared),
                where=num_shared > 0,
            )
        return distances


class FeatureDataset:
    """Rows of scaled and hashed features for distance computation, each with its unique key as ``id``."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ):
        # Keep 53 bits of each hash, which a double can represent exactly.
        hash_exprs = (
            f"IF({name} IS NULL, NULL, double(xxhash64({name}) >> 11)) AS label_{name}"
            for name in categorical_cols
        )
        features_df = materialize(
            rows.selectExpr(f"{key} AS id", *numeric_cols, *hash_exprs)
        )
        ranges = features_df.selectExpr(
            *(f"array(min({name}), max({name}) - min({name}))" for name in numeric_cols)
        ).first()
        scaled_cols = {
            f"number_{name}": (col(name) - (min_value or 0.0)) / (value_range or 1.0)
            for name, (min_value, value_range) in zip(numeric_cols, ranges, strict=True)
        }
        self.rows = features_df.withColumns(scaled_cols).drop(*numeric_cols)

    def medoids(self, k: int, candidates: int = NUM_CANDIDATES) -> pa.Table:
        """Return k medoids (all rows, if fewer) that approximately minimize total distance, sorted by id."""
        sample = self._draw(0, max(candidates, k + 1), [])
        if sample.num_rows <= k:
            return sample.sort_by("id")
        # Warm-start from the first sample's medoids, which saves most of the full passes.
        distances = FeatureArrays.of(sample).distances_to(FeatureArrays.of(sample))
        chosen = _init_medoids_greedy(distances, k)
        while improved := _find_best_swap(_swap_costs(distances, chosen), chosen):
            chosen = improved

        medoids = sample.take(chosen)
        medoid_indices = list(range(k))
        stalled_passes = 0
        for iteration in count(1):
            pool = pa.concat_tables(
                [medoids, self._draw(iteration, candidates, medoids["id"].to_pylist())]
            )
            costs = self.total(
                partial(
                    _batch_swap_costs,
                    pool=FeatureArrays.of(pool),
                    chosen=medoid_indices,
                ),
                (k, pool.num_rows),
            )
            improved = _find_best_swap(costs, medoid_indices)
            medoids, stalled_passes = (
                (pool.take(improved), 0) if improved else (medoids, stalled_passes + 1)
            )
            if stalled_passes == MAX_PASSES_WITHOUT_IMPROVEMENT:
                return medoids.sort_by("id")

    def assign(self, medoids: pa.Table) -> DataFrame:
        """Return each row's ``id``, its nearest ``medoid`` and the exact ``distance`` to it."""
        return self.rows.mapInArrow(
            lambda batches: (
                assign_nearest_medoids(batch, medoids)
                for batch in split_batches(batches)
            ),
            "id bigint, medoid bigint, distance double",
        )

    def total(
        self, batch_fn: Callable[[FeatureArrays], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum the integer-valued arrays from ``batch_fn`` over all batches. Each task emits one partial sum."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(np.prod(shape), np.int64)
            for batch in split_batches(batches):
                sums += batch_fn(FeatureArrays.of(batch)).ravel().astype(np.int64)
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "figure": sums[sums != 0]}
            )

        indices, sums = (
            self.rows.mapInArrow(sum_partition, "cell bigint, figure bigint")
            .groupBy("cell")
            .sum("figure")
            .toArrow()
        )
        return np.bincount(indices.to_numpy(), sums.to_numpy(), np.prod(shape)).reshape(
            shape
        )

    def _draw(self, seed: int, size: int, excluded_ids: list[int]) -> pa.Table:
        """Sample rows by hashing their id with ``seed``, so the result is independent of partitioning."""
        eligible_df = self.rows.where(~col("id").isin(excluded_ids))
        return (
            eligible_df.orderBy(xxhash64(lit(seed), "id"), "id").limit(size).toArrow()
        )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``MAX_BATCH_ROWS`` rows."""
    return (
        batch.slice(start, MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, MAX_BATCH_ROWS)
    )


def assign_nearest_medoids(rows: pa.RecordBatch, medoids: pa.Table) -> pa.RecordBatch:
    """Assign each row to its nearest medoid. Ties within floating-point tolerance go to the lower id."""
    distances = FeatureArrays.of(rows).distances_to(FeatureArrays.of(medoids))
    nearest = (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(axis=1)
    min_distances = distances[np.arange(len(distances)), nearest]
    return pa.record_batch(
        {
            "id": rows["id"],
            "medoid": medoids["id"].to_numpy()[nearest],
            "distance": min_distances,
        }
    )


def _init_medoids_greedy(distances: np.ndarray, k: int) -> list[int]:
    """Select k initial medoids by repeatedly adding the row that most reduces the total distance."""
    chosen = []
    min_distances = np.full((len(distances), 1), np.inf)
    for _ in range(k):
        costs = np.minimum(distances, min_distances).sum(axis=0)
        costs[chosen] = np.inf
        chosen.append(int(costs.argmin()))
        min_distances = np.minimum(min_distances, distances[:, chosen[-1:]])
    return chosen


def _batch_swap_costs(
    rows: FeatureArrays, pool: FeatureArrays, chosen: list[int]
) -> np.ndarray:
    return _swap_costs(rows.distances_to(pool), chosen)


def _swap_costs(distances: np.ndarray, chosen: list[int]) -> np.ndarray:
    """Return the scaled total distance after swapping each chosen medoid for each column of ``distances``."""
    scaled = np.rint(distances * COST_SCALE)
    leave_one_out = (
        scaled[:, chosen[:index] + chosen[index + 1 :]] for index in range(len(chosen))
    )
    return np.array(
        [
            np.minimum(scaled.T, remaining.min(axis=1, initial=np.inf)).sum(axis=1)
            for remaining in leave_one_out
        ]
    )


def _find_best_swap(costs: np.ndarray, chosen: list[int]) -> list[int] | None:
    """Return the medoid indices after the lowest-cost swap, or None if the improvement is too small."""
    index, candidate = np.unravel_index(costs.argmin(), costs.shape)
    if costs[index, candidate] >= costs[0, chosen[0]] * (1 - MIN_IMPROVEMENT):
        return None
    return [*chosen[:index], int(candidate), *chosen[index + 1 :]]
