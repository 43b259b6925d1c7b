"""Hierarchical cells of 2D points, and exact k-th nearest neighbour distances for a set of targets.

A *site* is a point ``x``, ``y`` with its row count ``n``. Sites are sorted along a Hilbert curve, so any
contiguous range forms a compact cell. Sites stay on the executors; only each target's distance bounds are collected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from hearthline.operators.arrays import (
    pairwise_distances,
    hilbert_indices,
    weighted_kth_smallest,
    to_matrix,
    iter_row_chunks,
)
from hearthline.session import task_count
from hearthline.sources.scratch import materialize

LEAF_SITES = 64

# Initial bounds use about this many cells. Targets are split into one band per task, then searched in groups.
COARSE_CELLS = 8192
MAX_BANDS = 64
TARGETS_PER_GROUP = 32

# Each refinement pass splits an unresolved distance interval into this many bins.
NUM_BINS = 32

UNIT_SCALE = (1.0, 1.0)


class Cell:
    """A k-d tree node: sites, their bounding box, and one row of ``loads`` per site, starting with ``n``."""

    def __init__(self, points: np.ndarray, loads: np.ndarray):
        self.points, self.loads = points, loads
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.is_leaf = len(points) <= LEAF_SITES

    def descend(
        self, targets: np.ndarray, visit: Callable[[Self, np.ndarray], np.ndarray]
    ) -> None:
        """Visit this cell and, unless it is a leaf, recurse into both halves with the targets ``visit`` returns."""
        unresolved = visit(self, targets)
        if len(unresolved) and not self.is_leaf:
            order = self.points[:, (self.high - self.low).argmax()].argsort()
            for half in np.array_split(order, 2):
                Cell(self.points[half], self.loads[half]).descend(unresolved, visit)


def nearest_in_box(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return _euclidean_norm(
        *(
            at[..., axis] - at[..., axis].clip(low[..., axis], high[..., axis])
            for axis in range(2)
        )
    )


def farthest_in_box(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return _euclidean_norm(
        *(
            np.maximum(at[..., axis] - low[..., axis], high[..., axis] - at[..., axis])
            for axis in range(2)
        )
    )


def along_curve(sites: DataFrame, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Materialize a box's sites, range-partitioned by Hilbert index, with ``slot`` increasing in each partition."""

    @arrow_udf("bigint")
    def hilbert_index(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(hilbert_indices(np.column_stack([x, y]), low, high, UNIT_SCALE))

    indexed_df = sites.withColumn("slot", hilbert_index("x", "y"))
    sorted_df = indexed_df.repartitionByRange(
        task_count(sites.sparkSession), "slot"
    ).sortWithinPartitions("slot")
    return materialize(sorted_df.withColumn("slot", monotonically_increasing_id()))


def kth_neighbour_distances(
    sites: DataFrame, at: np.ndarray, k: int, coarse_run: int
) -> np.ndarray:
    """Return the distance from each target to its k-th nearest row. Consecutive targets should be spatially close.

    Cells of ``coarse_run`` slots give the initial bounds. Passes over the sites then refine them until all converge.
    """
    sc = sites.sparkSession.sparkContext
    bands = min(task_count(sites.sparkSession), MAX_BANDS)
    bbox_exprs = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in "xy"
    ]
    cells = sites.groupBy(expr(f"slot DIV {coarse_run} AS run")).agg(
        *map(expr, ["sum(n) AS n", *bbox_exprs])
    )
    replicated_df = cells.withColumn(
        "band", explode(sequence(lit(0), lit(bands - 1)))
    ).repartitionById(bands, "band")
    compute_bounds = partial(_initial_distance_bounds, sc.broadcast(at), k, bands)
    bounds_df = replicated_df.groupBy("band").applyInArrow(
        lambda band: compute_bounds(band), "target bigint, low double, high double"
    )

    bounds = np.zeros((len(at), 2))
    while True:
        updates = bounds_df.toArrow()
        bounds[updates["target"].to_numpy()] = to_matrix(updates, ["low", "high"])
        if (bounds[:, 0] == bounds[:, 1]).all():
            return bounds[:, 0]
        count_bins = partial(_count_in_bins, sc.broadcast((at, *bounds.T)))
        bounds_df = (
            sites.mapInArrow(
                count_bins,
                "target bigint, bin bigint, n double, low double, high double",
            )
            .groupBy("target", "bin")
            .agg(
                F.sum("n").alias("n"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .withColumn(
                "reached", F.sum("n").over(Window.partitionBy("target").orderBy("bin"))
            )
            .where(f"reached - n < {k} AND {k} <= reached")
        )


def _euclidean_norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(dx) + np.square(dy))


def _initial_distance_bounds(
    shared: Broadcast, k: int, bands: int, cells: pa.Table
) -> pa.Table:
    """Bound the k-th distance for one band of targets, using the minimum and maximum distance to each cell."""
    low = to_matrix(cells, ["min_x", "min_y"])
    high = to_matrix(cells, ["max_x", "max_y"])
    n = cells["n"].to_numpy()

    def kth_distance(group: np.ndarray, distance_fn: Callable) -> np.ndarray:
        # By the triangle inequality, a target's distances differ from the centroid's by at most their separation.
        centroid = group.mean(axis=0)
        distances = distance_fn(centroid, low, high)
        radius = weighted_kth_smallest(distances[None], n, [k]).item()
        margin = 2 * _euclidean_norm(*(group - centroid).T).max() + 1e-9 * radius
        in_ring = np.abs(distances - radius) <= margin
        inside = radius - distances > margin
        return weighted_kth_smallest(
            distance_fn(group[:, None], low[in_ring], high[in_ring]),
            n[in_ring],
            [k - n[inside].sum()],
        )[:, 0]

    targets = np.array_split(np.arange(len(shared.value)), bands)[
        cells["band"][0].as_py()
    ]
    # If every cell is a single site, the minimum and maximum distances are equal.
    distance_fns = (
        [nearest_in_box, farthest_in_box] if (low < high).any() else [farthest_in_box]
    )
    bounds = np.zeros((2, len(targets)))
    for group in (
        slice(start, start + TARGETS_PER_GROUP)
        for start in range(0, len(targets), TARGETS_PER_GROUP)
    ):
        bounds[:, group] = [
            kth_distance(shared.value[targets[group]], distance_fn)
            for distance_fn in distance_fns
        ]
    return pa.table([targets, *bounds], names=["target", "low", "high"])


def _count_in_bins(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield row counts and distance bounds per unresolved target and bin. Bin 0 holds rows below the lower bound."""
    at, low, high = shared.value
    counts, bin_min, bin_max = (
        np.full((len(at), NUM_BINS + 1), initial) for initial in (0.0, np.inf, 0.0)
    )

    def assign_bins(distances: np.ndarray, targets: np.ndarray) -> np.ndarray:
        fraction = (distances - low[targets]) / (high[targets] - low[targets])
        return (
            (fraction * NUM_BINS).clip(0, NUM_BINS - 1).astype(int)
            + (distances >= low[targets])
            + (distances > high[targets])
        )

    def update_bins(
        targets: np.ndarray, n: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
    ) -> None:
        bins = assign_bins(min_dist, targets)
        *indices, n, min_dist, max_dist = (
            values[bins <= NUM_BINS]
            for values in np.broadcast_arrays(targets, bins, n, min_dist, max_dist)
        )
        for ufunc, acc, values in [
            (np.add, counts, n),
            (np.minimum, bin_min, min_dist),
            (np.maximum, bin_max, max_dist),
        ]:
            ufunc.at(acc.ravel(), np.ravel_multi_index(indices, acc.shape), values)

    def visit(cell: Cell, targets: np.ndarray) -> np.ndarray:
        min_dist, max_dist = (
            distance_fn(at[targets], cell.low, cell.high)
            for distance_fn in (nearest_in_box, farthest_in_box)
        )
        same_bin = assign_bins(min_dist, targets) == assign_bins(max_dist, targets)
        update_bins(
            targets[same_bin], cell.loads.sum(), min_dist[same_bin], max_dist[same_bin]
        )
        for chunk in (
            iter_row_chunks(targets[~same_bin], len(cell.points))
            if cell.is_leaf
            else []
        ):
            distances = pairwise_distances(at[chunk], cell.points, UNIT_SCALE)
            update_bins(chunk[:, None], cell.loads[:, 0], distances, distances)
        return targets[~same_bin]

    for batch in filter(len, batches):
        Cell(to_matrix(batch, ["x", "y"]), to_matrix(batch, ["n"])).descend(
            np.flatnonzero(low < high), visit
        )
    nonempty = np.nonzero(counts)
    columns = [*nonempty, counts[nonempty], bin_min[nonempty], bin_max[nonempty]]
    yield pa.record_batch(columns, names=["target", "bin", "n", "low", "high"])
