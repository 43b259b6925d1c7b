"""Two-dimensional local quadratic regression with tricube weights (Cleveland's LOESS), using map-side aggregation.

Each fit uses a fixed fraction of all rows, so joining rows to targets does not scale. Instead, each task
traverses a tree of cells over its own points, and Spark sums the partial normal equations per target.

The traversal depth depends on the target. A cell is approximated by a grid of *proxy points* that give the same
sum as its rows for every polynomial up to degree 7. The equations multiply a weight by terms up to degree 4,
so the proxies are exact wherever the weight is a cubic. They are used only where Taylor's theorem bounds the
error of a cubic by ``WEIGHT_TOLERANCE`` times the cell's minimum weight. Near the boundary of a neighbourhood,
where low-weight rows may still determine the fit, cells are expanded down to individual points.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthline.operators.arrays import hilbert_indices, to_matrix, iter_row_chunks
from hearthline.operators.cells import (
    COARSE_CELLS,
    Cell,
    along_curve,
    farthest_in_box,
    kth_neighbour_distances,
    nearest_in_box,
)
from hearthline.operators.trimming import trimmed_deviations, materialize_with_stats
from hearthline.session import run_concurrently

# Fraction of rows trimmed from each tail when computing the standard deviation of an axis.
TRIM_FRACTION = 0.1

CHEBYSHEV_NODES_PER_AXIS = 8
WEIGHT_TOLERANCE = 0.01

# Above this condition number, the normal equations do not determine the fit in double precision.
MAX_CONDITION_NUMBER = 1e14

# Exponents of x and y in the terms of the quadratic, and in the pairwise products of those terms.
TERM_EXPONENTS = [(a, b) for a in range(3) for b in range(3 - a)]
PRODUCT_EXPONENTS = [(a, b) for a in range(5) for b in range(5 - a)]
SUM_COLUMNS = [
    *(f"weight_{a}{b}" for a, b in PRODUCT_EXPONENTS),
    *(f"value_{a}{b}" for a, b in TERM_EXPONENTS),
    "carriers",
]


def fit_loess_surface(
    df: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    value: str,
    span: float,
    *,
    count: str | None = None,
    coarse_cells: int = COARSE_CELLS,
) -> DataFrame:
    """Add a ``fitted`` column to ``targets`` with the LOESS fit over exactly the nearest ``span`` fraction of rows.

    ``count`` optionally names a column of frequency weights. Each axis is scaled by its trimmed standard
    deviation, and rows with a null are ignored. The result is null outside the data's bounding box and where
    the fit is underdetermined. Target coordinates are broadcast, so their number must be bounded, as it is
    for a map grid. ``coarse_cells`` does not affect the result.
    """
    spark = df.sparkSession
    coord_cols = [
        col(axis).cast("double").alias(name)
        for axis, name in zip(axes, "xy", strict=True)
    ]
    frequency = col(count) if count else lit(1)
    agg_exprs = [
        F.sum(frequency).alias("n"),
        F.sum(frequency * col(value).cast("double")).alias("total"),
    ]
    valid_rows = df.dropna(subset=[*axes, value]).where(frequency > 0)
    (points, stats), coords = run_concurrently(
        spark,
        lambda: materialize_with_stats(
            valid_rows.groupBy(*coord_cols).agg(*agg_exprs), ["x", "y"]
        ),
        lambda: np.unique(
            to_matrix(targets.select(*coord_cols).toArrow(), ["x", "y"]), axis=0
        ),
    )
    low, high = stats.low, stats.high
    coords = coords[((coords >= low) & (coords <= high)).all(axis=1)]
    k = math.floor(round(stats.n_rows * span, 6))
    if k < 1 or not len(coords):
        return targets.withColumn("fitted", lit(None).cast("double"))

    jobs = partial(along_curve, points, low, high), partial(
        trimmed_deviations, points, stats, TRIM_FRACTION
    )
    ordered, stddevs = run_concurrently(spark, *jobs)
    scale = [stddev or 1.0 for stddev in stddevs]
    scaled = ordered.withColumns(
        {axis: col(axis) / divisor for axis, divisor in zip("xy", scale, strict=True)}
    )
    coords = coords[hilbert_indices(coords, low, high, scale).argsort()]
    radii = kth_neighbour_distances(
        scaled,
        coords / scale,
        min(k, stats.n_rows),
        math.ceil(stats.n_entries / coarse_cells),
    )

    shared = spark.sparkContext.broadcast((coords, scale, radii))
    partial_sums = scaled.mapInArrow(
        partial(_accumulate_normal_equations, shared),
        ", ".join(f"{c} double" for c in ["x", "y", *SUM_COLUMNS]),
    )
    equations = (
        partial_sums.groupBy("x", "y").sum(*SUM_COLUMNS).toDF("x", "y", *SUM_COLUMNS)
    )
    fits = equations.mapInArrow(
        _solve_normal_equations, "x double, y double, fitted double"
    ).toDF(*axes, "fitted")
    return targets.join(fits, list(axes), "left").select(*targets.columns, "fitted")


def _tricube(distance: np.ndarray) -> np.ndarray:
    base = (1 - distance * distance * distance).clip(min=0)
    return base * base * base


def _can_approximate_cell(cell: Cell, at: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return a mask of the targets whose weights in the cell a cubic approximates within the tolerance.

    With distance d in units of the radius, the weight is 1 - 3d^3 + 3d^6 - d^9. Its fourth derivative along any line
    is at most M = 27/d + 4104, so a cubic expansion at distance h from the cell's centre has error at most M * h^4 / 24.
    """
    min_dist, max_dist = (
        distance_fn(at, cell.low, cell.high) / radii
        for distance_fn in (nearest_in_box, farthest_in_box)
    )
    half_diagonal = np.linalg.norm(cell.high - cell.low) / 2 / radii
    return (
        27 + 4104 * min_dist
    ) / 24 * half_diagonal**4 < WEIGHT_TOLERANCE * _tricube(max_dist) * min_dist


def _chebyshev_proxies(cell: Cell) -> tuple[np.ndarray, np.ndarray]:
    """Return a Chebyshev grid over the cell's bounding box, and its ``loads`` distributed by the Lagrange basis."""
    centre = (cell.low + cell.high) / 2
    half_width = (cell.high - cell.low) / 2
    nodes = chebpts1(CHEBYSHEV_NODES_PER_AXIS)
    scaled = (cell.points - centre) / np.where(half_width > 0, half_width, 1)
    basis_x, basis_y = chebvander(
        scaled.T, CHEBYSHEV_NODES_PER_AXIS - 1
    ) @ np.linalg.inv(chebvander(nodes, CHEBYSHEV_NODES_PER_AXIS - 1))
    grid = np.stack(np.meshgrid(nodes, nodes, indexing="ij"), axis=-1).reshape(-1, 2)
    return centre + half_width * grid, np.column_stack(
        [(basis_x.T * load @ basis_y).ravel() for load in cell.loads.T]
    )


def _moments(
    at: np.ndarray, radii: np.ndarray, points: np.ndarray, loads: np.ndarray
) -> np.ndarray:
    """Compute each target's ``SUM_COLUMNS`` over the points, centred on the target and scaled by its radius."""
    dx, dy = (points[:, axis] - at[:, [axis]] for axis in range(2))
    weights = _tricube(np.sqrt(np.square(dx) + np.square(dy)) / radii[:, None])
    x_terms = np.empty((8, *weights.shape))
    y_terms = np.ones((5, *weights.shape))
    x_terms[0], x_terms[5], y_terms[1], dx = (
        weights * loads[:, 0],
        weights * loads[:, 1],
        dy,
        dx / radii[:, None],
    )
    y_terms[1] /= radii[:, None]
    for i in (1, 2, 3, 4, 6, 7):
        np.multiply(x_terms[i - 1], dx, out=x_terms[i])
    for i in (2, 3, 4):
        np.multiply(y_terms[i - 1], y_terms[1], out=y_terms[i])
    sums = x_terms.transpose(1, 0, 2) @ y_terms.transpose(1, 2, 0)
    a, b = np.transpose([*PRODUCT_EXPONENTS, *((5 + a, b) for a, b in TERM_EXPONENTS)])
    return np.column_stack([sums[:, a, b], np.count_nonzero(weights, axis=1)])


def _accumulate_normal_equations(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of partial ``SUM_COLUMNS`` per target whose neighbourhood contains points in this partition."""
    coords, scale, radii = shared.value
    scaled_coords = coords / scale
    sums = np.zeros((len(coords), len(SUM_COLUMNS)))

    def add_moments(targets: np.ndarray, points: np.ndarray, loads: np.ndarray) -> None:
        for chunk in iter_row_chunks(targets, 8 * len(points)):
            sums[chunk] += _moments(scaled_coords[chunk], radii[chunk], points, loads)

    def visit(cell: Cell, targets: np.ndarray) -> np.ndarray:
        targets = targets[
            nearest_in_box(scaled_coords[targets], cell.low, cell.high) < radii[targets]
        ]
        if cell.is_leaf:
            add_moments(targets, cell.points, cell.loads)
            return targets
        use_proxies = _can_approximate_cell(
            cell, scaled_coords[targets], radii[targets]
        )
        if use_proxies.any():
            add_moments(targets[use_proxies], *_chebyshev_proxies(cell))
        return targets[~use_proxies]

    for batch in filter(len, batches):
        Cell(to_matrix(batch, ["x", "y"]), to_matrix(batch, ["n", "total"])).descend(
            np.arange(len(scaled_coords)), visit
        )
    yield pa.record_batch(
        list(np.column_stack([coords, sums])[sums[:, -1] > 0].T),
        names=["x", "y", *SUM_COLUMNS],
    )


def _solve_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Solve for each quadratic's intercept, which is the fitted value at the target."""
    moment_indices = [
        [PRODUCT_EXPONENTS.index((a + c, b + d)) for c, d in TERM_EXPONENTS]
        for a, b in TERM_EXPONENTS
    ]
    for batch in batches:
        sums = to_matrix(batch, SUM_COLUMNS)
        gram = sums[:, moment_indices]
        rhs = sums[:, len(PRODUCT_EXPONENTS) : -1]
        diagonal = gram.diagonal(axis1=1, axis2=2)
        scale = np.where(diagonal > 0, diagonal, np.inf) ** -0.5
        gram = gram * scale[:, :, None] * scale[:, None]
        rhs = rhs * scale
        eigenvalues = np.linalg.eigvalsh(gram)
        solvable = (sums[:, -1] >= len(TERM_EXPONENTS)) & (
            eigenvalues[:, 0] * MAX_CONDITION_NUMBER > eigenvalues[:, -1]
        )
        fitted = (
            np.linalg.solve(gram[solvable], rhs[solvable, :, None])[:, 0, 0]
            * scale[solvable, 0]
        )
        yield batch.select(["x", "y"]).filter(solvable).append_column(
            "fitted", pa.array(fitted)
        )
