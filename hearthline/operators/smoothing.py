"""Local quadratic regression with tricube weights (Cleveland's LOESS) over calendar days.

Spark pre-aggregates rows by day, which does not affect the fit, and tasks fit on the daily aggregates.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from hearthline.operators.arrays import pairwise_distances, to_matrix, iter_row_chunks
from hearthline.schemas import DOUBLE, struct

# Normal equations above this condition number are re-solved from the design matrix, which is more numerically stable.
MAX_CONDITION_NUMBER = 1e8
RANK_TOLERANCE = 1e-10


def fit_daily_loess(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, span: float
) -> DataFrame:
    """Add the LOESS estimate as ``fitted``. Expects one row per group and day, with that day's ``n`` and ``total``.

    Every day in the group contributes: the bandwidth is ``span`` (greater than 1) times the distance to the farthest day.
    Group size is bounded by the number of calendar days.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        days, (counts, totals) = (
            to_matrix(group, ["_day"]),
            to_matrix(group, ["n", "total"]).T,
        )
        fitted = _fit_local_quadratic(
            days,
            days,
            counts,
            totals,
            [1],
            lambda distances: span * distances.max(axis=1, keepdims=True),
        )
        return group.append_column("fitted", pa.array(fitted, from_pandas=True))

    indexed_df = daily_df.withColumn("_day", unix_date(date_col))
    return (
        indexed_df.groupBy(*keys)
        .applyInArrow(fit_group, struct(indexed_df.schema, fitted=DOUBLE))
        .drop("_day")
    )


def _fit_local_quadratic(
    query_points: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    scale: Sequence[float],
    bandwidth_func: Callable,
) -> np.ndarray:
    """Return the weighted quadratic fit at each query point, or NaN. ``bandwidth_func`` maps distances to bandwidths."""

    def compute_weights(queries: np.ndarray) -> np.ndarray:
        distances = pairwise_distances(queries, points, scale)
        bandwidth = bandwidth_func(distances)
        scaled_dist = np.divide(
            distances,
            bandwidth,
            out=np.ones_like(distances),
            where=distances < bandwidth,
        )
        tricube_base = 1 - scaled_dist * scaled_dist * scaled_dist
        return tricube_base * tricube_base * tricube_base * counts

    means = totals / counts
    design, query_design = _quadratic_terms(points, query_points, counts)
    num_terms = design.shape[1]
    cross_products = (
        design[:, :, None] * np.column_stack([design, means])[:, None, :]
    ).reshape(len(points), -1)
    chunk_sums = [
        (w @ cross_products, np.count_nonzero(w, axis=1))
        for w in map(compute_weights, iter_row_chunks(query_points, len(points)))
    ]
    equations, support_sizes = map(np.concatenate, zip(*chunk_sums, strict=True))
    gram, rhs = np.split(
        equations.reshape(-1, num_terms, num_terms + 1), [num_terms], axis=2
    )

    eigenvalues = np.linalg.eigvalsh(gram)
    well_conditioned = (support_sizes >= num_terms) & (
        eigenvalues[:, 0] * MAX_CONDITION_NUMBER > eigenvalues[:, -1]
    )
    fitted = np.full(len(query_points), np.nan)
    fitted[well_conditioned] = (
        query_design[well_conditioned]
        * np.linalg.solve(gram[well_conditioned], rhs[well_conditioned])[:, :, 0]
    ).sum(axis=1)
    for index in np.flatnonzero((support_sizes >= num_terms) & ~well_conditioned):
        fitted[index] = _fit_with_rank_check(
            query_points[[index]],
            points,
            means,
            compute_weights(query_points[[index]])[0],
        )
    return fitted


def _fit_with_rank_check(
    query_point: np.ndarray, points: np.ndarray, means: np.ndarray, weights: np.ndarray
) -> float:
    in_support = weights > 0
    design, query_design = _quadratic_terms(
        points[in_support], query_point, weights[in_support]
    )
    sqrt_weights = np.sqrt(weights[in_support])
    solution, _, rank, _ = np.linalg.lstsq(
        design * sqrt_weights[:, None],
        means[in_support] * sqrt_weights,
        rcond=RANK_TOLERANCE,
    )
    return query_design[0] @ solution if rank == design.shape[1] else np.nan


def _quadratic_terms(
    points: np.ndarray, query_points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build quadratic design matrices for the data and query points, centred and scaled using the weighted data points."""
    norm_weights = weights / (weights.sum() or 1.0)
    centred = np.vstack([points, query_points]) - norm_weights @ points
    weighted_std = np.sqrt((norm_weights @ centred[: len(points)] ** 2).sum()) or 1.0
    factors = [np.ones(len(centred)), *(centred / weighted_std).T]
    terms = np.column_stack(
        [a * b for a, b in combinations_with_replacement(factors, 2)]
    )
    return terms[: len(points)], terms[len(points) :]
