"""NumPy helpers for operators that run their final step locally within tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Distance matrices are processed in chunks of about this many elements to fit in the CPU cache.
MAX_CHUNK_ELEMENTS = 100_000

HILBERT_BITS = 31


def to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str], dtype: type = float
) -> np.ndarray:
    """Convert the given columns to a matrix of shape (rows, columns). Numeric nulls become NaN."""
    stacked = np.array(
        [table[column].to_numpy(zero_copy_only=False) for column in columns],
        dtype=dtype,
    )
    return stacked.reshape(len(columns), table.num_rows).T


def iter_row_chunks(rows: np.ndarray, n_points: int) -> Iterator[np.ndarray]:
    """Yield consecutive row chunks, sized to bound each chunk's distance matrix against ``n_points`` points."""
    chunk_size = max(1, MAX_CHUNK_ELEMENTS // max(1, n_points))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def pairwise_distances(
    a: np.ndarray, b: np.ndarray, scale: Sequence[float]
) -> np.ndarray:
    """Return the Euclidean distances between the rows of ``a`` and ``b``, with each axis divided by its scale."""
    return np.sqrt(
        sum(
            np.square((a[:, [axis]] - b[:, axis]) / axis_scale)
            for axis, axis_scale in enumerate(scale)
        )
    )


def weighted_kth_smallest(
    values: np.ndarray, counts: np.ndarray, ks: Sequence
) -> np.ndarray:
    """Return each row's k-th smallest value for each k, where column j has multiplicity ``counts[j]``.

    Each k is a scalar or a column vector with one value per row. If k exceeds the total count,
    the row's largest value is returned.
    """
    max_k = min(int(np.max(ks)), values.shape[1])
    if 2 * max_k < values.shape[1]:
        smallest_idx = np.argpartition(values, max_k - 1, axis=1)[:, :max_k]
        order = np.take_along_axis(
            smallest_idx, np.take_along_axis(values, smallest_idx, 1).argsort(axis=1), 1
        )
    else:
        order = values.argsort(axis=1)[:, :max_k]
    cumulative_counts = counts[order].cumsum(axis=1)
    kth_idx = np.column_stack([(cumulative_counts < k).sum(axis=1) for k in ks]).clip(
        max=max_k - 1
    )
    return np.take_along_axis(values, np.take_along_axis(order, kth_idx, 1), 1)


def knn_candidate_masks(
    queries: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray,
    scale: Sequence[float],
    ks: Sequence[int],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two masks per k: guaranteed k-nearest neighbours of all queries, and other candidates for any query.

    A query's k-NN radius differs from that of the query centroid by at most the distance between them, so tightly
    clustered queries only need to sort a thin ring of candidates. The ring is wide enough to exclude one point.
    """
    centroid = queries.mean(axis=0, keepdims=True)
    distances = pairwise_distances(centroid, points, scale)
    inner, outer = weighted_kth_smallest(
        distances, counts, [*ks, *(k + 1 for k in ks)]
    ).reshape(2, -1)
    margin = 2 * pairwise_distances(centroid, queries, scale).max() + 1e-9 * outer.max()
    core_masks = [distances[0] < radius - margin for radius in inner]
    return [
        (mask, ~mask & (distances[0] <= radius + margin))
        for mask, radius in zip(core_masks, outer, strict=True)
    ]


def hilbert_indices(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, scale: Sequence[float]
) -> np.ndarray:
    """Return each 2D point's Hilbert curve index within the bounding square of ``low`` and ``high``."""
    cell_size = (
        (((high - low) / scale).max() or 1.0) * np.array(scale) / 2**HILBERT_BITS
    )
    x, y = ((points - low) / cell_size).clip(0, 2**HILBERT_BITS - 1).astype(np.int64).T
    indices = np.zeros_like(x)
    for bit in reversed(range(HILBERT_BITS)):
        x_bit, y_bit = (x >> bit) & 1, (y >> bit) & 1
        indices = indices * 4 + ((3 * x_bit) ^ y_bit)
        x, y = np.where(y_bit, x, y ^ -x_bit), np.where(y_bit, y, x ^ -x_bit)
    return indices
