"""A 2D embedding that places similar rows close together, using Kohonen's batch self-organising map (SOM).

The map is a square grid of prototypes. Each iteration assigns every row to its nearest prototype, or best matching
unit (BMU), and sums the rows per prototype. Each prototype then becomes the weighted mean of the rows in its grid
neighbourhood, whose radius shrinks every iteration. Training uses all rows, and only the sums reach the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.operators.arrays import pairwise_distances
from hearthline.operators.medoids import (
    FeatureDataset,
    FeatureArrays,
    split_batches,
    assign_nearest_medoids,
)

GRID_SIZE = 16
RADII = np.geomspace(5, 1, 16)
GRID = np.indices((GRID_SIZE, GRID_SIZE), dtype=float).reshape(2, -1).T

# Bins per feature. Numeric features use thermometer encoding; categorical ones use hashed one-hot encoding.
ENCODING_WIDTH = 32

# A row is projected to a weighted mean of the grid points around its BMU. Weights decay as exp(-distance / temperature).
PROJECTION_TEMPERATURE = 0.03
PROJECTION_RADIUS = 2.0


def fit_map(population: FeatureDataset) -> np.ndarray:
    """Train the map and return its prototypes, indexed by grid point, feature and encoding bin."""
    prototypes = (
        np.random.default_rng(0).random(
            (len(GRID), len(population.rows.columns) - 1, ENCODING_WIDTH)
        )
        / 100
    )
    for radius in RADII:
        prototypes = _update_prototypes(population, prototypes, radius)
    return prototypes


def project_onto_map(
    population: FeatureDataset, prototypes: np.ndarray, medoids: pa.Table
) -> DataFrame:
    """Return each row's ``id``, map coordinates ``x`` and ``y``, nearest ``medoid`` and ``distance`` to it."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            distances = _prototype_distances(FeatureArrays.of(batch), prototypes)
            similarity = np.exp(
                (distances.min(axis=1, keepdims=True) - distances)
                / PROJECTION_TEMPERATURE
            )
            weights = (
                similarity
                * _gaussian_kernel(PROJECTION_RADIUS)[distances.argmin(axis=1)]
            )
            x, y = (weights @ GRID).T / weights.sum(axis=1)
            yield assign_nearest_medoids(batch, medoids).append_column(
                "x", pa.array(x)
            ).append_column("y", pa.array(y))

    return population.rows.mapInArrow(
        project_batches, "id bigint, medoid bigint, distance double, x double, y double"
    )


def _update_prototypes(
    population: FeatureDataset, prototypes: np.ndarray, radius: float
) -> np.ndarray:
    def sum_by_prototype(features: FeatureArrays) -> np.ndarray:
        bmu_indices = _prototype_distances(features, prototypes).round(9).argmin(axis=1)
        encoded, present = _encode_features(features)
        return np.eye(len(GRID))[bmu_indices].T @ np.dstack([encoded, present]).reshape(
            len(present), -1
        )

    sums = population.total(
        sum_by_prototype, (*prototypes.shape[:2], ENCODING_WIDTH + 1)
    )
    smoothed = np.tensordot(_gaussian_kernel(radius), sums, 1)
    return np.divide(
        smoothed[..., :-1],
        smoothed[..., -1:],
        out=np.zeros_like(prototypes),
        where=smoothed[..., -1:] > 0,
    )


def _gaussian_kernel(radius: float) -> np.ndarray:
    return np.exp(-0.5 * pairwise_distances(GRID, GRID, [radius, radius]) ** 2)


def _encode_features(features: FeatureArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return binary encodings by row, feature and bin, and a non-missing mask. Missing values encode as all zeros."""
    bins = np.arange(ENCODING_WIDTH)
    thermometer = features.numbers[..., None] * ENCODING_WIDTH > bins + 0.5
    one_hot = features.labels[..., None] % ENCODING_WIDTH == bins
    return np.hstack([thermometer, one_hot]).astype(float), ~np.isnan(
        np.hstack(features)
    )


def _prototype_distances(features: FeatureArrays, prototypes: np.ndarray) -> np.ndarray:
    """Return the mean squared difference to each prototype over non-missing features, scaled like Gower's distance."""
    encoded, present = _encode_features(features)
    weights = np.repeat(
        [1 / ENCODING_WIDTH, 1 / 2],
        [features.numbers.shape[1], features.labels.shape[1]],
    )
    squared_norms = (encoded.sum(axis=2) @ weights)[:, None] + (
        present * weights
    ) @ np.square(prototypes).sum(axis=2).T
    dot_products = np.tensordot(
        encoded * weights[:, None], prototypes, ([1, 2], [1, 2])
    )
    return (squared_norms - 2 * dot_products) / present.sum(axis=1, keepdims=True).clip(
        min=1
    )
