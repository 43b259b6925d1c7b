"""Nearest-neighbour joins and inverse-distance weighted means over 2D points."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hearthline.operators.arrays import (
    knn_candidate_masks,
    pairwise_distances,
    weighted_kth_smallest,
)
from hearthline.operators.keys import salted_lookup_join
from hearthline.operators.site_search import (
    XY,
    SiteExtent,
    SearchLimits,
    NeighbourhoodSpec,
    Sites,
    search_sites,
)
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize

# Limits on approximating distant points by their centroid. These keep means well within 1% of the exact values.
MAX_BOX_FRACTION = 1 / 400
MAX_BOX_ANGLE = 0.3


class NearestNeighbours:
    """k-nearest-neighbour search over ``points``, which have a unique ``id`` and non-null ``x``, ``y`` and ``value``.

    Distance is Euclidean after dividing each axis by the points' standard deviation on that axis.
    The first column of a query DataFrame must be its row id. Queries and points are both scanned several times.
    """

    def __init__(self, points: DataFrame, limits: SearchLimits = SearchLimits()):
        self.points = points
        self.layout = limits
        scale_exprs = [
            f"IF(min({axis}) < max({axis}), stddev_samp({axis}), 1D)" for axis in XY
        ]
        sites = points.groupBy(*XY).agg(
            expr("count(*) AS n"),
            expr("sum(value) AS total"),
            expr("sum(abs(value)) AS magnitude"),
        )
        stats_df = points.selectExpr(
            "count(*)", "array(min(x), min(y), max(x), max(y))", *scale_exprs
        )
        self.sites, (self.count, bounds, *self.scale) = run_concurrently(
            points.sparkSession, partial(materialize, sites), stats_df.first
        )
        self.extent = SiteExtent(self.count, bounds)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Join each query with non-null ``x`` and ``y`` to its exact k nearest points, breaking ties by lowest id.

        Adds ``neighbour_no``, ``distance`` and the point's ``id`` and ``value``.
        """
        schema = "x double, y double, site_x double, site_y double, distance double"
        callback = partial(_find_nearest_sites, k=k, scale=self.scale)
        query_points = queries.select(*XY).dropna().distinct()
        nearest_sites = search_sites(
            query_points,
            self.sites,
            self.extent,
            NeighbourhoodSpec([k], self.scale),
            callback,
            schema,
            self.layout,
        )

        # Points at the same site always tie on distance, so only the k lowest ids per site can be selected.
        candidates = _top_k_per_location(self.points, ["id"], k).selectExpr(
            "x AS site_x", "y AS site_y", "id", "value"
        )
        pairs = nearest_sites.join(candidates, ["site_x", "site_y"]).drop(
            "site_x", "site_y"
        )
        return salted_lookup_join(
            queries,
            _top_k_per_location(pairs, ["distance", "id"], k),
            XY,
            queries.columns[0],
            "inner",
        )

    def with_means(
        self, queries: DataFrame, ks: Sequence[int], own_value: Column | None = None
    ) -> DataFrame:
        """Add the array column ``means``: for each k, the inverse-distance weighted mean of the k nearest points.

        Points tied at the k-th distance share the remaining slots equally. If any points coincide with
        the query, the result is their unweighted mean. When a query is itself one of the points, pass
        ``own_value`` to exclude it (leave-one-out). Means are null if there are no coordinates or no other points.

        When k grows with the number of points, a pairwise join is quadratic. To avoid this, a distant group with at most
        ``MAX_BOX_FRACTION`` of the k points and of their value is treated as one weighted point; no points are dropped.
        """
        query_df = queries.withColumn(
            "_own", lit(None).cast("double") if own_value is None else own_value
        )
        query_points = (
            query_df.dropna(subset=XY)
            .groupBy(*XY)
            .agg(expr("max(int(_own IS NOT NULL)) AS left_out"))
        )
        query_points = materialize(query_points.join(self.sites, XY, "left"))

        spec = NeighbourhoodSpec(
            [k + 1 for k in ks], self.scale, MAX_BOX_FRACTION, MAX_BOX_ANGLE
        )
        schema = "x double, y double, means array<double>"
        callback = partial(_weighted_neighbour_means, ks=list(ks), scale=self.scale)
        unmatched_points = query_points.where("n IS NULL OR n = left_out").select(*XY)
        neighbour_means = search_sites(
            unmatched_points,
            self.sites,
            self.extent,
            spec,
            callback,
            schema,
            self.layout,
        )

        lookup_df = query_points.join(neighbour_means, XY, "left").selectExpr(
            *XY, "n AS _n", "total AS _total", "means"
        )
        site_mean_sql = (
            "try_divide(_total - coalesce(_own, 0), _n - int(_own IS NOT NULL))"
        )
        means = expr(
            f"IF({site_mean_sql} IS NULL, means, array_repeat({site_mean_sql}, {len(ks)}))"
        )
        joined_df = salted_lookup_join(
            query_df, lookup_df, XY, queries.columns[0], "left"
        )
        return joined_df.withColumn("means", means).drop("_own", "_n", "_total")


def _top_k_per_location(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first k rows per location, ranked in ``neighbour_no``."""
    row_number = F.row_number().over(Window.partitionBy(*XY).orderBy(*order_by))
    return df.withColumn("neighbour_no", row_number).where(col("neighbour_no") <= k)


def _find_nearest_sites(
    places: np.ndarray, sites: Sites, k: int, scale: Sequence[float]
) -> pa.RecordBatch:
    """Pair each query point with all sites within its k-th nearest neighbour distance."""
    ((core, boundary),) = knn_candidate_masks(
        places, sites.locations, sites.n, scale, [k]
    )
    locations = sites.locations[core | boundary]
    counts = sites.n[core | boundary]
    distances = pairwise_distances(places, locations, scale)
    query_idx, site_idx = np.nonzero(
        distances <= weighted_kth_smallest(distances, counts, [k])
    )
    columns = [
        *places[query_idx].T,
        *locations[site_idx].T,
        distances[query_idx, site_idx],
    ]
    return pa.record_batch(columns, names=[*XY, "site_x", "site_y", "distance"])


def _weighted_neighbour_means(
    places: np.ndarray, sites: Sites, ks: list[int], scale: Sequence[float]
) -> pa.RecordBatch:
    """Compute the weighted means for each query point, excluding the single point that may coincide with it."""
    masks = knn_candidate_masks(places, sites.locations, sites.n, scale, ks)
    is_candidate = np.any([core | boundary for core, boundary in masks], axis=0)
    sums = np.column_stack([sites.n[is_candidate], sites.total[is_candidate]])
    distances = pairwise_distances(
        places, np.asfortranarray(sites.locations[is_candidate]), scale
    )
    is_self = distances == 0
    distances[is_self] = np.inf
    inverse_distances = 1 / distances

    means = []
    for k, (core, boundary) in zip(ks, masks, strict=True):
        core, boundary = core[is_candidate], boundary[is_candidate]
        remaining_k = (
            k - sums[core, 0].sum() + (is_self & core).any(axis=1, keepdims=True)
        )
        total_weight, weighted_sum = (
            inverse_distances @ (sums * core[:, None])
            + _inverse_distance_sums(
                distances[:, boundary], sums[boundary], remaining_k
            )
        ).T
        means.append(
            np.divide(
                weighted_sum,
                total_weight,
                out=np.full(len(places), np.nan),
                where=total_weight > 0,
            )
        )
    flat_means = pa.array(np.column_stack(means).ravel(), from_pandas=True)
    mean_lists = pa.ListArray.from_arrays(
        np.arange(len(places) + 1) * len(ks), flat_means
    )
    return pa.record_batch([*places.T, mean_lists], names=[*XY, "means"])


def _inverse_distance_sums(
    distances: np.ndarray, sums: np.ndarray, remaining_k: np.ndarray
) -> np.ndarray:
    """Sum count / distance and total / distance over each query's ``remaining_k`` nearest points, prorating ties."""
    radius = weighted_kth_smallest(distances, sums[:, 0], [remaining_k])
    inside_mask = (distances < radius).astype(float)
    tied_sums = (distances == radius).astype(float) @ sums
    tied_fraction = ((remaining_k - inside_mask @ sums[:, :1]) / tied_sums[:, :1]).clip(
        max=1
    )
    return (inside_mask / distances) @ sums + tied_sums * tied_fraction / radius
