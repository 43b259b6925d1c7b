"""Distributed spatial search that matches any number of query points to their nearby sites.

A site is a distinct location with the count ``n``, the ``total`` and the ``magnitude`` (sum of absolute
values) of its points, so even a skewed location, such as a building with a third of all sales, is one row.

Sites are sorted along a Hilbert curve and packed into nested bounding boxes of equal counts, as in a
Hilbert R-tree. Query points (``places``) are partitioned into tiles along the same curve. Each tile traverses
the tree top-down: at each level it prunes out-of-range boxes, approximates small distant ones as single
points, and joins the rest to their children. The sites table is never collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import StructType

from hearthline.operators.arrays import (
    knn_candidate_masks,
    pairwise_distances,
    hilbert_indices,
    weighted_kth_smallest,
    to_matrix,
    iter_row_chunks,
)
from hearthline.operators.ordering import with_global_row_number
from hearthline.session import run_concurrently, task_count
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize

XY = ["x", "y"]

# Tasks process nearby query points in groups, which are split further if they produce too many query-site pairs.
MAX_GROUP_QUERIES = 32
MAX_GROUP_PAIRS = 250_000


class Sites(NamedTuple):
    """Column arrays for sites, or for the boxes that approximate them."""

    locations: np.ndarray
    n: np.ndarray
    total: np.ndarray


# Takes a group of nearby query points and their candidate sites, and returns the result rows.
SearchCallback = Callable[[np.ndarray, Sites], pa.RecordBatch]


class SearchLimits(NamedTuple):
    """Size limits for the search tree and query tiles."""

    top_boxes: int = 2048
    fan_out: int = 16
    tile_places: int = 512


class SiteExtent(NamedTuple):
    """An upper bound on the number of sites, and their bounding box as (min x, min y, max x, max y)."""

    count: int
    corners: Sequence[float]


class NeighbourhoodSpec(NamedTuple):
    """A query point's neighbourhood: its ``ks`` nearest points, with each axis divided by its ``scale``.

    A box approximates its sites only if it holds at most ``box_share`` of the k points and of their
    magnitude, and its diagonal is less than ``box_angle`` times its distance. With both at zero, the search is exact.
    """

    ks: Sequence[int]
    scale: Sequence[float]
    box_share: float = 0.0
    box_angle: float = 0.0


def search_sites(
    places: DataFrame,
    sites: DataFrame,
    extent: SiteExtent,
    reach: NeighbourhoodSpec,
    answer: SearchCallback,
    schema: str,
    limits: SearchLimits,
) -> DataFrame:
    """Apply the ``answer`` callback to the distinct query points ``places`` and their candidates from the materialized ``sites``."""
    apply_callback = partial(_apply_search_callback, answer, reach)
    if not extent.count:
        return create_local_df(sites.sparkSession, [], StructType.fromDDL(schema))

    with_hilbert_ids = partial(
        _with_curve_ids,
        curve=_make_hilbert_indexer(*np.reshape(extent.corners, (2, 2)), reach.scale),
    )
    tiles, levels = run_concurrently(
        sites.sparkSession,
        lambda: with_hilbert_ids(places).selectExpr(
            f"int(id DIV {limits.tile_places}) AS tile", *XY
        ),
        lambda: _build_box_tree(with_hilbert_ids(sites), extent.count, limits),
    )
    top_level = levels.pop()
    top_boxes = top_level.toArrow()
    candidate_schema = top_level.selectExpr("*", "true AS opened", "0 AS tile").schema

    def group_by_tile(rows: DataFrame):
        return rows.repartitionById(task_count(rows.sparkSession), "tile").groupBy(
            "tile"
        )

    candidates = group_by_tile(tiles).applyInArrow(
        lambda tile: _select_candidate_boxes(tile, top_boxes, reach), candidate_schema
    )
    while True:
        boxes = _expand_boxes(candidates, levels.pop(), limits)
        cogrouped = group_by_tile(tiles).cogroup(
            group_by_tile(boxes if levels else boxes.select(*XY, "n", "total", "tile"))
        )
        if not levels:
            return cogrouped.applyInArrow(
                lambda tile, near: pa.Table.from_batches(apply_callback(tile, near)),
                schema,
            )
        candidates = cogrouped.applyInArrow(
            lambda tile, near: _select_candidate_boxes(
                tile, near.drop_columns("tile"), reach
            ),
            candidate_schema,
        )


def _apply_search_callback(
    answer: SearchCallback,
    reach: NeighbourhoodSpec,
    places: pa.Table | pa.RecordBatch,
    near: pa.Table,
) -> Iterator[pa.RecordBatch]:
    if places.num_rows and near.num_rows:
        sites = Sites(to_matrix(near, XY), *to_matrix(near, ["n", "total"]).T)
        chunks = (
            chunk
            for group in _group_query_points(places, reach.scale)
            for chunk in _split_and_prune(group, sites, reach)
        )
        yield pa.concat_batches([answer(*chunk) for chunk in chunks])


def _split_and_prune(
    group: np.ndarray, sites: Sites, reach: NeighbourhoodSpec
) -> Iterator[tuple[np.ndarray, Sites]]:
    """Yield subgroups with their candidate sites, each with one query point or at most ``MAX_GROUP_PAIRS`` pairs.

    For a scattered group nearly every site is a candidate, so halving the group allows more to be pruned.
    """
    if len(group) * len(sites.n) > MAX_GROUP_PAIRS:
        ((core, boundary),) = knn_candidate_masks(
            group, sites.locations, sites.n, reach.scale, [max(reach.ks)]
        )
        sites = Sites(*(column[core | boundary] for column in sites))
    if len(group) == 1 or len(group) * len(sites.n) <= MAX_GROUP_PAIRS:
        yield group, sites
    else:
        for half in np.array_split(group, 2):
            yield from _split_and_prune(half, sites, reach)


def _group_query_points(
    places: pa.Table | pa.RecordBatch, scale: Sequence[float]
) -> list[np.ndarray]:
    points = to_matrix(places, XY)
    sorted_points = points[
        hilbert_indices(points, points.min(axis=0), points.max(axis=0), scale).argsort()
    ]
    return np.split(
        sorted_points, range(MAX_GROUP_QUERIES, len(sorted_points), MAX_GROUP_QUERIES)
    )


def _make_hilbert_indexer(
    low: np.ndarray, high: np.ndarray, scale: Sequence[float]
) -> Callable:
    """Return a UDF that maps x and y to a Hilbert index within the bounding box from ``low`` to ``high``."""

    def compute_hilbert_index(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array(hilbert_indices(np.column_stack([xs, ys]), low, high, scale))

    return arrow_udf(compute_hilbert_index, "bigint")


def _with_curve_ids(rows: DataFrame, curve: Callable) -> DataFrame:
    numbered_df = with_global_row_number(
        rows.withColumn("along", curve(*XY)), ["along", *XY], "id"
    )
    return numbered_df.withColumn("id", col("id") - 1).drop("along")


def _build_box_tree(
    sites: DataFrame, node_count: int, limits: SearchLimits
) -> list[DataFrame]:
    """Build the tree levels bottom-up from the sites until the top level is small enough to send to every task."""
    corner_exprs = ["x AS x0", "y AS y0", "x AS x1", "y AS y1"]
    levels = [
        sites.selectExpr(
            "id", "0 AS level", *XY, *corner_exprs, "n", "total", "magnitude"
        )
    ]
    agg_exprs = [
        "max(level) + 1 AS level",
        "sum(n * x) / sum(n) AS x",
        "sum(n * y) / sum(n) AS y",
    ]
    agg_exprs += ["min(x0) AS x0", "min(y0) AS y0", "max(x1) AS x1", "max(y1) AS y1"]
    agg_exprs += ["sum(n) AS n", "sum(total) AS total", "sum(magnitude) AS magnitude"]
    while len(levels) == 1 or node_count > limits.top_boxes:
        parents = levels[-1].groupBy(expr(f"id DIV {limits.fan_out} AS id"))
        levels.append(materialize(parents.agg(*map(expr, agg_exprs))))
        node_count = ceil(node_count / limits.fan_out)
    return levels


def _expand_boxes(
    chosen: DataFrame, children: DataFrame, limits: SearchLimits
) -> DataFrame:
    """Return each tile's boxes, replacing those flagged as ``opened`` with their children."""
    box_sql = f"struct({', '.join(children.columns)})"
    # Unexpanded boxes get a negative join key so that they match no children.
    parents = chosen.selectExpr(
        "tile", "IF(opened, id, -1 - tile) AS parent", f"{box_sql} AS box"
    )
    keyed_children = children.selectExpr(
        f"id DIV {limits.fan_out} AS parent", f"{box_sql} AS child"
    )
    return parents.join(keyed_children, "parent", "left").selectExpr(
        "inline(array(coalesce(child, box)))", "tile"
    )


class Boxes(NamedTuple):
    """Bounding box corners and per-axis scale factors."""

    low: np.ndarray
    high: np.ndarray
    scale: Sequence[float]

    def only(self, chosen: np.ndarray) -> "Boxes":
        return Boxes(self.low[chosen], self.high[chosen], self.scale)

    def distances_from(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum distances from each query point to each box."""
        min_dist_sq = max_dist_sq = 0.0
        for low, high, coords, axis_scale in zip(
            self.low.T, self.high.T, places.T, self.scale, strict=True
        ):
            below = (low - coords[:, None]) / axis_scale
            above = (coords[:, None] - high) / axis_scale
            min_dist_sq = min_dist_sq + np.square(np.maximum(below, above).clip(min=0))
            max_dist_sq = max_dist_sq + np.square(np.minimum(below, above))
        return np.sqrt(min_dist_sq), np.sqrt(max_dist_sq)


def _select_candidate_boxes(
    tile: pa.Table, box_table: pa.Table, reach: NeighbourhoodSpec
) -> pa.Table:
    """Return a tile's candidate boxes, flagging as ``opened`` those too heavily weighted or too close to approximate."""
    boxes = Boxes(
        to_matrix(box_table, ["x0", "y0"]),
        to_matrix(box_table, ["x1", "y1"]),
        reach.scale,
    )
    level, counts, magnitude = to_matrix(box_table, ["level", "n", "magnitude"]).T
    diagonal = np.hypot(*((boxes.high - boxes.low) / reach.scale).T)
    is_candidate, should_expand = np.zeros((2, box_table.num_rows), bool)
    for group in _group_query_points(tile, reach.scale):
        dist_lower_bound, candidates_per_k = _group_candidate_boxes(
            group, boxes, counts, reach.ks
        )
        for k, box_idx in zip(reach.ks, candidates_per_k, strict=True):
            max_count = k * reach.box_share
            mean_magnitude = magnitude[box_idx].sum() / counts[box_idx].sum()
            is_candidate[box_idx] = True
            should_expand[box_idx] |= (counts[box_idx] > max_count) | (
                magnitude[box_idx] > max_count * mean_magnitude
            )
        needs_exact_check = (
            is_candidate
            & ~should_expand
            & (level > 0)
            & (diagonal >= reach.box_angle * dist_lower_bound)
        )
        for chunk in iter_row_chunks(np.flatnonzero(needs_exact_check), len(group)):
            min_dist = boxes.only(chunk).distances_from(group)[0].min(axis=0)
            should_expand[chunk] = diagonal[chunk] >= reach.box_angle * min_dist
    flagged_boxes = box_table.append_column(
        "opened", pa.array(should_expand & (level > 0))
    )
    return flagged_boxes.append_column(
        "tile", pa.repeat(tile["tile"][0], box_table.num_rows)
    ).filter(is_candidate)


def _group_candidate_boxes(
    group: np.ndarray, boxes: Boxes, counts: np.ndarray, ks: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a lower bound on the group's distance to each box, and the candidate box indices for each k.

    The search is limited to a radius guaranteed to contain k points. If the group is compact relative to
    that radius, checking its centroid is enough; otherwise each query point is checked individually.
    """
    centroid = group.mean(axis=0, keepdims=True)
    margin = 2.001 * pairwise_distances(centroid, group, boxes.scale).max()
    min_dist, max_dist = boxes.distances_from(centroid)
    radii = weighted_kth_smallest(max_dist, counts, ks) + margin
    box_idx = np.flatnonzero(min_dist <= radii.max())
    is_scattered = 3 * margin > radii.min()
    masks = (
        _any_candidate_mask(group, boxes.only(box_idx), counts[box_idx], ks)
        if is_scattered
        else min_dist[:, box_idx] <= radii.T
    )
    return min_dist[0] - margin, [box_idx[mask] for mask in masks]


def _any_candidate_mask(
    group: np.ndarray, boxes: Boxes, counts: np.ndarray, ks: Sequence[int]
) -> np.ndarray:
    """Return, for each k, a mask of the boxes that are candidates for any query point in the group."""
    is_candidate = np.zeros((len(ks), len(counts)), bool)
    for query_points in iter_row_chunks(group, len(counts)):
        min_dist, max_dist = boxes.distances_from(query_points)
        is_candidate |= [
            (min_dist <= radius[:, None]).any(axis=0)
            for radius in weighted_kth_smallest(max_dist, counts, ks).T
        ]
    return is_candidate
