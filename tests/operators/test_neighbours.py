"""Compare nearest-neighbour search with brute force, using the default spatial index and a deep one of small boxes."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql.functions import col

from hearthline.operators.neighbours import NearestNeighbours
from hearthline.operators.site_search import SearchLimits
from tests import brute_force
from tests.builders import frame, from_pandas
from tests.helpers import to_pandas, assert_same_rows, collect_tuples

LAYOUTS = {
    "default": SearchLimits(),
    "deep": SearchLimits(top_boxes=8, fan_out=8, tile_places=16),
}


def town(num_sales: int) -> pd.DataFrame:
    """Generate clustered sales: a third at one location, a few spatial outliers, and some with 10x values."""
    rng = np.random.default_rng(4)
    coords = (
        rng.normal(size=(5, 2))[rng.integers(0, 5, num_sales)]
        + rng.normal(size=(num_sales, 2)) * 0.2
    )
    coords[: num_sales // 3] = coords[0]
    coords[-3:] += 8
    values = (250 + 60 * np.sin(3 * coords).sum(axis=1)) * rng.lognormal(
        0, 0.2, num_sales
    )
    values[rng.random(num_sales) < 0.003] *= 10
    return pd.DataFrame(
        {
            "id": rng.permutation(num_sales),
            "x": coords[:, 0],
            "y": coords[:, 1],
            "value": values,
        }
    )


def distances_from(points: pd.DataFrame, query) -> np.ndarray:
    return np.hypot(
        (points.x - query.x) / points.x.std(), (points.y - query.y) / points.y.std()
    ).to_numpy()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_neighbours_match_brute_force(spark, layout):
    points = town(600)
    coords = points[150:260][["x", "y"]]
    edge_cases = pd.DataFrame({"x": [-90.0, None], "y": 50.0})
    queries = pd.concat(
        [coords, coords + 0.01, edge_cases], ignore_index=True
    ).reset_index(names="q")
    expected = []
    for query in queries.dropna().itertuples():
        nearest = points.assign(distance=distances_from(points, query)).sort_values(
            ["distance", "id"]
        )[:10]
        expected.append(nearest.assign(q=query.q, neighbour_no=range(1, 11)))
    actual = NearestNeighbours(from_pandas(spark, points), LAYOUTS[layout]).nearest(
        from_pandas(spark, queries), 10
    )
    columns = ["q", "neighbour_no", "id", "distance", "value"]
    assert_same_rows(actual.select(*columns), pd.concat(expected)[columns])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_neighbours_tied_at_kth_distance_share_weight(spark, layout):
    inner = [
        (1, 1.0, 0.0, 10.0),
        (2, -1.0, 0.0, 20.0),
        (3, 0.0, 1.0, 30.0),
        (4, 0.0, -1.0, 40.0),
    ]
    outer = [(id + 4, 2 * x, 2 * y, 100.0) for id, x, y, _ in inner]
    knn = NearestNeighbours(
        frame(spark, "id bigint, x double, y double, value double", inner + outer),
        LAYOUTS[layout],
    )
    knn.scale = [1.0, 1.0]
    queries = frame(spark, "x double, y double", [(0.0, 0.0), (1.0, 0.0), (None, 0.0)])
    assert collect_tuples(knn.with_means(queries, [1, 6]), "x", "means") == [
        (0, [25, 40]),
        (1, [10, 10]),
        (None, None),
    ]


@pytest.mark.parametrize(
    "layout", [SearchLimits(), SearchLimits(top_boxes=700, fan_out=8, tile_places=4)]
)
def test_approximate_means_are_within_half_a_percent(spark, layout):
    points, ks = town(60_000), [600, 6000, 15_000]
    queries = pd.concat([points[19_990:20_150], points[-3:]])
    knn = NearestNeighbours(from_pandas(spark, points), layout)
    for query in to_pandas(
        knn.with_means(from_pandas(spark, queries), ks, own_value=col("value"))
    ).itertuples():
        not_self = (points.id != query.id).to_numpy()
        distances, values = (
            distances_from(points, query)[not_self],
            points.value.to_numpy()[not_self],
        )
        expected = [brute_force.inverse_distance_mean(distances, values, k) for k in ks]
        assert list(query.means) == pytest.approx(expected, rel=5e-3)


def test_memory_is_bounded_when_scattered_queries_cover_most_points(spark, monkeypatch):
    def with_memory_check(func):
        def wrapper(tile, candidates):
            tracemalloc.start()
            result = func(tile, candidates)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 20e6:
                raise MemoryError(f"a tile took {peak} bytes")
            return result

        return wrapper

    original = PandasCogroupedOps.applyInArrow
    monkeypatch.setattr(
        PandasCogroupedOps,
        "applyInArrow",
        lambda self, func, schema: original(self, with_memory_check(func), schema),
    )
    points = pd.DataFrame(
        np.random.default_rng(5).random((40_000, 3)), columns=["x", "y", "value"]
    )
    points = points.reset_index(names="id")
    ks = [400, 4000]
    knn = NearestNeighbours(from_pandas(spark, points))
    actual = to_pandas(
        knn.with_means(from_pandas(spark, points[:32]), ks, own_value=col("value"))
    )
    assert len(actual) == 32
    for query in actual.itertuples():
        not_self = (points.id != query.id).to_numpy()
        distances, values = (
            distances_from(points, query)[not_self],
            points.value.to_numpy()[not_self],
        )
        assert list(query.means) == pytest.approx(
            [brute_force.inverse_distance_mean(distances, values, k) for k in ks]
        )
