"""Compare quantiles, least squares, smoothing and clustering with NumPy reference implementations."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from hearthline.operators.curves import fit_loess_curves
from hearthline.operators.embedding import fit_map, project_onto_map
from hearthline.operators.medoids import FeatureDataset
from hearthline.operators.quantiles import exact_quantile, with_robust_z
from hearthline.operators.regression import LinearModel, Term, fit_least_squares
from hearthline.operators.sparse_solver import ConvergenceError, solve
from tests import brute_force
from tests.builders import frame, from_pandas
from tests.helpers import to_pandas, assert_same_rows, collect_tuples, utc


@pytest.fixture
def random():
    return np.random.default_rng(3)


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9])
def test_grouped_quantiles_are_exact_after_range_narrowing(spark, random, fraction):
    groups = {
        "spread": random.lognormal(size=20_000),
        "tight": np.append(1 + random.random(5000) * 1e-12, 1e9),
        "two halves": np.repeat([1.0, 9.0], 3000),
        "single": np.array([-4.0]),
        None: np.array([1.0, 2.0]),
    }
    df = frame(
        spark,
        "k string, v double",
        [(k, v) for k, values in groups.items() for v in [*values, None]],
    )
    actual = dict(
        collect_tuples(
            exact_quantile(
                df.repartition(5), ["k"], col("v"), fraction, "q", max_held=50
            )
        )
    )
    assert actual == pytest.approx(
        {k: np.quantile(values, fraction) for k, values in groups.items()}, rel=1e-15
    )


def test_global_quantile_is_exact_after_range_narrowing(spark):
    assert collect_tuples(
        exact_quantile(spark.range(100_000), [], col("id"), 0.5, "q", max_held=1000)
    ) == [(49_999.5,)]


def test_robust_z_is_null_when_mad_is_zero(spark):
    df = frame(
        spark,
        "k int, v double",
        [(1, 1.0), (1, 2.0), (1, 4.0), (1, 9.0), (2, 5.0), (2, 5.0), (2, 6.0)],
    )
    scored = collect_tuples(
        with_robust_z(df, ["k"], "v"), "v", "median", "mad", "robust_z"
    )
    assert scored[-1] == pytest.approx((9, 3, 2.2239, 6 / 2.2239))
    assert scored[-2] == (6, 5, 0, None)


def test_model_predicts_only_estimable_rows(spark, folder):
    # The training data is rank-deficient: `twice` is always 2 * x and `spare` is always 0.
    schema = "level string, x double, twice double, spare double, y double"
    intercepts = {"a": 1, '"b.': 10}
    train_rows = [
        (level, x, 2 * x, 0.0, intercept + 3 * x)
        for level, intercept in intercepts.items()
        for x in (1.0, 2.0, 4.0)
    ]
    terms = [Term(by=("level",)), Term("x"), Term("twice"), Term("spare")]
    model = fit_least_squares(
        frame(spark, schema, [*train_rows, (None, 1.0, 5.0, 5.0, 5.0)]), "y", terms
    )
    assert (model.n, model.rank, model.rmse, model.aic) == (6, 3, 0.0, None)

    test_rows = [
        ("a", 7.0, 14.0, 0.0, 22.0),
        ('"b.', 0.0, 0.0, 0.0, 10.0),
        ("a", 7.0, 14.001, 0.0, None),
    ]
    test_rows += [
        ("a", 7.0, 14.0, 1.0, None),
        ("new", 7.0, 14.0, 0.0, None),
        ("a", None, 14.0, 0.0, None),
    ]
    model.save(folder / "model")
    loaded_model = LinearModel.load(folder / "model")
    assert replace(loaded_model, levels=None) == replace(model, levels=None)
    for expected, predicted in collect_tuples(
        loaded_model.score(frame(spark, schema, test_rows), "p"), "y", "p"
    ):
        assert predicted == pytest.approx(expected)


@pytest.mark.parametrize("free_text", ["style", "garage"])
def test_absorbs_high_cardinality_factor(spark, free_text):
    level_exprs = {"style": "id % 3", "garage": "id % 3"} | {free_text: "id DIV 6"}
    df = spark.range(30_000).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in level_exprs.items())
    )
    df = df.selectExpr("*", "pmod(hash(id), 1000) AS x").selectExpr(
        "*", "(2 + style) * x + 7 * garage + 1 AS y"
    )
    model = fit_least_squares(
        df.where("id % 6 > 0"), "y", [Term(by=("garage",)), Term("x", by=("style",))]
    )
    assert (model.absorbed, len(model.shared), model.n, model.rank) == (
        free_text,
        3,
        25_000,
        5003,
    )
    assert model.score(df, "p").where("abs(p / y - 1) < 1e-6").count() == 30_000


def test_fits_two_high_cardinality_factors_and_predicts_null_when_not_estimable(spark):
    # A third of the homes have style 0, so it co-occurs with nearly every garage level.
    exprs = [
        "IF(id % 3 = 0, 0, id DIV 12) AS style",
        "pmod(hash(id, 1), 5000) AS garage",
        "pmod(hash(id), 1000) AS x",
    ]
    df = spark.range(60_000).selectExpr("id", *exprs, "pmod(hash(id, 2), 4) AS baths")
    # When a sale's style and garage occur nowhere else, only homes of the same size are estimable for that pair.
    rare_rows = [
        (-1, -1, -1, 50, 1),
        (-12, -1, -1, 50, 2),
        (-24, -1, -1, 60, 1),
        (-36, -1, 7, 50, 1),
        (-48, -2, 7, 9, 1),
    ]
    df = df.union(frame(spark, df.schema, rare_rows)).selectExpr(
        "*", "(9 + style) * x + 7 * garage + 3 * baths + 9 y"
    )
    terms = [Term(by=("garage",)), Term("x", by=("style",)), Term("baths")]
    train_df = df.where("id % 12 != 0")
    model = fit_least_squares(train_df, "y", terms)
    assert (len(model.shared), model.n, model.rmse) == (
        1,
        55_001,
        0,
    ) and model.levels.count() > 9990

    scored_df = model.score(df, "p").join(train_df, "garage", "left_semi")
    assert collect_tuples(
        scored_df.where("p IS NULL OR abs(p - y) > 0.01"), "id", "p"
    ) == [(-48, None), (-36, None), (-24, None)]


def test_iterative_and_direct_solvers_give_same_predictions(spark, random):
    columns = {name: random.zipf(1.6, 400).astype(str) for name in "ab"}
    df = from_pandas(
        spark,
        pd.DataFrame(
            columns | {"x": random.uniform(1, 9, 400), "y": random.normal(size=400)}
        ),
    )
    terms = [Term(), Term(by=("a",)), Term("x", by=("b",)), Term("x")]
    direct, iterative = (
        fit_least_squares(df.where("y < 0.7"), "y", terms, max_dense)
        for max_dense in (999, 0)
    )
    assert (
        direct.rank
        and iterative.rank is None
        and iterative.rss == pytest.approx(direct.rss)
    )
    expected = direct.score(df, "p")
    assert 0 < expected.where("p IS NULL").count() < 50
    assert_same_rows(iterative.score(df, "p"), expected, absolute=1e-7)


def test_sparse_solver_converges_across_blocks_or_raises(spark, random):
    # A tridiagonal system split into two blocks, coupled by a single pair of unknowns.
    dense = np.eye(40) + 0.3 * (np.eye(40, k=1) + np.eye(40, k=-1))
    entries_df = frame(
        spark,
        "a int, b int, value double",
        [(a, b, dense[a, b]) for a, b in np.argwhere(dense)],
    )
    rhs = random.normal(size=(40, 2)) * [1, 0]
    rhs_df = frame(spark, "a int, right array<double>", list(enumerate(rhs.tolist())))
    actual = [
        solution
        for _, solution in collect_tuples(
            solve(entries_df, rhs_df, 2, block_entries=59)
        )
    ]
    np.testing.assert_allclose(actual, np.linalg.solve(dense, rhs), atol=1e-9)
    with pytest.raises(ConvergenceError):
        solve(entries_df, rhs_df, 2, block_entries=59, max_steps=1)


@pytest.mark.usefixtures("many_partitions")
def test_loess_matches_brute_force_for_small_bursty_group_and_large_group(
    spark, random
):
    burst_times = (
        1.595e9 + np.repeat([0, 86_400], 20) + random.uniform(0, 240, 40).round()
    )
    times = {
        "few": burst_times,
        "many": np.append(1.59e9 + random.uniform(0, 1.3e7, 60_000).round(), 1.58e9),
    }
    pdf = pd.concat(
        pd.DataFrame({"k": k, "s": s, "v": random.normal(size=len(s)) * 0.05})
        for k, s in times.items()
    )
    df = from_pandas(spark, pdf).withColumn("t", timestamp_seconds("s"))
    curves = to_pandas(fit_loess_curves(df, "k", "t", "v", 0.75, 40))
    assert len(curves) == 80 and curves.fitted.notna().all()
    for key, curve in curves.groupby("k"):
        values, num_neighbours = pdf.v[pdf.k == key].values, len(times[key]) * 3 // 4
        expected = [
            brute_force.loess(
                (times[key] - ts.timestamp())[:, None], values, num_neighbours
            )
            for ts in curve["at_time"]
        ]
        np.testing.assert_allclose(curve.fitted, expected, rtol=1e-7, atol=1e-7)


def test_loess_requires_three_distinct_timestamps(spark):
    rows = [("a", utc(f"2020-01-0{1 + n % 3}"), 1.0) for n in range(30)]
    df = frame(spark, "k string, t timestamp, v double", rows)
    assert set(
        collect_tuples(fit_loess_curves(df, "k", "t", "v", 0.75, 5), "fitted")
    ) == {(None,)}


@pytest.mark.usefixtures("many_partitions")
def test_medoids_are_near_optimal_and_embedding_preserves_clusters(spark, random):
    labels = random.choice(4, 900, p=[0.55, 0.25, 0.15, 0.05])
    numeric = pd.DataFrame(
        {
            "a": labels + random.normal(size=900) * 0.3,
            "b": random.random(900),
            "constant": 1.0,
        }
    )
    categorical = pd.DataFrame(
        {
            name: np.where(random.random(900) < 0.8, labels, 9).astype(str)
            for name in "pqr"
        }
    )
    numeric, categorical = (
        pdf.mask(random.random(pdf.shape) < [0.1, 0.1, 0])
        for pdf in (numeric, categorical)
    )
    df = from_pandas(
        spark, pd.concat([numeric, categorical], axis=1).reset_index(names="key")
    )

    dataset, repartitioned = (
        FeatureDataset(d, "key", list(numeric), list(categorical))
        for d in (df, df.repartition(3))
    )
    medoids = dataset.medoids(4, candidates=64)
    assert medoids["id"] == repartitioned.medoids(4, candidates=64)["id"]

    projected = to_pandas(
        project_onto_map(dataset, fit_map(dataset), medoids)
    ).sort_values("id")
    assert projected.distance.sum() <= 1.05 * brute_force.best_medoid_cost(
        brute_force.gower_distances(numeric, categorical), 4, 3
    )
    coords = projected[["x", "y"]].to_numpy()
    nearest_idx = (
        np.linalg.norm(coords[:, None] - coords, axis=2) + np.diag(np.full(900, np.inf))
    ).argmin(axis=1)
    assert (labels[nearest_idx] == labels).mean() > 0.9


def test_clustering_and_embedding_use_bounded_memory_on_large_batches(
    spark, random, monkeypatch
):
    def with_memory_check(func):
        def wrapper(batches):
            buffered_batches = list(batches)
            tracemalloc.start()
            result = list(func(iter(buffered_batches)))
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 60e6:
                raise MemoryError(f"a task took {peak} bytes")
            return iter(result)

        return wrapper

    features = pd.DataFrame(random.random((8000, 24))).add_prefix("trait")
    df = from_pandas(spark, features.reset_index(names="key")).repartition(1)
    original = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda self, func, schema: original(self, with_memory_check(func), schema),
    )
    dataset = FeatureDataset(df, "key", list(features), [])
    projected = project_onto_map(
        dataset, fit_map(dataset), dataset.medoids(2, candidates=8)
    )
    assert sorted(to_pandas(projected).dropna().id) == list(range(8000))
