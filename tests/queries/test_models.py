"""Test the model queries against dense NumPy reference fits on rows prepared by DuckDB."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hearthline.queries.valuation import formula_model_holdout
from tests import brute_force
from tests.helpers import to_pandas, assert_same_rows, utc

FORMULAS = {
    "complex": [
        (None, ["area", "style_bin"]),
        ("sqft_dummy", ["area"]),
        ("bathrooms", []),
        ("parcel_size", []),
        ("height", ["is_condo"]),
    ],
    "simple": [(None, []), ("sqft_tla", ["area"])],
}
DISTRICTS = {
    "B3H": "South End",
    "B3J": "Downtown",
    "B3K": "North End",
    "B3L": "West End",
}
DISPLAY_COLUMNS = "row_no pid scrape_date street_label url place_label pred_text price_text sqft_mla value_score".split()
CATEGORICAL_COLUMNS = """city lot_size agent_key prop_type building_style heating land_features water sewer foundation basement
    driveway fuel_type roof garage waterfront rental_equipment on_peninsula""".split()


def fit(df: pd.DataFrame, terms: list[tuple], is_train) -> tuple[np.ndarray, int]:
    return brute_force.least_squares(
        brute_force.design_matrix(df, terms), df.price, is_train
    )


def test_saved_formula_predictions_match_dense_fits(results):
    df = results.by_sql("formula_model_features")
    df = df.assign(
        height=np.log2(df.storey + 1), aged_area=df.sqft_dummy * df.building_age
    )
    assessed_terms = [
        (None, ["area"]),
        ("assessment_k", ["style_bin"]),
        (None, ["agent_key"]),
    ]
    assessed_terms += [
        (column, [])
        for column in ("sqft_dummy", "building_age", "aged_area", "condo_fee")
    ]
    targets = {"complex": df.price, "assessed": np.log2(df.price.where(df.price > 0))}
    expected = []
    for name, terms in {
        "complex": FORMULAS["complex"],
        "assessed": assessed_terms,
    }.items():
        design = brute_force.design_matrix(df, terms)
        is_train = (
            (df.status == "Sold") & targets[name].notna() & ~np.isnan(design[:, 0])
        )
        predicted, _ = brute_force.least_squares(design, targets[name], is_train)
        fit_columns = {
            "trained": is_train,
            "actual": targets[name],
            "predicted": predicted,
        }
        expected.append(
            pd.DataFrame({"model_name": name, "row_no": df.row_no} | fit_columns)
        )
    assert_same_rows(results["fit_price_formulas"], pd.concat(expected), rel=1e-6)


def valuation_fit(df: pd.DataFrame, is_train: pd.Series) -> np.ndarray:
    inputs = df.assign(
        local=df.rate * df.sqft.replace(0, np.nan),
        age=df.building_age.fillna(df.building_age[is_train].mean()),
        access=df.waterfront.fillna("").str.contains("Access:"),
    )
    terms = [
        (None, []),
        ("local", ["style"]),
        (None, ["garage"]),
        ("bathrooms", []),
        ("age", []),
        ("access", []),
    ]
    return fit(inputs, terms, is_train)[0]


@pytest.fixture(scope="module")
def features(results):
    df = results.by_sql("formula_model_features")
    return df.assign(height=np.log2(df.storey + 1))


@pytest.fixture(scope="module")
def valued(results):
    df = results.by_sql("homes_to_value").merge(
        results.by_sql("neighbour_rates")[["row_no", "rate"]]
    )
    is_sold = df.row_role == "sold"
    df["pred_price"] = valuation_fit(df, is_sold)
    df = brute_force.value_scores(df[~is_sold & (df.pred_price < 1.5e6)], "pred_price")

    place = df.postal_first.map(DISTRICTS).fillna(df.city)
    return df.assign(
        scrape_date=df.datetime.dt.date,
        street_label=(df.unit + "-").fillna("") + df.street,
        place_label=place.mask(place.str.len() > 16, place.str[:13] + "..."),
        pred_text=df.pred_price.map(
            lambda amount: f"${round(amount):,}".replace("$-", "-$")
        ),
        price_text=df.price.map(lambda amount: f"${round(amount):,}"),
        value_score=(100 * df.xsv_z).round().astype("Int64"),
    )


@pytest.fixture(scope="module")
def offers(results, features):
    """Return the sorted ``row_no`` values of listings still for sale, and their Gower distance matrix."""
    df = features[features.row_no.isin(results.by_sql("still_for_sale").row_no)]
    df = df.merge(
        results.by_sql("metro_readings"), on="row_no", suffixes=("", "_stored")
    ).sort_values("row_no")
    df["rate"] = df.price / df.sqft_mla.replace(0, np.nan)
    df["on_peninsula"] = df.loc_bin == "Halifax Peninsula"
    numeric_features = df[
        ["rate", "bedrooms", "bathrooms", "sqft_mla", "parcel_size", "building_age"]
    ]
    return df.row_no.to_numpy(), brute_force.gower_distances(
        numeric_features, df[CATEGORICAL_COLUMNS]
    )


def top_parcels(
    df: pd.DataFrame, sort_column: str, ascending: bool, limit: int | None = 15
) -> pd.DataFrame:
    top_df = df.sort_values(
        [sort_column, "row_no"], ascending=[ascending, True]
    ).drop_duplicates("pid")[:limit]
    return top_df.assign(sort_no=np.arange(len(top_df)) + 1)


def test_valuation(results, valued):
    columns = ["row_no", "pid", "price", "pred_price", "xsv", "xsv_pct", "xsv_z"]
    assert_same_rows(results["value_open_listings"], valued[columns], absolute=1e-4)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_backtest(results, exclude_self):
    df = results.by_sql("homes_to_value").query("row_role == 'sold'")
    df = df.merge(results.by_sql("valuation_rows")[["row_no", "lat", "lon"]])
    is_train = df.datetime < utc("2020-08-10 14:00")
    sales = df[is_train].dropna(subset=["lat", "lon", "per_sqft"])
    ids = sales.row_no.to_numpy()
    coords = sales[["lat", "lon"]].to_numpy()
    rates = sales.per_sqft.to_numpy()

    def estimate_neighbour_rate(row) -> float:
        is_candidate = (ids != row.row_no) | (not exclude_self)
        distances = np.linalg.norm(
            (coords[is_candidate] - [row.lat, row.lon]) / coords.std(axis=0, ddof=1),
            axis=1,
        )
        return brute_force.inverse_distance_mean(
            distances, rates[is_candidate], max(1, is_train.sum() * 3 // 100)
        )

    df["rate"] = df.dropna(subset=["lat", "lon"]).apply(estimate_neighbour_rate, axis=1)
    for group_key in (df.postal_first.fillna(""), df.area.fillna("")):
        df["rate"] = df.rate.fillna(
            group_key.map(df.per_sqft[is_train].groupby(group_key).mean())
        )
    errors = (valuation_fit(df, is_train) - df.price)[~is_train]
    counts = {
        "exclude_self": exclude_self,
        "n": len(errors),
        "n_valued": errors.count(),
    }
    metrics = {
        "bias": errors.mean(),
        "mae": errors.abs().mean(),
        "rmse": (errors**2).mean() ** 0.5,
    }
    actual = results.frame("valuation_backtest")
    assert_same_rows(
        actual[actual.exclude_self == exclude_self], [counts | metrics], rel=1e-7
    )


def test_listing_table(results, valued):
    assert_same_rows(results["listing_table"], valued[DISPLAY_COLUMNS])


def test_peninsula_table(results, valued):
    latest = top_parcels(
        valued[valued.loc_bin == "Halifax Peninsula"], "datetime", ascending=False
    )
    assert_same_rows(
        results["peninsula_latest_listings"], latest[["sort_no", *DISPLAY_COLUMNS]]
    )


def test_outlier_tables(results, valued):
    recent = valued[
        valued.xsv_z.notna() & (valued.list_date.fillna(date.min) > date(2020, 8, 24))
    ]
    sides = {"undervalued": True, "overvalued": False}
    expected = pd.concat(
        top_parcels(recent, "xsv_z", ascending).assign(side=side)
        for side, ascending in sides.items()
    )
    assert_same_rows(
        results["top_value_outliers"],
        expected[["side", "sort_no", *DISPLAY_COLUMNS, "xsv_z"]],
        rel=1e-7,
    )


def test_street_watch(results, valued):
    expected = top_parcels(
        valued[valued.address.fillna("").str.contains("Gladstone")],
        "datetime",
        False,
        None,
    )
    assert_same_rows(
        results["street_watch_listings"], expected[[*DISPLAY_COLUMNS, "datetime"]]
    )


def test_formula_models(results, features):
    is_sold = features.status == "Sold"
    predictions = {
        f"{name}_pred": fit(features, terms, is_sold)[0]
        for name, terms in FORMULAS.items()
    }
    df = features[["row_no", "pid", "area", "price"]].assign(**predictions)
    for_sale_df = df[df.row_no.isin(results.by_sql("still_for_sale").row_no)]
    assert_same_rows(
        results["formula_price_models"],
        brute_force.value_scores(for_sale_df, "complex_pred"),
        1e-7,
        1e-4,
    )


def test_formula_models_fitted_on_all_rows(results, features):
    fitted = {
        f"{name}_pred": fit(features, terms, features.row_no.notna())[0]
        for name, terms in FORMULAS.items()
    }
    assert_same_rows(
        results["formula_model_fitted"],
        features[["row_no", "status", "price"]].assign(**fitted),
        1e-7,
    )


def test_formula_model_quality(results, features):
    expected = []
    for name, terms in FORMULAS.items():
        for trained_on, is_train in {
            "sold": features.status == "Sold",
            "everything": features.row_no.notna(),
        }.items():
            predictions, rank = fit(features, terms, is_train)
            residuals = (features.price - predictions)[is_train].dropna()
            n = len(residuals)
            variance = (residuals**2).mean() if len(residuals) > rank else np.nan
            metrics = {
                "rmse": variance**0.5,
                "aic": n * np.log(2 * np.pi * variance) + n + 2 * (rank + 1),
            }
            expected.append(
                {
                    "model_name": name,
                    "trained_on": trained_on,
                    "n": n,
                    "n_params": rank,
                    **metrics,
                }
            )
    assert_same_rows(results["formula_model_quality"], pd.DataFrame(expected))


def test_area_weights(results, features):
    areas = results.by_sql("metro_readings")[["row_no", "sqft_mla"]]
    sales = features[features.status == "Sold"].merge(areas)
    expected = []
    for weight_pct in range(0, 101, 25):
        weighted_sqft = (
            weight_pct / 100 * sales.sqft_mla
            + (1 - weight_pct / 100) * sales.sqft_tla
            - 750
        ).clip(lower=0)
        df = sales.assign(
            sqft_dummy=weighted_sqft.where(
                sales.sqft_mla * sales.sqft_tla != 0, sales.sqft_dummy
            )
        )
        predictions, rank = fit(df, FORMULAS["complex"], df.row_no.notna())
        residuals = (df.price - predictions).dropna()
        n = len(residuals)
        variance = (residuals**2).mean()
        expected.append(
            (
                weight_pct,
                n,
                rank,
                variance**0.5,
                n * np.log(2 * np.pi * variance) + n + 2 * (rank + 1),
            )
        )
    metrics = pd.DataFrame(
        expected, columns=["mla_weight_pct", "n", "n_params", "rmse", "aic"]
    )
    assert_same_rows(
        results["tune_area_weight"],
        metrics.assign(is_best=metrics.index == metrics.rmse.argmin()),
    )


def test_holdout_uses_exact_train_fraction_and_predicts_held_out_rows(
    results, features
):
    actual = results.frame("formula_model_holdout")
    df = features[features.status.isin(["For Sale", "Sold"])].merge(
        actual[["row_no", "split_set"]], how="left"
    )
    is_train = df.split_set == "train"
    assert is_train.sum() == round(0.8 * len(df))
    for name, terms in FORMULAS.items():
        df[f"{name}_pred"] = np.where(is_train, np.nan, fit(df, terms, is_train)[0])
    assert_same_rows(actual, df[actual.columns], rel=1e-7)


def test_holdout_predictions_beat_mean_baseline_on_uncorrupted_data(spark, data_root):
    df = to_pandas(formula_model_holdout(spark, str(data_root / "sf0.01")))
    assert (df.complex_pred - df.price).abs().mean() < 0.7 * (
        df.price.mean() - df.price
    ).abs().mean()


def test_stream_scoring_uses_simple_model(results, features):
    readings = results.by_sql("metro_readings").query(
        "status == 'For Sale' and price < 750000 and prop_type in ['Single Family', 'Condominium']"
    )
    combined = pd.concat(
        [df[["area", "sqft_tla", "price", "status"]] for df in (readings, features)]
    )
    scored = readings.assign(
        pred_price=fit(combined, FORMULAS["simple"], combined.status == "Sold")[0][
            : len(readings)
        ]
    )
    assert_same_rows(
        results["stream_price_scoring"],
        scored[["row_no", "prop_id", "area", "price", "pred_price"]],
    )


def test_description_scores(results):
    df = results.by_sql("description_sentiment_shares")
    terms = [
        (column, [])
        for column in [
            None,
            "words",
            "positive",
            "negative",
            "filler",
            "joy",
            "sadness",
            "anger",
        ]
    ]
    scores = fit(df, terms, df.row_no.notna())[0]
    expected = df[["row_no", "pid", "price", "words"]].assign(
        desc_score=scores, desc_score_z=(scores - scores.mean()) / scores.std(ddof=1)
    )
    assert_same_rows(results["description_price_scores"], expected, absolute=1e-7)


def test_clusters_are_near_optimal_with_exact_distances(results, offers):
    ids, distances = offers
    clusters = results.frame("listing_clusters").sort_values("row_no")
    medoids = np.sort(clusters.medoid_row_no.unique())
    medoid_distances = distances[:, np.searchsorted(ids, medoids)]
    assert len(medoids) == 4
    assert list(clusters.row_no) == list(ids)
    assert list(clusters.medoid_row_no) == list(
        medoids[medoid_distances.round(12).argmin(axis=1)]
    )
    np.testing.assert_allclose(
        clusters.distance, medoid_distances.min(axis=1), atol=1e-12
    )
    assert clusters.distance.sum() <= 1.05 * brute_force.best_medoid_cost(distances, 4)


def test_similarity_map_preserves_nearest_neighbours(results, offers):
    ids, distances = offers
    embedding = results.frame("listing_similarity_map").sort_values("row_no")
    assert list(embedding.row_no) == list(ids)
    assert list(embedding.medoid_row_no) == list(
        results.frame("listing_clusters").sort_values("row_no").medoid_row_no
    )
    assert sorted(embedding.cluster.unique()) == [1, 2, 3, 4]

    # Rank each listing's five nearest neighbours in the embedding by true distance: 0 is nearest, 0.5 is chance.
    coords = embedding[["x", "y"]].to_numpy()
    embedding_distances = np.linalg.norm(coords[:, None] - coords, axis=2) + np.diag(
        np.full(len(ids), np.inf)
    )
    true_ranks = distances.argsort(axis=1).argsort(axis=1) / len(ids)
    assert np.take_along_axis(
        true_ranks, embedding_distances.argsort(axis=1)[:, :5], 1
    ).mean() < 0.15 + 3 / len(ids)


def test_price_index_matches_dense_fit_week_effects(results):
    df = results.by_sql("formula_model_features").query(
        "status == 'Sold' and price > 0 and sqft_tla > 0"
    )
    sales = df[df.datetime > utc("2020-04-06")].dropna(subset=["area", "bathrooms"])
    week = sales.datetime.dt.tz_localize(None).dt.to_period("W")
    log_price = np.log2(sales.price)
    covariates = [
        pd.get_dummies(sales[["area", "style_bin"]]),
        np.log2(sales.sqft_tla),
        sales.bathrooms,
    ]
    week_effects = np.linalg.lstsq(
        np.column_stack([pd.get_dummies(week), *covariates]), log_price
    )[0][: week.nunique()]
    weekly_means = log_price.groupby(week).mean().to_numpy()

    actual = results.frame("weekly_price_index").sort_values("week_start")
    assert (
        actual.n_sales.tolist() == log_price.groupby(week).size().tolist()
        and len(actual) > 1
    )
    np.testing.assert_allclose(
        actual.price_index, 100 * 2 ** (week_effects - week_effects[0]), rtol=1e-6
    )
    np.testing.assert_allclose(
        actual.raw_index, 100 * 2 ** (weekly_means - weekly_means[0])
    )
    np.testing.assert_allclose(
        actual.price_index * actual.mix_index, 100 * actual.raw_index
    )
