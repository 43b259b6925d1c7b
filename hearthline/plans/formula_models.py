"""Two price models (complex and simple) that need no coordinates, and clustering of active listings."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from hearthline.operators.embedding import fit_map, project_onto_map
from hearthline.operators.formulas import Formula, FormulaModel, infer_column_kinds
from hearthline.operators.keys import first_per_key, lookup_join
from hearthline.operators.medoids import FeatureDataset
from hearthline.operators.ordering import with_global_row_number
from hearthline.plans import market
from hearthline.plans.valuation import with_value_scores
from hearthline.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import CONDOMINIUM, FOR_SALE, PENINSULA, SOLD

MAX_PRICE = 750_000

# Weight of the main living area in its blend with the total living area, and the candidate percentages for tuning.
MLA_WEIGHT = 0.5
TUNING_WEIGHTS = (0, 25, 50, 75, 100)

# SQL template for the weighted mean of both areas, minus a small-home baseline. An area of zero means unknown.
BLENDED_AREA = """CASE WHEN sqft_mla = 0 THEN sqft_tla
                       WHEN sqft_tla = 0 THEN sqft_mla
                       ELSE greatest({0}D * sqft_mla + (1 - {0}D) * sqft_tla - 750, 0) END"""

# Model features, as SQL expressions over a listing update joined to its property.
FEATURES = {
    "area": "area",
    "sqft_tla": "sqft_tla",
    "sqft_dummy": BLENDED_AREA.format(MLA_WEIGHT),
    "style_bin": """CASE WHEN style = 'Condo Apartment' THEN 'Apartment'
                         WHEN style IN ('Townhouse', 'Condo Townhouse', 'Semi-Detached') THEN 'Shared Wall'
                         ELSE 'Detached' END""",
    "is_condo": "style <=> 'Condo Apartment'",
    "storey": rf"IF(prop_type = '{CONDOMINIUM}' AND unit RLIKE r'\A[0-9]{{1,18}}\z', bigint(unit) DIV 100, 0)",
    "bathrooms": "bathrooms",
    "parcel_size": "IF(style = 'Condo Apartment', 0, parcel_size)",
    "condo_fee": "coalesce(condo_fee, 0)",
    "assessment_k": "IF(assessment <= 2000000, assessment / 1000, 0)",
    "agent_key": "IF(contains(compliments_of, ' '), substring_index(compliments_of, ' ', 2), 'Unknown')",
    "building_age": "building_age",
}

MODEL_FORMULAS = {
    "complex": "price ~ area * (sqft_dummy + style_bin) + bathrooms + is_condo:(log2(storey + 1) + parcel_size)",
    "simple": "price ~ area:sqft_tla",
}

# Clustering features, used in addition to parcel size, building age and agent.
NUMERIC_CLUSTER_FEATURES = {
    "per_sqft": "try_divide(price, sqft_mla)",
    "bedrooms": "bedrooms",
    "sqft_mla": "sqft_mla",
}
CATEGORICAL_CLUSTER_FEATURES = """city lot_size prop_type building_style heating land_features water sewer foundation basement driveway
    fuel_type roof garage waterfront rental_equipment""".split()
NUM_CLUSTERS = 4

QUALITY_REPORT_SCHEMA = struct(
    model_name=STRING, trained_on=STRING, n=LONG, n_params=INT, rmse=DOUBLE, aic=DOUBLE
)
TUNING_REPORT_SCHEMA = struct(
    mla_weight_pct=INT, n=LONG, n_params=INT, rmse=DOUBLE, aic=DOUBLE, is_best=BOOLEAN
)


def build_model_features(
    updates: DataFrame,
    properties: DataFrame,
    extra_features: dict[str, str] | None = None,
    mla_weight: float = MLA_WEIGHT,
) -> DataFrame:
    """Build the model features and any ``extra_features`` for homes, with one row per parcel, status and price.

    Missing building ages are imputed with the mean.
    """
    listings = market.get_metro_listings(properties).where(
        "sqft_mla IS NOT NULL AND sqft_tla IS NOT NULL"
    )
    listing_states = market.first_listing_states(
        updates.where(col("price") < MAX_PRICE), listings
    )
    parcel_states = market.filter_homes(market.first_parcel_states(listing_states))
    columns = (
        FEATURES
        | {"sqft_dummy": BLENDED_AREA.format(mla_weight)}
        | (extra_features or {})
    )
    feature_exprs = (f"{expression} AS {name}" for name, expression in columns.items())
    features = materialize(
        parcel_states.selectExpr(
            "row_no", "pid", "mls_no", "datetime", "status", "price", *feature_exprs
        )
    )
    return features.withColumn(
        "building_age",
        coalesce("building_age", features.agg(avg("building_age")).scalar()),
    )


def still_for_sale(features: DataFrame) -> DataFrame:
    """Return one 'For Sale' row per listing, for parcels whose latest event has that status."""
    is_for_sale = col("status") == FOR_SALE
    latest = first_per_key(features, ["pid"], [desc("datetime"), desc("row_no")])
    active_parcels = latest.where(is_for_sale).selectExpr(
        "pid", "datetime AS last_event"
    )
    listings = first_per_key(features.where(is_for_sale), ["mls_no", "pid"], ["row_no"])
    return lookup_join(listings, active_parcels, ["pid"], "inner", nulls_match=True)


def sales(features: DataFrame) -> DataFrame:
    return features.where(col("status") == SOLD)


def train(model_name: str, features: DataFrame) -> FormulaModel:
    """Fit the 'complex' or the 'simple' model on the given rows."""
    return Formula(MODEL_FORMULAS[model_name], infer_column_kinds(features)).fit(
        features
    )


def with_predictions(df: DataFrame, training: DataFrame) -> DataFrame:
    """Train both models, and add their predictions to ``df`` as ``complex_pred`` and ``simple_pred``."""
    models = run_concurrently(
        df.sparkSession, *(partial(train, name, training) for name in MODEL_FORMULAS)
    )
    for name, model in zip(MODEL_FORMULAS, models, strict=True):
        df = model.predict(df, f"{name}_pred")
    return df


def score_active_listings(features: DataFrame) -> DataFrame:
    """Predict active listing prices with both models trained on sales, and add value scores from the complex model."""
    predictions = with_predictions(still_for_sale(features), sales(features))
    projected = materialize(
        predictions.select(
            "row_no", "pid", "area", "price", "complex_pred", "simple_pred"
        )
    )
    return with_value_scores(projected, "complex_pred")


def _fit_metrics(model: FormulaModel) -> tuple:
    return model.fit.n, model.fit.rank, model.fit.rmse, model.fit.aic


def evaluate_models(features: DataFrame) -> DataFrame:
    """Return fit metrics, including AIC, for both models trained on sales only and on all rows."""
    spark = features.sparkSession
    training_sets = {"sold": sales(features), "everything": features}
    trials = list(product(MODEL_FORMULAS, training_sets))
    models = run_concurrently(
        spark,
        *(partial(train, name, training_sets[set_name]) for name, set_name in trials),
    )
    metrics = [
        (*trial, *_fit_metrics(model))
        for trial, model in zip(trials, models, strict=True)
    ]
    return create_local_df(spark, metrics, QUALITY_REPORT_SCHEMA)


def tune_area_weight(
    updates: DataFrame,
    properties: DataFrame,
    weight_pcts: Sequence[int] = TUNING_WEIGHTS,
) -> DataFrame:
    """Grid-search the main living area weight by fitting the complex model to sales. Ties go to the lower weight.

    The store is read once for all candidate weights.
    """
    spark = updates.sparkSession
    sold = sales(build_model_features(updates, properties, {"sqft_mla": "sqft_mla"}))
    training_sets = (
        sold.withColumn("sqft_dummy", expr(BLENDED_AREA.format(pct / 100)))
        for pct in weight_pcts
    )
    models = run_concurrently(
        spark, *(partial(train, "complex", df) for df in training_sets)
    )
    trials = dict(zip(weight_pcts, models, strict=True)).items()
    errors = (
        (model.fit.rmse, pct) for pct, model in trials if model.fit.rmse is not None
    )
    _, best_pct = min(errors, default=(0, None))
    metrics = [(pct, *_fit_metrics(model), pct == best_pct) for pct, model in trials]
    return create_local_df(spark, metrics, TUNING_REPORT_SCHEMA)


def predict_holdout(
    features: DataFrame, fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Train on exactly ``fraction`` of the for-sale and sold rows, and predict prices for the holdout set.

    Rows are ordered by a seeded hash, so the split does not depend on partitioning or task retries.
    """
    if not 0.5 <= fraction <= 1:
        raise ValueError(
            f"the training fraction must lie between 0.5 and 1, not {fraction}"
        )
    eligible = features.where(col("status").isin(FOR_SALE, SOLD))
    shuffled = with_global_row_number(
        eligible, [xxhash64(lit(seed), "row_no"), "row_no"], "draw"
    )
    is_train = col("draw") <= floor(fraction * shuffled.count() + 0.5)
    return with_predictions(shuffled, shuffled.where(is_train)).select(
        "row_no",
        "status",
        "price",
        when(is_train, "train").otherwise("test").alias("split_set"),
        *(
            when(~is_train, col(f"{name}_pred")).alias(f"{name}_pred")
            for name in MODEL_FORMULAS
        ),
    )


def _build_clustering_dataset(
    updates: DataFrame, properties: DataFrame
) -> FeatureDataset:
    categorical_exprs = {name: name for name in CATEGORICAL_CLUSTER_FEATURES} | {
        "on_peninsula": f"loc_bin = '{PENINSULA}'"
    }
    active_listings = still_for_sale(
        build_model_features(
            updates, properties, NUMERIC_CLUSTER_FEATURES | categorical_exprs
        )
    )
    numeric_cols = [
        *NUMERIC_CLUSTER_FEATURES,
        "bathrooms",
        "parcel_size",
        "building_age",
    ]
    return FeatureDataset(
        active_listings, "row_no", numeric_cols, [*categorical_exprs, "agent_key"]
    )


def listing_clusters(
    updates: DataFrame, properties: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each active listing's nearest medoid and the distance to it."""
    dataset = _build_clustering_dataset(updates, properties)
    return dataset.assign(dataset.medoids(num_clusters)).toDF(
        "row_no", "medoid_row_no", "distance"
    )


def build_similarity_map(
    updates: DataFrame, properties: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each active listing's coordinates in a 2D similarity embedding and its 1-based cluster number."""
    dataset = _build_clustering_dataset(updates, properties)
    medoids, prototypes = run_concurrently(
        updates.sparkSession,
        partial(dataset.medoids, num_clusters),
        partial(fit_map, dataset),
    )
    cluster = array_position(
        lit(medoids["id"].to_pylist()).cast("array<bigint>"), col("medoid")
    )
    embedded = project_onto_map(dataset, prototypes, medoids).withColumn(
        "cluster", cluster.cast("int")
    )
    return embedded.selectExpr(
        "id AS row_no", "x", "y", "cluster", "medoid AS medoid_row_no"
    )
