"""Queries that value unsold homes using nearby sales and formula-based regression models."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import models
from hearthline.jobs.restore import create_scratch_workspace
from hearthline.plans import formula_models, listing_tables, price_index, valuation
from hearthline.plans.formula_models import MLA_WEIGHT
from hearthline.sources.snapshot import DEFAULT_AS_OF, Snapshot

PRICE_FORMULAS = {
    "complex": formula_models.MODEL_FORMULAS["complex"],
    "assessed": "log2(price) ~ area + style_bin:assessment_k + sqft_dummy * building_age + condo_fee + agent_key",
}


def _valuation_rows_without_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_rows(*Snapshot(spark, data_dir).updates_and_properties())


def _scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.get_report_listings(Snapshot(spark, data_dir).store_state())


def valuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation dataset: sold homes for training and unsold homes for scoring."""
    return valuation.valuation_rows(*Snapshot(spark, data_dir).store_state())


def area_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sale price per square foot by postal prefix and by area, for homes without coordinates."""
    return valuation.area_mean_rates(_valuation_rows_without_geocodes(spark, data_dir))


def nearest_sold_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest sales for each unsold home."""
    return valuation.find_nearest_comparables(valuation_rows(spark, data_dir))


def neighbour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home's local price per square foot from the nearest 3% of sales.

    Falls back to the home's postal prefix or area.
    """
    homes_with_rates = valuation.with_local_rates(valuation_rows(spark, data_dir))
    return homes_with_rates.select("row_no", "row_role", "rate_source", "rate")


def tune_neighbour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local rate's error for five neighbour fractions, using leave-one-out cross-validation on sales."""
    return valuation.tune_neighbour_share(valuation_rows(spark, data_dir))


def value_open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsold listing's predicted sale price and its difference from the asking price."""
    predictions = valuation.value_open_listings(Snapshot(spark, data_dir).store_state())
    return predictions.select(
        "row_no", "pid", "price", "pred_price", "xsv", "xsv_pct", "xsv_z"
    )


def valuation_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    holdout_days: int = 28,
) -> DataFrame:
    """Compute the valuation error on the last ``holdout_days`` days of sales, training on earlier sales."""
    return valuation.backtest(
        Snapshot(spark, data_dir).store_state(), as_of - timedelta(days=holdout_days)
    )


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored listings, formatted for the report tables."""
    return listing_tables.listing_table(_scored_listings(spark, data_dir))


def peninsula_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 unsold peninsula parcels most recently seen at a new price, with their predicted prices."""
    return listing_tables.peninsula_latest(_scored_listings(spark, data_dir))


def top_value_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 15 most overpriced and 15 most underpriced recent listings according to the model."""
    return listing_tables.value_outliers(_scored_listings(spark, data_dir), as_of)


def street_watch_listings(
    spark: SparkSession, data_dir: str, street: str = listing_tables.WATCHED_STREET
) -> DataFrame:
    """Return all unsold parcels on ``street``, latest first, with their predicted prices."""
    return listing_tables.street_watch(_scored_listings(spark, data_dir), street)


def robust_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-robust z-score for each home's price per square foot within its area, without a model."""
    return valuation.with_rate_z_scores(
        _valuation_rows_without_geocodes(spark, data_dir)
    )


def formula_model_features(
    spark: SparkSession, data_dir: str, mla_weight: float = MLA_WEIGHT
) -> DataFrame:
    """Build the formula model features: weighted area, style group, storey, capped assessment and imputed values."""
    return formula_models.build_model_features(
        *Snapshot(spark, data_dir).updates_and_properties(), mla_weight=mla_weight
    )


def still_for_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelled listings whose parcel's latest event has a for-sale status."""
    active_listings = formula_models.still_for_sale(
        formula_model_features(spark, data_dir)
    )
    return active_listings.select(
        "row_no", "pid", "mls_no", "datetime", "price", "area", "last_event"
    )


def formula_price_models(
    spark: SparkSession, data_dir: str, mla_weight: float = MLA_WEIGHT
) -> DataFrame:
    """Score active listings with the complex and simple price models, both trained on sales."""
    return formula_models.score_active_listings(
        formula_model_features(spark, data_dir, mla_weight)
    )


def formula_model_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the formula models on all feature rows, regardless of status, and return the in-sample predictions."""
    features = formula_model_features(spark, data_dir)
    predictions = formula_models.with_predictions(features, training=features)
    return predictions.select(
        "row_no", "status", "price", "complex_pred", "simple_pred"
    )


def fit_price_formulas(
    spark: SparkSession, data_dir: str, formulas: Mapping[str, str] = PRICE_FORMULAS
) -> DataFrame:
    """Fit the named formulas on sales, save the models, and score all feature rows with the reloaded models."""
    workspace = create_scratch_workspace(Snapshot(spark, data_dir))
    features = formula_model_features(spark, data_dir)
    models.fit_formulas(workspace, features, formulas)
    return models.predict_with_saved_models(workspace, features, list(formulas))


def formula_model_quality(
    spark: SparkSession, data_dir: str, mla_weight: float = MLA_WEIGHT
) -> DataFrame:
    """Compare the two formula models by goodness of fit and AIC, when trained on sales and on all rows."""
    return formula_models.evaluate_models(
        formula_model_features(spark, data_dir, mla_weight)
    )


def weekly_price_index(
    spark: SparkSession, data_dir: str, quality_terms: str = price_index.QUALITY_TERMS
) -> DataFrame:
    """Compute a weekly sale price index relative to the first week, split into constant-quality and mix effects."""
    return price_index.compute_weekly_index(
        formula_model_features(spark, data_dir), quality_terms
    )


def tune_area_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the complex model's fit on sales for five weightings of main vs. total living area."""
    return formula_models.tune_area_weight(
        *Snapshot(spark, data_dir).updates_and_properties()
    )


def formula_model_holdout(
    spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Return a seeded train/test split of asking and sale prices, with both models' predictions for the test rows."""
    return formula_models.predict_holdout(
        formula_model_features(spark, data_dir), fraction, seed
    )


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active listings into four clusters by their numeric and text attributes."""
    return formula_models.listing_clusters(
        *Snapshot(spark, data_dir).updates_and_properties()
    )


def listing_similarity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding of active listings that places similar homes close together, labelled by cluster."""
    return formula_models.build_similarity_map(
        *Snapshot(spark, data_dir).updates_and_properties()
    )
