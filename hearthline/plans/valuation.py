"""A two-stage model that predicts the sale prices of unsold homes.

The first stage estimates the local price per square foot from the nearest sales. The second predicts
the price from that rate, the floor area and a few features, using a linear model trained on sales.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit, try_divide, when

from hearthline.functions.dates import as_utc
from hearthline.operators.keys import (
    deduplicate_stored,
    lookup_join,
    salted_lookup_join,
)
from hearthline.operators.neighbours import NearestNeighbours
from hearthline.operators.quantiles import with_robust_z
from hearthline.operators.regression import Term, fit_least_squares
from hearthline.plans import market
from hearthline.schemas import DOUBLE, BOOLEAN, INT, LONG, struct
from hearthline.session import run_concurrently
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize, materialize_with_metrics
from hearthline.sources.workspace import StoreState
from hearthline.vocabulary import FOR_SALE, SOLD

# The percentage of all sales used as a home's neighbours, and the candidate percentages for tuning.
NEIGHBOUR_PERCENT = 3
TUNING_PERCENTS = (1, 2, 3, 5, 10)

PRICE_TERMS = [
    Term(by=("garage",)),
    Term("local_price", by=("style",)),
    Term("bathrooms"),
    Term("age"),
    Term("water_access"),
]

# More expensive homes are too rare to train on, and higher predictions come from mistyped floor areas.
MAX_PRICE = 1_000_000
MAX_PREDICTED_PRICE = 1_500_000

ROW_COLUMNS = [
    "row_no",
    "row_role",
    "pid",
    "datetime",
    "price",
    "sqft",
    "per_sqft",
    "postal_first",
    "area",
]
MODEL_ATTRIBUTES = ["style", "garage", "bathrooms", "building_age", "waterfront"]
DISPLAY_ATTRIBUTES = [
    "address",
    "unit",
    "street",
    "city",
    "url",
    "loc_bin",
    "list_date",
    "sqft_mla",
]

TUNING_REPORT_SCHEMA = struct(
    share_pct=INT, k=LONG, n=LONG, rmse=DOUBLE, mae=DOUBLE, is_best=BOOLEAN
)


def valuation_rows(
    updates: DataFrame,
    properties: DataFrame,
    geocodes: DataFrame | None = None,
    attributes: Sequence[str] = (),
    states: DataFrame | None = None,
) -> DataFrame:
    """Return the 'sold' rows for training and the 'open' rows (parcels that never sold) for scoring.

    The result includes coordinates if ``geocodes`` is given, plus any extra property ``attributes``.
    Pass the output of ``get_listing_states`` as ``states`` to avoid reading and joining the tables.
    """
    if states is None:
        listing_states = market.first_listing_states(
            updates, market.get_metro_listings(properties)
        )
    else:
        listing_states = states.withColumns(
            {"datetime": col("stored_datetime"), "row_no": col("stored_row_no")}
        )
    homes_with_sqft = market.filter_homes(listing_states).where(
        "sqft_mla IS NOT NULL OR sqft_tla IS NOT NULL"
    )
    parcels = market.first_parcel_states(
        homes_with_sqft.where(
            col("status").isin(FOR_SALE, SOLD) & (col("price") < MAX_PRICE)
        )
    )
    if geocodes is not None:
        parcels = (
            market.with_coordinates(parcels, properties, geocodes)
            if states is None
            else parcels
        )
        attributes = ["lat", "lon", *attributes]
    rows = materialize(
        parcels.withColumn(
            "row_role", when(col("status") == SOLD, "sold").otherwise("open")
        )
        .withColumn(
            "sqft", expr("coalesce((sqft_mla + sqft_tla) / 2, sqft_mla, sqft_tla)")
        )
        .withColumn("per_sqft", try_divide("price", "sqft"))
        .selectExpr(*ROW_COLUMNS, *attributes)
    )
    # Literal roles let the optimizer prune the other union branch when a later filter selects one role.
    sold_rows, open_rows = (
        _filter_by_role(rows, role).withColumn("row_role", lit(role))
        for role in ["sold", "open"]
    )
    unsold_rows = salted_lookup_join(
        open_rows,
        sold_rows.select("pid").distinct(),
        ["pid"],
        "row_no",
        "left_anti",
        nulls_match=True,
    )
    return sold_rows.unionByName(unsold_rows)


def _filter_by_role(rows: DataFrame, role: str) -> DataFrame:
    return rows.where(col("row_role") == role)


def _rename_to_xy(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"lon": "x", "lat": "y"})


def _build_sales_index(rows: DataFrame) -> NearestNeighbours:
    sales = _rename_to_xy(_filter_by_role(rows, "sold")).selectExpr(
        "row_no AS id", "x", "y", "per_sqft AS value"
    )
    return NearestNeighbours(
        sales.where("x IS NOT NULL AND y IS NOT NULL AND value IS NOT NULL")
    )


def _neighbour_count(sold_count: int, percent: int, max_neighbours: int) -> int:
    return max(1, min(sold_count * percent // 100, max_neighbours))


def area_mean_rates(rows: DataFrame) -> DataFrame:
    """Compute the mean sale price per square foot by postal prefix and by area."""
    return (
        _filter_by_role(rows, "sold")
        .where("per_sqft IS NOT NULL")
        .selectExpr(
            "per_sqft",
            "stack(2, 'postal', postal_first, 'area', area) AS (area_level, area_name)",
        )
        .groupBy("area_level", "area_name")
        .agg(expr("count(*) AS n"), avg("per_sqft").alias("mean_rate"))
    )


def with_rate_z_scores(rows: DataFrame) -> DataFrame:
    """Compute the robust z-score of each row's price per square foot within its role and area."""
    group_keys = ["row_role", "area"]
    rates = materialize(
        rows.select("row_no", *group_keys, "per_sqft").where("per_sqft IS NOT NULL")
    )
    score_exprs = ["median AS median_rate", "mad AS mad_rate", "robust_z AS rate_z"]
    return with_robust_z(rates, group_keys, "per_sqft").selectExpr(
        *rates.columns, *score_exprs
    )


def find_nearest_comparables(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the k nearest sales for each open row that has coordinates."""
    open_points = _rename_to_xy(_filter_by_role(rows, "open")).select(
        "row_no", "x", "y"
    )
    sales_index, query_points = run_concurrently(
        rows.sparkSession,
        partial(_build_sales_index, rows),
        partial(materialize, open_points),
    )
    pairs = sales_index.nearest(query_points, k)
    return pairs.selectExpr(
        "row_no",
        "neighbour_no",
        "id AS sold_row_no",
        "distance",
        "value AS sold_per_sqft",
    )


def with_local_rates(
    rows: DataFrame, percent: int = NEIGHBOUR_PERCENT, *, exclude_self: bool = False
) -> DataFrame:
    """Add the local ``rate`` and its ``rate_source``: the nearest sales, falling back to postal prefix, then area.

    A sale is its own nearest neighbour unless ``exclude_self`` is set.
    """
    homes, metrics = materialize_with_metrics(
        _rename_to_xy(rows), sold=expr("count_if(row_role = 'sold')")
    )
    sales_index, mean_rates = run_concurrently(
        rows.sparkSession,
        lambda: _build_sales_index(homes),
        lambda: materialize(area_mean_rates(homes)),
    )
    excluded_rate = (
        expr("IF(row_role = 'sold', per_sqft, NULL)") if exclude_self else None
    )
    with_rates = sales_index.with_means(
        homes,
        [_neighbour_count(metrics["sold"], percent, sales_index.count)],
        excluded_rate,
    )
    for level, join_key in {"postal": "postal_first", "area": "area"}.items():
        fallback = mean_rates.where(col("area_level") == level).selectExpr(
            f"area_name AS {join_key}", f"mean_rate AS _{level}"
        )
        with_rates = lookup_join(with_rates, fallback, [join_key], nulls_match=True)
    rate_sources = {"neighbours": "means[0]", "postal": "_postal", "area": "_area"}
    when_clauses = " ".join(
        f"WHEN {rate} IS NOT NULL THEN '{name}'" for name, rate in rate_sources.items()
    )
    return with_rates.withColumnsRenamed({"x": "lon", "y": "lat"}).selectExpr(
        *rows.columns,
        f"CASE {when_clauses} ELSE 'none' END AS rate_source",
        f"coalesce({', '.join(rate_sources.values())}) AS rate",
    )


def tune_neighbour_share(
    rows: DataFrame, percents: Sequence[int] = TUNING_PERCENTS
) -> DataFrame:
    """Compute the leave-one-out cross-validation error of the local rate for each neighbour percentage.

    All percentages share a single nearest-neighbour search.
    """
    spark = rows.sparkSession
    sales_index, sold_count = run_concurrently(
        spark, lambda: _build_sales_index(rows), _filter_by_role(rows, "sold").count
    )
    if sales_index.count < 2:
        return create_local_df(spark, [], TUNING_REPORT_SCHEMA)
    k_values = [
        _neighbour_count(sold_count, percent, sales_index.count - 1)
        for percent in percents
    ]
    trial_exprs = (
        f"""named_struct('rmse', sqrt(avg(pow(means[{index}] - value, 2))), 'share_pct', {percent},
                         'k', {k}L, 'n', count(*), 'mae', avg(abs(means[{index}] - value)))"""
        for index, (percent, k) in enumerate(zip(percents, k_values, strict=True))
    )
    return (
        sales_index.with_means(sales_index.points, k_values, col("value"))
        .selectExpr(f"array_sort(array({', '.join(trial_exprs)})) AS trials")
        .selectExpr("posexplode(trials) AS (place, trial)")
        .selectExpr("trial.*", "place = 0 AS is_best")
        .select(*TUNING_REPORT_SCHEMA.names)
    )


def with_value_scores(rows: DataFrame, prediction_column: str) -> DataFrame:
    """Add the excess of the prediction over the asking price: in dollars, as a fraction, and as a robust z-score.

    ``rows`` is read several times.
    """
    with_excess = rows.withColumn("xsv", col(prediction_column) - col("price"))
    scored = with_robust_z(
        with_excess.withColumn("xsv_pct", try_divide("xsv", "price")), [], "xsv_pct"
    )
    return scored.withColumnRenamed("robust_z", "xsv_z").drop("median", "mad")


def predict_open_listings(rows: DataFrame, *, exclude_self: bool = False) -> DataFrame:
    """Train both stages on the 'sold' rows, and return the 'open' rows with ``pred_price``, which may be null."""
    mean_sold_age = expr("avg(IF(row_role = 'sold', building_age, NULL))")
    with_rates, metrics = materialize_with_metrics(
        with_local_rates(rows, exclude_self=exclude_self), age=mean_sold_age
    )
    features = with_rates.withColumns(
        {
            "local_price": expr("rate * nullif(sqft, 0)"),
            "age": coalesce("building_age", lit(metrics["age"])),
            "water_access": expr("coalesce(contains(waterfront, 'Access:'), false)"),
        }
    )
    model = fit_least_squares(_filter_by_role(features, "sold"), "price", PRICE_TERMS)
    return model.score(_filter_by_role(features, "open"), "pred_price")


def value_open_listings(
    store: StoreState, *, exclude_self: bool = False, states: DataFrame | None = None
) -> DataFrame:
    """Return the open rows that the model can value, with ``prop_id``, ``pred_price`` and value scores."""
    rows = valuation_rows(
        *store, attributes=["prop_id", *MODEL_ATTRIBUTES], states=states
    )
    predictions = predict_open_listings(rows, exclude_self=exclude_self)
    projected = materialize(
        predictions.selectExpr(*ROW_COLUMNS, "prop_id", "pred_price")
    )
    return with_value_scores(
        projected.where(col("pred_price") < MAX_PREDICTED_PRICE), "pred_price"
    )


def get_report_listings(
    store: StoreState, states: DataFrame | None = None
) -> DataFrame:
    """Return the valued listings with the report's display attributes, which are joined only after scoring."""
    display_attributes = deduplicate_stored(store.properties, "prop_id").select(
        "prop_id", *DISPLAY_ATTRIBUTES
    )
    return market.join_listings(
        value_open_listings(store, states=states), display_attributes
    )


def backtest(store: StoreState, cutoff: datetime) -> DataFrame:
    """Train on the sales before ``cutoff`` and return error metrics for the sales from then on.

    Returns one row for training with each sale as its own neighbour, and one for excluding it.
    """
    sales = _filter_by_role(valuation_rows(*store, attributes=MODEL_ATTRIBUTES), "sold")
    rows = sales.withColumn(
        "row_role", when(col("datetime") < as_utc(cutoff), "sold").otherwise("open")
    )

    def evaluate(exclude_self: bool) -> DataFrame:
        errors = predict_open_listings(rows, exclude_self=exclude_self).selectExpr(
            "pred_price - price AS miss"
        )
        count_exprs = ["count(*) AS n", "count(miss) AS n_valued"]
        metric_exprs = [
            "avg(miss) AS bias",
            "avg(abs(miss)) AS mae",
            "sqrt(avg(miss * miss)) AS rmse",
        ]
        return errors.selectExpr(
            f"{exclude_self} AS exclude_self", *count_exprs, *metric_exprs
        )

    with_self, without_self = run_concurrently(
        rows.sparkSession, partial(evaluate, False), partial(evaluate, True)
    )
    return with_self.unionByName(without_self)
