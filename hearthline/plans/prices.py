"""How prices relate to floor area, and how they change over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from hearthline.functions.dates import as_utc, utc_date
from hearthline.functions.numbers import significant
from hearthline.operators.curves import fit_loess_curves
from hearthline.operators.ordering import with_lag
from hearthline.operators.quantiles import MAD_SCALE, join_group_stats
from hearthline.operators.smoothing import fit_daily_loess
from hearthline.plans import market
from hearthline.plans.sales import QUANTILE_ACCURACY
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import FOR_SALE, SOLD

SEGMENT_KEYS = ["loc_bin", "prop_type"]

# Earliest list date included in the scatter plot of price against floor area.
SCATTER_START = date(2020, 4, 1)

# A trend is only fitted above this event count. The LOESS spans set the smoothness of the trend and change curves.
MIN_TREND_EVENTS = 20
TREND_SPAN = 1.5
CHANGE_SPAN = 0.75
CURVE_POINTS = 80

# A relative change this large or larger indicates a typo, or the price of a different property on the parcel.
CHANGE_OUTLIER_THRESHOLD = 0.5


def _filter_for_sale_or_sold(df: DataFrame) -> DataFrame:
    return df.where(col("status").isin(FOR_SALE, SOLD))


def _filter_typical_homes(events: DataFrame) -> DataFrame:
    return market.filter_homes(events).where(
        "price < 1000000 AND sqft_mla BETWEEN 450 AND 4000"
    )


def _lines(df: DataFrame) -> DataFrame:
    """Fit a least-squares line of price on floor area per segment, using the mean price if the area is constant."""
    has_variance = "min(sqft_mla) < max(sqft_mla)"
    return df.groupBy(*SEGMENT_KEYS).agg(
        expr("count(*) AS n"),
        expr(f"IF({has_variance}, regr_slope(price, sqft_mla), NULL) AS slope"),
        expr(
            f"IF({has_variance}, regr_intercept(price, sqft_mla), avg(price)) AS intercept"
        ),
    )


def price_area_fits(events: DataFrame) -> DataFrame:
    """Return each segment's base price and price per square foot, unrounded and to three significant digits."""
    coefficients = _lines(_filter_typical_homes(events))
    return coefficients.withColumns(
        {
            f"{name}_rounded": significant(col(name), 3)
            for name in ["slope", "intercept"]
        }
    )


def price_area_points(events: DataFrame, since: date = SCATTER_START) -> DataFrame:
    """Return homes listed on or after ``since``, with the fitted price from their segment's regression line."""
    recent_homes = _filter_typical_homes(events).where(col("list_date") >= since)
    days_since = datediff("list_date", lit(since)).alias("days_since")
    points = materialize(
        recent_homes.select("row_no", *SEGMENT_KEYS, "sqft_mla", "price", days_since)
    )
    with_coefficients = join_group_stats(points, _lines(points), SEGMENT_KEYS)
    return with_coefficients.selectExpr(
        *points.columns, "intercept + slope * sqft_mla AS line_price"
    )


def rate_trends(events: DataFrame) -> DataFrame:
    """Return the daily mean and LOESS trend of price per square foot for each segment and status with enough events."""
    group_keys = [*SEGMENT_KEYS, "status"]
    daily_totals = (
        _filter_for_sale_or_sold(market.filter_homes(events))
        .withColumn("rate", try_divide("price", "sqft_mla"))
        .where("rate BETWEEN 1 AND 1000")
        .groupBy(*group_keys, utc_date("datetime").alias("obs_date"))
        .agg(expr("count(*) AS n"), F.sum("rate").alias("total"))
        .withColumn(
            "in_group", expr(f"sum(n) OVER (PARTITION BY {', '.join(group_keys)})")
        )
        .where(col("in_group") > MIN_TREND_EVENTS)
    )
    trends = fit_daily_loess(daily_totals, group_keys, "obs_date", TREND_SPAN)
    return trends.selectExpr(
        *group_keys, "obs_date", "n", "total / n AS mean_rate", "fitted AS trend_rate"
    )


def filter_valid_price_changes(df: DataFrame) -> DataFrame:
    """Add the relative change from ``previous_price`` and keep the rows within the outlier threshold."""
    changes = df.withColumn(
        "price_change", expr("try_divide(price - previous_price, previous_price)")
    )
    return changes.where(F.abs("price_change") < CHANGE_OUTLIER_THRESHOLD)


def price_changes(events: DataFrame) -> DataFrame:
    """Compute the relative price change between consecutive events of each parcel.

    Unknown and placeholder parcel ids are skewed keys, so this avoids sorting a whole parcel in one partition.
    """
    price_events = events.select("row_no", "pid", "datetime", "status", "price")
    return filter_valid_price_changes(
        with_lag(
            price_events, ["pid"], ["datetime", "row_no"], "price", "previous_price"
        )
    )


def recent_change(changes: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return the mean change in sale prices and in asking prices since ``days`` days before ``as_of``."""
    recent_changes = _filter_for_sale_or_sold(changes).where(
        col("datetime") > as_utc(as_of) - timedelta(days=days)
    )
    return recent_changes.groupBy("status").agg(
        expr("count(*) AS n"), avg("price_change").alias("mean_change")
    )


def change_curves(changes: DataFrame) -> DataFrame:
    """Fit LOESS curves to the changes in sale prices and in asking prices."""
    curves = fit_loess_curves(
        _filter_for_sale_or_sold(changes),
        "status",
        "datetime",
        "price_change",
        CHANGE_SPAN,
        CURVE_POINTS,
    )
    return curves.withColumnRenamed("fitted", "smooth_change")


def approx_rate_spread(updates: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the approximate median and scaled MAD of price per square foot by postal prefix and status."""
    group_keys = ["postal_first", "status"]
    listings = market.get_metro_listings(properties).where("sqft_mla > 0")
    observations = market.get_observations(
        _filter_for_sale_or_sold(updates).where("price IS NOT NULL"), listings
    )
    rates = materialize(
        observations.selectExpr(*group_keys, "price / sqft_mla AS rate")
    )
    medians = rates.groupBy(*group_keys).agg(
        percentile_approx("rate", 0.5, QUANTILE_ACCURACY).alias("median_rate")
    )
    mad = percentile_approx(expr("abs(rate - median_rate)"), 0.5, QUANTILE_ACCURACY)
    return (
        join_group_stats(rates, medians, group_keys)
        .groupBy(*group_keys, "median_rate")
        .agg(expr("count(*) AS n"), (MAD_SCALE * mad).alias("mad_rate"))
        .select(*group_keys, "n", "median_rate", "mad_rate")
    )
