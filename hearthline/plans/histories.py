"""Build each listing's price history, from first asking price to sale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from hearthline.operators.ordering import with_preceding_max
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import FOR_SALE, SOLD

READING_ORDER = ["datetime", "row_no"]


def build_listing_histories(
    updates: DataFrame, properties: DataFrame, hot_ids: Sequence[int] = ()
) -> DataFrame:
    """Summarise each property's dated readings, its first priced sale, and the asking prices and cuts before it.

    ``properties`` must be unique on ``prop_id``. Every step uses that key, so tables bucketed by it need no
    shuffle. Listings in ``hot_ids`` have too many readings for a single task, so they are ordered using
    range partitioning instead.
    """
    readings = updates.where("datetime IS NOT NULL").select(
        "prop_id", *READING_ORDER, "status", "price"
    )
    listings = properties.select("prop_id", "loc_bin", "prop_type")
    is_hot_key = col("prop_id").isin(list(hot_ids))
    preceding_rows = (
        Window.partitionBy("prop_id")
        .orderBy(*READING_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regular_readings = readings.where(~is_hot_key).withColumn(
        "before", F.max(_price_event()).over(preceding_rows)
    )
    histories = _aggregate_histories(regular_readings, listings.where(~is_hot_key))
    if not hot_ids:
        return histories
    hot_readings = with_preceding_max(
        readings.where(is_hot_key), ["prop_id"], READING_ORDER, _price_event(), "before"
    )
    return histories.union(
        materialize(_aggregate_histories(hot_readings, listings.where(is_hot_key)))
    )


def _price_event() -> Column:
    """Return a struct for a priced ask or sale, otherwise null. Its max is a sale if any, else the latest ask."""
    event_expr = f"struct(status = '{SOLD}' AS is_sale, datetime, row_no, price)"
    return expr(
        f"IF(status IN ('{FOR_SALE}', '{SOLD}') AND price > 0, {event_expr}, NULL)"
    )


def _aggregate_histories(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate readings into one history per listing. ``before`` must hold the max preceding price event."""
    events = readings.withColumn(
        "step", when(expr("before.is_sale IS NOT TRUE"), _price_event())
    )
    agg_exprs = [
        "count(*) AS n_readings",
        "min(datetime) AS first_seen",
        "max(datetime) AS last_seen",
        "max(price) FILTER (WHERE NOT step.is_sale AND before IS NULL) AS first_ask",
        "max_by(price, step) FILTER (WHERE NOT step.is_sale) AS last_ask",
        "count_if(NOT step.is_sale AND price < before.price) AS n_cuts",
        "max(datetime) FILTER (WHERE step.is_sale) AS sold_at",
        "max(price) FILTER (WHERE step.is_sale) AS sale_price",
    ]
    histories = listings.join(
        events.groupBy("prop_id").agg(*map(expr, agg_exprs)), "prop_id", "left"
    )
    return histories.fillna(0, ["n_readings", "n_cuts"]).withColumn(
        "sale_to_ask", col("sale_price") / col("last_ask")
    )
