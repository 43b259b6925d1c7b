"""Sales analysis: days to sale, sale prices, and price histories of sold parcels."""

from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    log10,
    percentile,
    percentile_approx,
    row_number,
    when,
)

from hearthline.functions.dates import utc_date, week_start
from hearthline.functions.text import category_rank
from hearthline.operators.keys import first_per_key, lookup_join
from hearthline.operators.quantiles import exact_quantile
from hearthline.plans import market
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import LOCATION_BINS, PENDING, PROPERTY_TYPES, SOLD

# Sales seen by the first crawl happened at an unknown time before it.
COLLECTION_START = datetime(2020, 4, 6, tzinfo=timezone.utc)

# Whiskers extend up to this many interquartile ranges beyond the box. The tolerance allows for floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Price-to-assessment ratios plotted in the report.
ASSESSMENT_MULTIPLES = [1, 1.5, 2, 3, 10]


def _is_sold() -> Column:
    return col("status") == SOLD


def days_to_sale(events: DataFrame, *, first_only: bool = False) -> DataFrame:
    """Compute days from listing to sale, minimum 1. A listing sold at two prices counts twice unless ``first_only``."""
    sales = market.deduplicate_events(events).where(_is_sold())
    if first_only:
        sales = first_per_key(sales, ["prop_id"], ["datetime", "row_no"])
    days = datediff(utc_date("datetime"), "list_date")
    return sales.where(
        (col("datetime") > COLLECTION_START) & col("price").between(100_000, 1_000_000)
    ).select(
        "row_no",
        "prop_id",
        "loc_bin",
        week_start("datetime").alias("week_start"),
        "price",
        when(days < 1, 1).otherwise(days).alias("days_to_sale"),
    )


def weekly_box(sales: DataFrame) -> DataFrame:
    """Compute exact weekly box-plot statistics of days to sale on a log scale.

    Days are integers, so a week of any size can be pre-aggregated into a small histogram.
    """
    week_window = Window.partitionBy("week_start")
    histogram = (
        sales.where("days_to_sale IS NOT NULL")
        .groupBy("week_start", "days_to_sale")
        .agg(expr("count(*) AS sales"))
        .withColumn("x", log10("days_to_sale"))
        .withColumn(
            "q", percentile("x", [0.25, 0.5, 0.75], col("sales")).over(week_window)
        )
    )
    fence_offset = f"({IQR_MULTIPLIER}D * (q[2] - q[0]) + {FENCE_TOLERANCE})"
    within_fences = f"x BETWEEN q[0] - {fence_offset} AND q[2] + {fence_offset}"
    return histogram.groupBy("week_start").agg(
        expr("sum(sales) AS n"),
        expr(f"min(IF({within_fences}, days_to_sale, NULL)) AS low_days"),
        expr("pow(10, first(q[0])) AS q1_days"),
        expr("pow(10, first(q[1])) AS median_days"),
        expr("pow(10, first(q[2])) AS q3_days"),
        expr(f"max(IF({within_fences}, days_to_sale, NULL)) AS high_days"),
        expr(f"sum(IF({within_fences}, 0, sales)) AS n_outliers"),
    )


def approx_quartiles(sales: DataFrame) -> DataFrame:
    """Compute approximate quartiles of days to sale, cubed by week and location bin. Null keys mark totals."""
    quartiles = percentile_approx("days_to_sale", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        sales.where("days_to_sale IS NOT NULL")
        .cube("week_start", "loc_bin")
        .agg(expr("count(*) AS n"), quartiles.alias("q"))
        .selectExpr(
            "week_start",
            "loc_bin",
            "n",
            "q[0] AS q1_days",
            "q[1] AS median_days",
            "q[2] AS q3_days",
        )
    )


def summarise_segments(events: DataFrame) -> DataFrame:
    """Return listing count, sale count, median sale price and report order per location bin and property type."""
    segment_keys = ["loc_bin", "prop_type"]
    segment_events = materialize(
        events.select(*segment_keys, "prop_id", "status", "price")
    )
    counts = segment_events.groupBy(*segment_keys).agg(
        count_distinct("prop_id").alias("n_listings"),
        count_if(_is_sold()).alias("n_sales"),
    )
    medians = exact_quantile(
        segment_events.where(_is_sold()),
        segment_keys,
        col("price"),
        0.5,
        "median_sale_price",
    )
    sort_window = Window.orderBy(
        *map(asc_nulls_last, ["bin_rank", "loc_bin", "type_rank", "prop_type"])
    )
    return (
        counts.join(medians, segment_keys, "left")
        .withColumn("bin_rank", category_rank(col("loc_bin"), LOCATION_BINS))
        .withColumn("type_rank", category_rank(col("prop_type"), PROPERTY_TYPES))
        .withColumn("sort_no", row_number().over(sort_window))
        .select(
            *segment_keys,
            "bin_rank",
            "type_rank",
            "sort_no",
            "n_listings",
            "n_sales",
            "median_sale_price",
        )
    )


def assessment_bands(events: DataFrame, year: int = 2020) -> DataFrame:
    """Compute the price-to-assessment ratio of each sale assessed in ``year`` and assign it to a band."""
    ratio = col("ratio")
    min_multiple = ASSESSMENT_MULTIPLES[0]
    max_multiple = ASSESSMENT_MULTIPLES[-1]
    band = coalesce(
        when(ratio < min_multiple, f"below {min_multiple}"),
        *(
            when(ratio < high, f"{low} to {high}")
            for low, high in pairwise(ASSESSMENT_MULTIPLES)
        ),
        when(ratio >= max_multiple, f"{max_multiple} or more"),
    )
    return (
        events.where(_is_sold() & (col("assessment_year") == year))
        .where("price < 2000000 AND assessment < 1000000")
        .selectExpr(
            "row_no",
            "loc_bin",
            "price",
            "assessment",
            "try_divide(price, assessment) AS ratio",
        )
        .withColumn("band", band)
    )


def get_sold_parcels(events: DataFrame) -> DataFrame:
    """Return parcels seen both as sold and in another non-pending status, with their first address and last event."""
    return (
        events.groupBy("pid")
        .agg(
            expr(
                "min(struct(datetime, row_no, unit_address)).unit_address AS first_address"
            ),
            F.min(when(_is_sold(), col("list_date"))).alias("sold_list_date"),
            F.max("datetime").alias("last_event"),
            expr("count(*) AS n_events"),
            (bool_or(_is_sold()) & bool_or(~col("status").isin(SOLD, PENDING))).alias(
                "changed_and_sold"
            ),
        )
        .where("changed_and_sold")
        .drop("changed_and_sold")
    )


def latest_histories(events: DataFrame, panels: int = 20) -> DataFrame:
    """Return the price histories of the most recently listed parcels that sold. ``events`` is read twice."""
    latest_parcels = (
        get_sold_parcels(events)
        .orderBy(desc("sold_list_date"), desc("last_event"), desc("pid"))
        .limit(panels)
    )
    panel_lookup = latest_parcels.withColumn(
        "panel_no", row_number().over(Window.orderBy("last_event", "pid"))
    )
    # The limit above bounds the broadcast size.
    panel_events = lookup_join(
        events.where("price < 1000000"),
        broadcast(panel_lookup),
        ["pid"],
        "inner",
        nulls_match=True,
    )
    return first_per_key(
        panel_events, ["pid", "unit_address", "status", "price"], ["datetime", "row_no"]
    ).select(
        "row_no",
        "panel_no",
        "pid",
        "first_address",
        utc_date("datetime").alias("obs_date"),
        "status",
        "price",
    )
