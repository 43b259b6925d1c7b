"""Daily and weekly counts of market entries, exits and listing inventory."""

from datetime import datetime, time, timedelta, timezone
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from hearthline.functions.dates import (
    as_utc,
    time_of_day,
    utc_date,
    week_start,
    wording,
)
from hearthline.operators.keys import first_per_key
from hearthline.plans import market
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import EXIT_STATUSES, FOR_SALE, PENDING

ROLLING_WINDOW_SIZE = 14

# HyperLogLog sketches with 2^14 registers estimate distinct listing counts with a standard error of 0.8%.
SKETCH_BITS = 14


def _flow_direction() -> Column:
    """Return 1 for an entry, -1 for an exit, and null for any other status."""
    return when(col("status") == FOR_SALE, 1).when(
        col("status").isin(EXIT_STATUSES), -1
    )


def _status_flow(events: DataFrame, period: Column) -> DataFrame:
    counts = events.groupBy(period, "status").agg(expr("count(*) AS n"))
    return counts.withColumn("signed_n", col("n") * _flow_direction())


def _net_flow(counts: DataFrame, period: str) -> DataFrame:
    """Aggregate the per-status event counts ``n`` into entries, exits and net change per period."""
    return (
        counts.withColumn("direction", _flow_direction())
        .where(col("status").isin(FOR_SALE, *EXIT_STATUSES))
        .groupBy(period)
        .agg(
            expr("sum(IF(direction > 0, n, 0)) AS n_enter"),
            expr("sum(IF(direction < 0, n, 0)) AS n_exit"),
        )
        .withColumn("net_change", expr("n_enter - n_exit"))
    )


def filter_since_yesterday(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events after the start of the UTC day before ``as_of``, which reports treat as new."""
    yesterday = as_utc(as_of).date() - timedelta(days=1)
    return events.where(
        col("datetime") > datetime.combine(yesterday, time(), timezone.utc)
    )


def daily_net_flow(events: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return entries, exits and the net change in inventory per day. A new asking price counts as an entry.

    Pass a precomputed ``daily_status_flow`` as ``counts`` to avoid scanning ``events``.
    """
    if counts is None:
        counts = events.withColumns({"obs_date": utc_date("datetime"), "n": lit(1)})
    return _net_flow(counts, "obs_date")


def daily_status_flow(
    events: DataFrame,
    width: int = ROLLING_WINDOW_SIZE,
    over: Literal["rows", "days"] = "rows",
) -> DataFrame:
    """Return signed counts per day and status, with a rolling mean that is null until its window is full.

    By default the window covers the status's last ``width`` days with events. With ``over="days"`` it covers
    the last ``width`` calendar days, and a day without events counts as zero.
    """
    counts = _status_flow(
        events.where(col("status") != PENDING), utc_date("datetime").alias("obs_date")
    )
    by_day = Window.partitionBy("status").orderBy(unix_date("obs_date"))
    if over == "rows":
        window = by_day.rowsBetween(1 - width, 0)
        elapsed = row_number().over(by_day)
    else:
        window = by_day.rangeBetween(1 - width, 0)
        elapsed = datediff("obs_date", F.min("obs_date").over(by_day)) + 1
    return counts.withColumn(
        "rolling_mean", when(elapsed >= width, F.sum("signed_n").over(window) / width)
    )


def weekly_status_flow(events: DataFrame) -> DataFrame:
    """Return signed counts of entries and exits per week and status."""
    flow_events = market.deduplicate_events(events).where(_flow_direction().isNotNull())
    counts = _status_flow(flow_events, week_start("datetime").alias("week_start"))
    return counts.selectExpr(
        "week_start", "status", "date_add(week_start, 6) AS week_end", "n", "signed_n"
    )


def weekly_net_flow(
    events: DataFrame, as_of: datetime, counts: DataFrame | None = None
) -> DataFrame:
    """Return entries, exits and net change per week. Net change is null for the incomplete week containing ``as_of``.

    Pass a precomputed ``weekly_status_flow`` as ``counts`` to avoid scanning ``events``.
    """
    if counts is None:
        counts = market.deduplicate_events(events).withColumns(
            {"week_start": week_start("datetime"), "n": lit(1)}
        )
    weekly_flow = _net_flow(counts, "week_start")
    is_complete = col("week_start") != week_start(lit(as_utc(as_of)))
    return weekly_flow.withColumn("net_change", when(is_complete, col("net_change")))


def daily_inventory(updates: DataFrame, properties: DataFrame) -> DataFrame:
    """Count the for-sale and pending listings at the end of each observed day, per location bin.

    Listings are never exploded into one row per active day. Each status change contributes a delta of
    +1 or -1 on its day, and the inventory is the running sum of those deltas.
    """
    valid_updates = updates.where(
        "datetime IS NOT NULL AND status IS NOT NULL"
    ).withColumn("obs_date", utc_date("datetime"))
    end_of_day = first_per_key(
        valid_updates, ["prop_id", "obs_date"], [desc("datetime"), desc("row_no")]
    )
    listing_window = Window.partitionBy("prop_id").orderBy("obs_date")
    transitions = end_of_day.withColumn(
        "before", lag("status", default="").over(listing_window)
    )
    status_cols = {"n_for_sale": FOR_SALE, "n_pending": PENDING}
    deltas = materialize(
        market.join_listings(transitions, market.get_metro_listings(properties))
        .groupBy("obs_date", "loc_bin")
        .agg(
            *(
                expr(f"count_if(status = '{s}') - count_if(before = '{s}') AS {name}")
                for name, s in status_cols.items()
            )
        )
    )

    # Build a date spine so that every bin has a row for every observed day. The date range bounds the array's size.
    dates = deltas.agg(collect_set("obs_date")).scalar()
    bins = deltas.select("loc_bin").distinct().withColumn("days", dates)
    date_spine = bins.select(explode("days").alias("obs_date"), "loc_bin")
    running_window = Window.partitionBy("loc_bin").orderBy("obs_date")
    filled = date_spine.join(deltas, ["obs_date", "loc_bin"], "left").fillna(0)
    return filled.withColumns(
        {name: F.sum(name).over(running_window) for name in status_cols}
    )


def readings_by_time_of_day(updates: DataFrame) -> DataFrame:
    """Count updates and distinct listings per date and time of day, to show when the scraper ran."""
    return (
        updates.where("datetime IS NOT NULL")
        .groupBy(
            utc_date("datetime").alias("obs_date"),
            time_of_day("datetime").alias("time_of_day"),
        )
        .agg(
            expr("count(*) AS n_readings"),
            count_distinct("prop_id").alias("n_listings"),
        )
        .withColumn("wording", wording("time_of_day", "obs_date"))
        .select("obs_date", "time_of_day", "wording", "n_readings", "n_listings")
    )


def approx_weekly_listings(updates: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct listing counts. Only one HyperLogLog sketch per week is shuffled."""
    weekly_sketches = (
        updates.where("datetime IS NOT NULL AND prop_id IS NOT NULL")
        .groupBy(week_start("datetime").alias("week_start"))
        .agg(
            expr("count(*) AS n_readings"),
            hll_sketch_agg("prop_id", SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_sketches.select(
        "week_start",
        "n_readings",
        hll_sketch_estimate("sketch").alias("n_listings"),
        hll_sketch_estimate(cumulative_sketch).alias("n_listings_to_date"),
    )
