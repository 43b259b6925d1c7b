"""Market report and its underlying analyses: inventory flow, sales, prices and the heat map."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.report import build_report
from hearthline.jobs.restore import STORE_TABLES, create_scratch_workspace
from hearthline.plans import (
    flow,
    heat_map,
    identity,
    market,
    prices,
    sales,
    time_on_market,
)
from hearthline.sources.scratch import materialize
from hearthline.sources.snapshot import DEFAULT_AS_OF, Snapshot


def _load_market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.events(*Snapshot(spark, data_dir).updates_and_properties())


def market_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write all market report tables and return the report's header metrics."""
    return build_report(
        create_scratch_workspace(Snapshot(spark, data_dir), *STORE_TABLES), as_of
    )


def market_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in the metropolitan area, joined with property attributes and coordinates."""
    store = Snapshot(spark, data_dir).store_state()
    listings = market.with_coordinates(
        market.get_metro_listings(store.properties), store.properties, store.geocodes
    )
    return market.get_observations(store.updates, listings).selectExpr(
        *market.OBSERVATION_COLUMNS
    )


def market_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market events: the first occurrence of each status and price per listing."""
    return _load_market_events(spark, data_dir)


def new_market_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return events since the start of yesterday, which the report header counts as new."""
    return flow.filter_since_yesterday(_load_market_events(spark, data_dir), as_of)


def daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of listings entering and leaving the market, and the net inventory change."""
    return flow.daily_net_flow(_load_market_events(spark, data_dir))


def daily_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed daily event counts per status, with a rolling mean over that status's last 14 days with events."""
    return flow.daily_status_flow(_load_market_events(spark, data_dir))


def seven_day_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed daily event counts per status, with a seven-day rolling mean that includes days with no events."""
    return flow.daily_status_flow(
        _load_market_events(spark, data_dir), width=7, over="days"
    )


def weekly_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed weekly counts of market entries and exits per status."""
    return flow.weekly_status_flow(_load_market_events(spark, data_dir))


def weekly_net_flow(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the weekly net inventory change, with null for the incomplete week."""
    return flow.weekly_net_flow(_load_market_events(spark, data_dir), as_of)


def daily_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-sale and pending listings at the end of each day, per location bin."""
    return flow.daily_inventory(*Snapshot(spark, data_dir).updates_and_properties())


def readings_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by date and time of day to show scraper activity, using the report's labels."""
    return flow.readings_by_time_of_day(Snapshot(spark, data_dir)["listing_updates"])


def approx_weekly_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate weekly and cumulative counts of distinct listings."""
    return flow.approx_weekly_listings(Snapshot(spark, data_dir)["listing_updates"])


def days_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from listing to sale for every sale."""
    return sales.days_to_sale(_load_market_events(spark, data_dir))


def days_to_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from listing to first sale, so a sale price correction does not double-count a listing."""
    return sales.days_to_sale(_load_market_events(spark, data_dir), first_only=True)


def time_on_market_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the fractions of listings sold, delisted and still open, by days on market and location bin."""
    spells = time_on_market.build_listing_spells(
        *Snapshot(spark, data_dir).updates_and_properties(), as_of
    )
    return time_on_market.sale_incidence_curves(spells)


def listing_sale_chances(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    horizon: int = time_on_market.HORIZON_DAYS,
) -> DataFrame:
    """Estimate each open listing's sale probability within ``horizon`` days from outcomes by age and location bin."""
    spells = time_on_market.build_listing_spells(
        *Snapshot(spark, data_dir).updates_and_properties(), as_of
    )
    return time_on_market.estimate_sale_probabilities(materialize(spells), horizon)


def days_to_sale_weekly_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly box plot statistics for days to sale, on a log scale."""
    return sales.weekly_box(days_to_sale(spark, data_dir))


def approx_days_to_sale_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of days to sale per week and location bin, with totals."""
    return sales.approx_quartiles(days_to_sale(spark, data_dir))


def market_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, sale count and median sale price per location bin and property type."""
    return sales.summarise_segments(_load_market_events(spark, data_dir))


def assessment_ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of sale price to assessed value for each sale."""
    return sales.assessment_bands(_load_market_events(spark, data_dir))


def changed_and_sold_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and latest event of each parcel observed both as sold and in another status."""
    return sales.get_sold_parcels(_load_market_events(spark, data_dir))


def latest_sold_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price histories of the 20 most recently listed parcels that later sold."""
    return sales.latest_histories(materialize(_load_market_events(spark, data_dir)))


def price_area_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base price and a price per square foot for each location bin and property type."""
    return prices.price_area_fits(_load_market_events(spark, data_dir))


def price_area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price vs. area scatter plot points for recently listed homes, with each group's trend line."""
    return prices.price_area_points(_load_market_events(spark, data_dir))


def rate_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed price per square foot trends for each (location, type, status) group with enough data."""
    return prices.rate_trends(_load_market_events(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative price change between consecutive events for each parcel."""
    return prices.price_changes(_load_market_events(spark, data_dir))


def recent_price_change(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean change in sale prices and in asking prices over the last seven days."""
    return prices.recent_change(price_changes(spark, data_dir), as_of)


def price_change_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit smoothed curves to sale price and asking price changes over time."""
    return prices.change_curves(price_changes(spark, data_dir))


def approx_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and robust spread of price per square foot, by postal prefix and status."""
    return prices.approx_rate_spread(
        *Snapshot(spark, data_dir).updates_and_properties()
    )


def grid_cell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin geocoded readings into the heat map grid and compute the mean price per square foot for each cell."""
    return heat_map.mean_rate_per_cell(Snapshot(spark, data_dir).store_state())


def price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed price per square foot surface over the city grid."""
    return heat_map.price_surface(Snapshot(spark, data_dir).store_state())


def link_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings of the same home, even when a parcel ID is missing or address spellings differ."""
    return identity.link_relistings(Snapshot(spark, data_dir)["listing_properties"])
