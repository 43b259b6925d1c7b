"""Base datasets for market analysis: readings joined to their listings, and the events derived from them.

Rows include every property attribute; Spark prunes the columns that a query does not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthline.functions.addresses import market_area, prepend_unit
from hearthline.operators.keys import (
    first_per_key,
    deduplicate_stored,
    salted_lookup_join,
)
from hearthline.vocabulary import HOME_TYPES, REST_OF_PROVINCE

# A reading is a new event if it is the first with this combination of values.
STATE_KEYS = ["prop_id", "status", "price"]

OBSERVATION_COLUMNS = """row_no update_id prop_id datetime status price mls_no pid address unit loc_bin postal_first
    prop_type list_date sqft_mla sqft_tla assessment assessment_year lat lon osm_id""".split()
EVENT_COLUMNS = """row_no prop_id datetime status price mls_no pid unit_address loc_bin prop_type list_date sqft_mla
    assessment assessment_year""".split()


def get_metro_listings(properties: DataFrame) -> DataFrame:
    """Return one row per metropolitan listing, with its market ``area``."""
    listings = deduplicate_stored(properties, "prop_id").drop("row_no", "source_file")
    metro = listings.where(col("loc_bin") != REST_OF_PROVINCE)
    return metro.withColumn("area", market_area(col("loc_bin"), col("postal_first")))


def filter_homes(df: DataFrame) -> DataFrame:
    """Keep only houses and condominiums."""
    return df.where(col("prop_type").isin(HOME_TYPES))


def with_coordinates(
    df: DataFrame, properties: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Add stored geocodes, including failed ones. The join is salted because a high-rise's units share one address."""
    coordinates = deduplicate_stored(geocodes, "address").select(
        "address", "lat", "lon", "osm_id"
    )
    return salted_lookup_join(
        df, coordinates, ["address"], "prop_id", "left", hot_in=properties
    )


def with_property_location(
    updates: DataFrame, properties: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Add the property's address, unit, listing number, location bin and coordinates to every reading."""
    geocoded = with_coordinates(
        deduplicate_stored(properties, "prop_id"), properties, geocodes
    )
    locations = geocoded.select(
        "prop_id", "address", "unit", "mls_no", "loc_bin", "lat", "lon"
    )
    return salted_lookup_join(updates, locations, ["prop_id"], "row_no", "left")


def get_observations(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Join dated readings to ``listings``. The join is salted because a featured listing may have a third of them."""
    dated = updates.where("datetime IS NOT NULL")
    return salted_lookup_join(
        dated, listings, ["prop_id"], "row_no", "inner", hot_in=updates
    )


def join_listings(deduplicated: DataFrame, listings: DataFrame) -> DataFrame:
    """Like ``get_observations``, but for readings that are already aggregated or deduplicated.

    No hot keys remain, so the join can reuse the shuffle that deduplicated the listings.
    """
    return deduplicated.join(listings, "prop_id")


def get_listing_states(
    updates: DataFrame, properties: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return one row per metropolitan listing, status and price, with coordinates.

    Each row aggregates ``n`` dated readings. ``datetime`` and ``row_no`` come from the earliest one, and
    ``stored_datetime`` and ``stored_row_no`` from the first inserted. Events, valuation and the heat map all
    derive from these rows, so a job that needs several of them can read and join the store once.
    """
    aggregated = (
        updates.where("datetime IS NOT NULL")
        .groupBy(*STATE_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("min(struct(datetime, row_no)) AS seen"),
            expr("min(struct(row_no, datetime)) AS stored"),
        )
        .selectExpr(
            *STATE_KEYS,
            "n",
            "seen.*",
            "stored.datetime AS stored_datetime",
            "stored.row_no AS stored_row_no"
        )
    )
    return join_listings(
        aggregated,
        with_coordinates(get_metro_listings(properties), properties, geocodes),
    )


def events(
    updates: DataFrame, properties: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Return the earliest reading for each metropolitan listing, status and price.

    Most readings repeat the previous one, so they are deduplicated before the join.
    Pass ``states`` from ``get_listing_states`` for the same tables to skip both steps.
    """
    if states is None:
        earliest = first_per_key(
            updates.where("datetime IS NOT NULL"), STATE_KEYS, ["datetime", "row_no"]
        )
        states = join_listings(earliest, get_metro_listings(properties))
    valid_states = states.where("status IS NOT NULL AND prop_type IS NOT NULL")
    return valid_states.withColumn(
        "unit_address", prepend_unit(col("unit"), col("address"))
    ).selectExpr(*EVENT_COLUMNS)


def deduplicate_events(market_events: DataFrame) -> DataFrame:
    """Deduplicate events by timestamp and listing number, since a listing may be stored under two property ids."""
    return first_per_key(market_events, ["datetime", "mls_no"], ["row_no"])


def first_listing_states(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first stored dated reading for each listing, status and price, joined to ``listings``."""
    return join_listings(
        first_per_key(updates.where("datetime IS NOT NULL"), STATE_KEYS, ["row_no"]),
        listings,
    )


def first_parcel_states(listing_states: DataFrame) -> DataFrame:
    """Reduce the output of ``first_listing_states`` to the first stored reading per parcel, status and price."""
    return first_per_key(listing_states, ["pid", "status", "price"], ["row_no"])
