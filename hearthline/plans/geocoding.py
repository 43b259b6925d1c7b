"""Geocode addresses against a gazetteer table instead of making one web request per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, zeroifnull

from hearthline.functions.addresses import search_text
from hearthline.operators.keys import (
    anti_join,
    first_per_key,
    deduplicate_stored,
    lookup_join,
)
from hearthline.schemas import GEOCODE_RESULT_SCHEMA, PLACE_SCHEMA

COUNTRY = "Canada"


def geocode_addresses(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the normalised address, a ``matched`` flag and the geocode columns (null when unmatched).

    Only the top hit for each normalised address is considered. It matches if it has an OSM id and is in ``COUNTRY``.
    """
    top_hits = (
        first_per_key(gazetteer, ["address_norm"], ["hit_id"])
        .where(isnotnull("osm_id") & col("osm_displayname").contains(COUNTRY))
        .selectExpr("address_norm", "coords.lat", "coords.lon", *PLACE_SCHEMA.names)
    )
    joined = lookup_join(
        addresses.withColumn("address_norm", search_text(col("address"))),
        top_hits,
        ["address_norm"],
    )
    return joined.selectExpr(
        *addresses.columns,
        "address_norm",
        "osm_id IS NOT NULL AS matched",
        *GEOCODE_RESULT_SCHEMA.names
    )


def geocode_new_addresses(
    listings: DataFrame, geocodes: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode the scraped addresses that are not yet in ``geocodes``.

    Addresses with a stored failure are skipped too, so they are not retried every day.
    """
    return geocode_addresses(
        anti_join(listings.select("address").distinct(), geocodes, ["address"]),
        gazetteer,
    )


def retry_missing_geocodes(
    properties: DataFrame, geocodes: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Retry geocoding for stored property addresses that have no coordinates.

    ``row_no`` identifies the stored geocode, if any, and ``merge_action`` is 'inserted', 'updated' or 'kept'.
    """
    addresses = properties.select("address").where("address IS NOT NULL").distinct()
    stored = deduplicate_stored(geocodes, "address").select(
        "address", "row_no", "lat", "lon"
    )
    missing = (
        lookup_join(addresses, stored, ["address"])
        .where("lat IS NULL OR lon IS NULL")
        .select("address", "row_no")
    )
    action = "CASE WHEN row_no IS NULL THEN 'inserted' WHEN matched THEN 'updated' ELSE 'kept' END"
    return geocode_addresses(missing, gazetteer).withColumn(
        "merge_action", expr(action)
    )


def find_geocoding_backlog(
    properties: DataFrame,
    geocodes: DataFrame,
    new_properties: DataFrame,
    new_updates: DataFrame,
) -> DataFrame:
    """Count the stored properties, new properties and new updates for each address not yet in ``geocodes``."""
    pending = anti_join(properties.where("address IS NOT NULL"), geocodes, ["address"])
    flagged = pending.join(
        new_properties.selectExpr("row_no", "true AS is_new"), "row_no", "left"
    )
    listing_counts = flagged.groupBy("address", "prop_id").agg(
        expr("count(*) AS n"), expr("count(is_new) AS n_new")
    )
    return (
        lookup_join(listing_counts, new_updates.groupBy("prop_id").count(), ["prop_id"])
        .groupBy("address")
        .agg(
            F.sum("n").alias("n_properties"),
            F.sum("n_new").alias("n_new_properties"),
            zeroifnull(F.sum("count")).alias("n_new_updates"),
        )
    )
