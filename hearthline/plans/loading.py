"""Compute the rows to insert or update in the store from scraped listings."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, struct

from hearthline.functions.fields import text_values
from hearthline.operators.collapse import most_frequent
from hearthline.operators.keys import (
    anti_join,
    first_per_key,
    deduplicate_stored,
    lookup_join,
)
from hearthline.plans.identity import IDENTITY_COLUMNS
from hearthline.plans.parsing import (
    OK,
    filter_accepted,
    split_lines,
    with_address,
    with_text_fields,
)
from hearthline.schemas import ATTRIBUTES_SCHEMA, PROPERTIES_SCHEMA, UPDATES_SCHEMA
from hearthline.sources.scratch import materialize

LastUpdate = Literal["latest", "most_frequent"]


def aggregate_properties(
    listings: DataFrame, last_update: LastUpdate = "latest"
) -> DataFrame:
    """Aggregate readings to one row per ``prop_id``, taking the most frequent value of each attribute."""
    readings = listings.withColumnRenamed("datetime", "last_update")
    columns = [*ATTRIBUTES_SCHEMA.names, "source_file"]
    if last_update == "latest":
        aggregated = most_frequent(
            readings, "prop_id", columns, greatest=["last_update"]
        )
    else:
        aggregated = most_frequent(readings, "prop_id", [*columns, "last_update"])
    return aggregated.selectExpr(*PROPERTIES_SCHEMA.names)


def get_new_properties(listings: DataFrame) -> DataFrame:
    """Return the properties not yet in the store. ``listings`` must already have property ids.

    A load never modifies a stored property. Each new property takes its attributes from the first file
    it appears in, so the result does not depend on batching.
    """
    return aggregate_properties(listings.where("is_new AND source_file = first_file"))


def get_new_updates(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first scraped reading for each update id not yet in the store."""
    readings = first_per_key(
        listings.where("update_id IS NOT NULL"),
        ["update_id"],
        ["source_file", "line_id"],
    )
    return anti_join(readings.selectExpr(*UPDATES_SCHEMA.names), updates, ["update_id"])


def with_merge_actions(incoming: DataFrame, properties: DataFrame) -> DataFrame:
    """Add ``merge_action``: 'inserted', 'updated', or 'kept' if the incoming row is no newer than the stored one."""
    stored = deduplicate_stored(properties, "prop_id").selectExpr(
        "prop_id", "row_no AS _row", "last_update AS _stored_at"
    )
    action = """CASE WHEN _row IS NULL THEN 'inserted'
                     WHEN _stored_at IS NULL OR _stored_at < last_update THEN 'updated'
                     ELSE 'kept' END"""
    return (
        lookup_join(incoming, stored, ["prop_id"])
        .withColumn("merge_action", expr(action))
        .drop("_row", "_stored_at")
    )


def merge_properties(incoming: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the full table after the upsert. Nulls never overwrite values; inserted rows have no ``row_no`` yet."""
    changes = incoming.where("merge_action != 'kept'").alias("incoming")
    joined = (
        deduplicate_stored(properties, "prop_id")
        .alias("stored")
        .join(changes, "prop_id", "full")
    )
    merged_columns = (
        f"coalesce(incoming.{name}, stored.{name}) AS {name}"
        for name in PROPERTIES_SCHEMA.names[1:]
    )
    extra_columns = (
        f"stored.`{name}`"
        for name in properties.columns
        if name not in ["row_no", *PROPERTIES_SCHEMA.names]
    )
    return joined.selectExpr("row_no", "prop_id", *merged_columns, *extra_columns)


def with_label_columns(
    properties: DataFrame, lines: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Backfill a column for each new text label with its most frequent value in the listing's raw lines."""
    columns = list(labels.values())
    listings = with_text_fields(
        with_address(filter_accepted(split_lines(lines))), ["mls_no"]
    )
    parsed = listings.select(
        struct(*IDENTITY_COLUMNS).alias("listing"),
        text_values("field_texts", labels).alias("values"),
    )
    values = materialize(parsed).select(
        "listing", *(col("values")[i].alias(name) for i, name in enumerate(columns))
    )
    modes = most_frequent(
        values.dropna(how="all", subset=columns), "listing", columns
    ).select("listing.*", *columns)
    return lookup_join(
        properties.drop(*columns), modes, IDENTITY_COLUMNS, nulls_match=True
    )


def count_line_outcomes(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each file's accepted lines by load outcome, given the updates stored before the load.

    The outcomes are: missing key, key already stored, duplicate of an earlier line, and added.
    """
    is_accepted = col("verdict") == OK
    file_counts = lines.groupBy("source_file").agg(
        count_if(is_accepted).alias("n_ok"),
        count_if(is_accepted & isnull("update_id")).alias("n_no_key"),
    )
    key_counts = (
        lines.where("update_id IS NOT NULL").groupBy("update_id", "source_file").count()
    )
    new_keys = anti_join(key_counts, updates, ["update_id"])
    new_counts = new_keys.groupBy("source_file").agg(F.sum("count").alias("n_fresh"))
    first_files = new_keys.groupBy("update_id").agg(
        F.min("source_file").alias("source_file")
    )
    added_counts = first_files.groupBy("source_file").agg(expr("count(*) AS n_added"))
    counts = (
        file_counts.join(new_counts, "source_file", "left")
        .join(added_counts, "source_file", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "source_file",
        "n_ok",
        "n_no_key",
        "n_ok - n_no_key - n_fresh AS n_stored",
        "n_fresh - n_added AS n_repeated",
        "n_added",
    )
