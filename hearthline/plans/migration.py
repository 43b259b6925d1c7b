"""Migrate the legacy flat listings file and the national postal code file to the store's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, expr, lit

from hearthline.functions.numbers import update_id
from hearthline.operators.collapse import value_counts
from hearthline.operators.keys import first_per_key, salted_lookup_join
from hearthline.operators.ordering import with_global_row_number
from hearthline.plans.loading import aggregate_properties
from hearthline.schemas import (
    ATTRIBUTES_SCHEMA,
    GEOCODES_SCHEMA,
    INT,
    STRING,
    UPDATES_SCHEMA,
    struct,
)
from hearthline.sources.literal import create_local_df
from hearthline.vocabulary import PROVINCE, PROVINCES

# A listing's natural key in the flat file. Comparisons are null-safe.
LEGACY_IDENTITY_COLUMNS = ["address", "mls_no"]


def get_province_postal_codes(
    postal_codes: DataFrame, province: str = PROVINCE
) -> DataFrame:
    """Return one province's postal codes, formatted with a space to match the listings."""
    province_ids = {name: province_id for province_id, name in PROVINCES.items()}
    return postal_codes.where(col("fsa_province") == province_ids[province]).select(
        expr(
            "concat(substring(postal_code, 1, 3), ' ', substring(postal_code, 4, 3)) AS postal_code"
        ),
        "place_name",
        lit(province).alias("province"),
        "fsa_province",
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
    )


def with_legacy_ids(legacy: DataFrame) -> DataFrame:
    """Assign ``prop_id`` from 1 in address order. ``source_file`` is null because legacy rows have no scrape file."""
    listings = legacy.select(*LEGACY_IDENTITY_COLUMNS).distinct()
    ids = with_global_row_number(
        listings,
        [asc_nulls_last(column) for column in LEGACY_IDENTITY_COLUMNS],
        "prop_id",
    )
    legacy_with_ids = salted_lookup_join(
        legacy, ids, LEGACY_IDENTITY_COLUMNS, "row_no", "inner", nulls_match=True
    )
    return legacy_with_ids.withColumn("source_file", lit(None).cast(STRING))


def extract_legacy_properties(legacy_with_ids: DataFrame) -> DataFrame:
    """Return one property row for each legacy listing that has an address."""
    return aggregate_properties(legacy_with_ids.where("address IS NOT NULL"))


def extract_legacy_updates(legacy_with_ids: DataFrame) -> DataFrame:
    """Return the first reading per update id. Readings with no timestamp or listing number have no id and are dropped."""
    keyed = legacy_with_ids.withColumn(
        "update_id", update_id("datetime", col("mls_no"))
    ).where("update_id IS NOT NULL")
    return first_per_key(keyed, ["update_id"], ["row_no"]).selectExpr(
        *UPDATES_SCHEMA.names
    )


def extract_legacy_geocodes(legacy: DataFrame) -> DataFrame:
    """Return the geocode from each address's first row. Values from different rows are never combined."""
    return first_per_key(legacy, ["address"], ["row_no"]).selectExpr(
        *GEOCODES_SCHEMA.names
    )


def count_attribute_conflicts(legacy: DataFrame) -> DataFrame:
    """For each attribute, count the listings with conflicting readings and the values that differ from the mode."""
    names = [
        name for name in ATTRIBUTES_SCHEMA.names if name not in LEGACY_IDENTITY_COLUMNS
    ]
    counts = value_counts(
        legacy.where("address IS NOT NULL"), LEGACY_IDENTITY_COLUMNS, names
    )
    per_listing = counts.groupBy(*LEGACY_IDENTITY_COLUMNS, "position").agg(
        expr("count(*) > 1 AS conflicting"),
        expr("max(struct(n, value)).value != min(struct(-n, value)).value AS tied"),
        expr("sum(n) - max(n) AS overruled"),
    )
    totals = per_listing.groupBy("position").agg(
        expr("count(*) AS n_filled"),
        count_if("conflicting").alias("n_conflicting"),
        count_if("tied").alias("n_tied"),
        F.sum("overruled").alias("n_overruled"),
    )
    attributes = create_local_df(
        legacy.sparkSession,
        enumerate(names),
        struct(position=INT, attribute_name=STRING),
    )
    return attributes.join(totals, "position", "left").drop("position").fillna(0)
