"""Entity resolution: match scraped rows to listings and group listings into homes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    zeroifnull,
)

from hearthline.operators.components import connected_components
from hearthline.operators.keys import (
    deduplicate_stored,
    lookup_join,
    salted_lookup_join,
)
from hearthline.operators.ordering import with_global_row_number
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize

# A listing's natural key, in the sort order used to assign new ids. Comparisons are null-safe.
IDENTITY_COLUMNS = ["address", "mls_no", "unit"]

# Parcel id used for listings whose parcel is not yet known.
PLACEHOLDER_PID = 99_999_999


def assign_property_ids(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per scraped natural key with its stored ``prop_id``, or the next available id if it is new.

    New keys get consecutive ids ordered by the first file they appear in, so loading files as a batch
    gives the same ids as loading them one by one in name order.
    """
    stored = properties.where("prop_id IS NOT NULL")
    agg_exprs = [F.min("source_file").alias("first_file"), expr("count(*) AS n_lines")]
    # Collect the max id once; as a subquery it would be recomputed by every consumer of the result.
    scraped_keys, (max_id,) = run_concurrently(
        listings.sparkSession,
        lambda: materialize(listings.groupBy(*IDENTITY_COLUMNS).agg(*agg_exprs)),
        stored.agg(zeroifnull(F.max("prop_id"))).first,
    )
    # A day's keys are few enough for Spark to broadcast, so only the matching stored rows are shuffled.
    candidates = lookup_join(
        stored,
        scraped_keys.select(*IDENTITY_COLUMNS),
        IDENTITY_COLUMNS,
        "left_semi",
        nulls_match=True,
    )
    stored_ids = candidates.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("prop_id").alias("prop_id")
    )
    joined = lookup_join(
        scraped_keys, stored_ids, IDENTITY_COLUMNS, nulls_match=True
    ).withColumn("is_new", isnull("prop_id"))

    new_first_order = [
        desc("is_new"),
        "first_file",
        *map(asc_nulls_last, IDENTITY_COLUMNS),
    ]
    numbered = with_global_row_number(joined, new_first_order, "_number")
    return numbered.withColumn(
        "prop_id", coalesce("prop_id", max_id + col("_number"))
    ).drop("_number")


def with_property_ids(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Add ``prop_id``, ``is_new`` and ``first_file`` to every scraped row. ``listings`` is read several times."""
    ids = assign_property_ids(listings, properties).drop("n_lines")
    return salted_lookup_join(
        listings, ids, IDENTITY_COLUMNS, "line_id", "inner", nulls_match=True
    )


def link_relistings(properties: DataFrame) -> DataFrame:
    """Group listings into homes by matching on listing number, address and unit, or parcel and unit.

    Listings that share a match key are linked to the smallest id in their group rather than pairwise,
    so the edge count stays linear even if a third of the listings share one address.
    """
    listings = materialize(
        deduplicate_stored(properties, "prop_id").select(
            "prop_id", "mls_no", "unit", "address", "pid"
        )
    )
    key_columns = ["kind", "unit", "number", "text"]
    match_keys = listings.selectExpr(
        "prop_id",
        f"""stack(3,
            'listing', NULL::string, mls_no, NULL::string,
            'parcel', unit, nullif(pid, {PLACEHOLDER_PID}), NULL::string,
            'address', unit, NULL::bigint, address) AS ({", ".join(key_columns)})""",
    ).where("number IS NOT NULL OR text IS NOT NULL")
    shared = (
        match_keys.groupBy(*key_columns)
        .agg(F.min("prop_id").alias("first_id"), expr("count(*) AS n"))
        .where("n > 1")
    )
    edges = lookup_join(
        match_keys, shared, key_columns, "inner", nulls_match=True
    ).select("prop_id", "first_id")

    components = connected_components(edges).toDF("prop_id", "home_id")
    sizes = components.groupBy("home_id").agg(expr("count(*) + 1 AS n_listings"))
    homes = lookup_join(listings, components, ["prop_id"]).selectExpr(
        "prop_id", "coalesce(home_id, prop_id) AS home_id"
    )
    return lookup_join(homes, sizes, ["home_id"]).selectExpr(
        "prop_id", "home_id", "coalesce(n_listings, 1) AS n_listings"
    )
