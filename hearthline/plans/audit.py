"""Data quality checks for key constraints that the store does not enforce, and for referential integrity.

Every check aggregates by key first, so a hot key reaches a join as a single row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from hearthline.plans.identity import IDENTITY_COLUMNS
from hearthline.sources.workspace import StoreState


def count_key_violations(
    table: DataFrame, key: str, parent: DataFrame | None = None
) -> DataFrame:
    """Return one row counting all rows, null keys (``null_key``) and duplicates after the first (``repeated_key``).

    If ``parent`` is given, also count ``orphans``: rows whose key is null or missing from the parent table.
    """
    key_counts = table.groupBy(key).agg(expr("count(*) AS n"))
    metrics = {
        "n_rows": "n",
        "null_key": f"IF({key} IS NULL, n, 0)",
        "repeated_key": f"IF({key} IS NULL, 0, n - 1)",
    }
    if parent is not None:
        key_counts = key_counts.join(
            parent.select(key).distinct().withColumn("found", lit(True)), key, "left"
        )
        metrics["orphans"] = "IF(found, 0, n)"
    return key_counts.selectExpr(
        *(
            f"coalesce(sum({expression}), 0) AS {name}"
            for name, expression in metrics.items()
        )
    )


def _count_duplicate_identities(properties: DataFrame) -> DataFrame:
    """Return one row counting all rows and those whose listing also exists under a smaller ``prop_id``."""
    per_id = properties.groupBy(*IDENTITY_COLUMNS, "prop_id").agg(
        expr("count(*) AS n"), count("prop_id").alias("with_id")
    )
    per_listing = per_id.groupBy(*IDENTITY_COLUMNS).agg(
        F.sum("n").alias("n"), expr("sum(with_id) - min_by(with_id, prop_id) AS split")
    )
    return per_listing.selectExpr(
        "coalesce(sum(n), 0) AS n_rows", "coalesce(sum(split), 0) AS split_identity"
    )


def audit(store: StoreState) -> DataFrame:
    """Return one row per table and check, with the number of failing rows."""
    counts = [
        ("listing_properties", count_key_violations(store.properties, "prop_id")),
        ("listing_properties", _count_duplicate_identities(store.properties)),
        (
            "listing_properties",
            count_key_violations(
                store.properties, "address", store.geocodes
            ).selectExpr("n_rows", "orphans AS no_geocode"),
        ),
        ("listing_updates", count_key_violations(store.updates, "update_id")),
        (
            "listing_updates",
            count_key_violations(store.updates, "prop_id", store.properties).selectExpr(
                "n_rows", "orphans AS no_property"
            ),
        ),
        ("geocodes", count_key_violations(store.geocodes, "address")),
    ]
    checks = (
        metrics.unpivot("n_rows", None, "check_name", "n_bad").withColumn(
            "table_name", lit(table_name)
        )
        for table_name, metrics in counts
    )
    return reduce(DataFrame.unionByName, checks).selectExpr(
        "table_name", "check_name", "n_rows", "n_bad", "n_bad = 0 AS passed"
    )
