"""Queries that migrate the legacy listings file and the postal code file into a new store."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import rebuild
from hearthline.jobs.migrate import migrate
from hearthline.jobs.restore import create_scratch_workspace
from hearthline.plans import migration
from hearthline.session import run_concurrently
from hearthline.sources.csv_files import write_csv
from hearthline.sources.snapshot import Snapshot


def migrate_legacy_store(
    spark: SparkSession, data_dir: str, minimum_rows: int = 0
) -> DataFrame:
    """Restore the two CSV files, migrate them into four typed tables, and return input and output row counts."""
    snapshot = Snapshot(spark, data_dir)
    workspace = create_scratch_workspace(snapshot)
    listings_csv, postal_csv = (
        (workspace.root / "legacy" / name).path for name in ["listings", "postal_codes"]
    )
    run_concurrently(
        spark,
        lambda: write_csv(snapshot.spread("legacy_listings", "row_no"), listings_csv),
        lambda: write_csv(snapshot["postal_codes"], postal_csv),
    )
    return migrate(workspace, listings_csv, postal_csv, minimum_rows)


def rebuild_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost store from the legacy file and all scrape files, and return its readings with their locations."""
    snapshot = Snapshot(spark, data_dir)
    return rebuild.rebuild_store(create_scratch_workspace(snapshot), snapshot)


def migrate_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the province's postal code table, extracted from the national file."""
    snapshot = Snapshot(spark, data_dir)
    return create_scratch_workspace(snapshot).postals.replace(
        migration.get_province_postal_codes(snapshot["postal_codes"])
    )


def migrate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one property per legacy listing, using the most frequent value of each attribute."""
    snapshot = Snapshot(spark, data_dir)
    properties = migration.extract_legacy_properties(
        migration.with_legacy_ids(snapshot["legacy_listings"])
    )
    return (
        create_scratch_workspace(snapshot).properties.rebuild(properties).drop("row_no")
    )


def migrate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy readings with update and property IDs, deduplicated by update ID."""
    snapshot = Snapshot(spark, data_dir)
    updates = migration.extract_legacy_updates(
        migration.with_legacy_ids(snapshot["legacy_listings"])
    )
    return create_scratch_workspace(snapshot).updates.rebuild(updates).drop("row_no")


def migrate_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy coordinates, deduplicated by address."""
    snapshot = Snapshot(spark, data_dir)
    geocodes = migration.extract_legacy_geocodes(snapshot["legacy_listings"])
    return create_scratch_workspace(snapshot).geocodes.rebuild(geocodes).drop("row_no")


def legacy_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes conflict across a listing's readings and how many values the migration overrides."""
    return migration.count_attribute_conflicts(
        Snapshot(spark, data_dir)["legacy_listings"]
    )
