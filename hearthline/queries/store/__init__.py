"""Queries that load, validate and repair a working copy of the store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import load, maintain, publish
from hearthline.jobs.expectations import FILL_CHECK_SCHEMA, LoadValidationError
from hearthline.jobs.restore import LOAD_TABLES, STORE_TABLES, create_scratch_workspace
from hearthline.plans import geocoding, identity, loading, parsing, scrape_files
from hearthline.plans.migration import get_province_postal_codes
from hearthline.schemas import (
    BOOLEAN,
    GEOCODE_RESULT_SCHEMA,
    INT,
    LONG,
    PROPERTIES_SCHEMA,
    READING_SCHEMA,
    STRING,
    struct,
)
from hearthline.session import run_concurrently
from hearthline.sources.drop_folder import IGNORED
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize
from hearthline.sources.snapshot import Snapshot

LOAD_REPORT_SCHEMA = struct(
    table_name=STRING, rows_before=LONG, rows_added=LONG, rows_after=LONG
)
VALIDATED_LOAD_REPORT_SCHEMA = struct(
    struct(min_filled_pct=INT), FILL_CHECK_SCHEMA, committed=BOOLEAN, rows_after=LONG
)

# Listing sheet labels that the load does not parse, mapped to their backfill column names.
NEW_LABELS = {"Listing Size:": "listing_size", "Zoning:": "zoning"}


def _pending_lines(snapshot: Snapshot) -> DataFrame:
    manifest = scrape_files.build_file_manifest(snapshot["scrape_lines"])
    return scrape_files.filter_pending_lines(
        snapshot.spread("scrape_lines", "line_id"), manifest
    )


def _listings_with_property_ids(snapshot: Snapshot) -> DataFrame:
    listings = parsing.filter_accepted(parsing.parse_lines(_pending_lines(snapshot)))
    listings_with_location = parsing.with_location(
        listings, get_province_postal_codes(snapshot["postal_codes"])
    )
    return identity.with_property_ids(
        materialize(listings_with_location), snapshot["listing_properties"]
    )


def load_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending drop folder files, mark them done, and return per-table row counts (before, added, after)."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "scrape_lines", *LOAD_TABLES
    )
    tables = workspace.store_tables
    rows_before = run_concurrently(spark, *(table.read().count for table in tables))
    rows_added = dict(
        load.load_drop_folder(workspace)
        .rows_added.groupBy("table_name")
        .sum("rows_added")
        .collect()
    )
    rows_after = run_concurrently(spark, *(table.read().count for table in tables))
    table_names = [table.name for table in tables]
    return create_local_df(
        spark,
        zip(
            table_names,
            rows_before,
            (rows_added.get(name, 0) for name in table_names),
            rows_after,
            strict=True,
        ),
        LOAD_REPORT_SCHEMA,
    )


def load_with_expectations(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (100, 50)
) -> DataFrame:
    """Attempt the load once per completeness threshold (in percent), and return each check with the load outcome."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "scrape_lines", *LOAD_TABLES
    )
    report_rows = []
    for threshold in thresholds:
        try:
            checks, committed = (
                load.load_drop_folder(workspace, min_filled_pct=threshold).checks,
                True,
            )
        except LoadValidationError as error:
            checks, committed = error.checks, False
        row_counts = {
            table.name: table.read().count()
            for table in (workspace.properties, workspace.updates)
        }
        report_rows += [
            (threshold, *check, committed, row_counts[check.table_name])
            for check in checks
        ]
    return create_local_df(spark, report_rows, VALIDATED_LOAD_REPORT_SCHEMA)


def publish_listing_histories(
    spark: SparkSession, data_dir: str, prefix: str = publish.PREFIX
) -> DataFrame:
    """Publish the store as bucketed tables and read back each listing's history from first asking price to sale."""
    publish.publish_store(
        create_scratch_workspace(
            Snapshot(spark, data_dir), "listing_properties", "listing_updates"
        ),
        prefix,
    )
    return publish.read_published_histories(spark, prefix)


def load_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending drop folder files and return the number of rows added per file and table."""
    return load.load_drop_folder(
        create_scratch_workspace(
            Snapshot(spark, data_dir), "scrape_lines", *LOAD_TABLES
        )
    ).rows_added


def load_without_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files without a gazetteer and return the stored addresses that have never been looked up."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "scrape_lines", "postal_codes", *STORE_TABLES
    )
    load.load_drop_folder(workspace, geocode=False)
    appended_dfs = (
        table.appended_after(0) for table in (workspace.properties, workspace.updates)
    )
    return geocoding.find_geocoding_backlog(
        workspace.properties.read(), workspace.geocodes.read(), *appended_dfs
    )


def backfill_new_labels(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = NEW_LABELS
) -> DataFrame:
    """Backfill new property columns from labels that the load does not parse, and return each row's new values."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "scrape_lines", "listing_properties"
    )
    return maintain.backfill_labels(workspace, labels).select(
        "row_no", "prop_id", *labels.values()
    )


def reprocess_done_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all scrape files, including those marked done, and return line outcome counts per file."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "scrape_lines", *LOAD_TABLES
    )
    file_states = [
        (name, state)
        for name, state in workspace.drop_folder.states().items()
        if state != IGNORED
    ]
    existing_updates = workspace.updates.read()
    outcomes = loading.count_line_outcomes(
        load.load_drop_folder(workspace, reprocess=True).lines, existing_updates
    )
    files = create_local_df(
        spark, file_states, struct(source_file=STRING, file_state=STRING)
    )
    return files.join(outcomes, "source_file", "left").fillna(0)


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one property per new listing in the pending files, and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    workspace = create_scratch_workspace(snapshot, "listing_properties")
    return load.insert_properties(
        workspace, _listings_with_property_ids(snapshot)
    ).drop("row_no")


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings with new update IDs from the pending files, and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    required_columns = [
        "source_file",
        "line_id",
        "update_id",
        *identity.IDENTITY_COLUMNS,
        *READING_SCHEMA.names,
    ]
    readings = materialize(
        parsing.filter_accepted(
            parsing.parse_lines(_pending_lines(snapshot), ["status"])
        ).select(*required_columns)
    )
    readings_with_ids = identity.with_property_ids(
        readings, snapshot["listing_properties"]
    )
    return load.insert_updates(
        create_scratch_workspace(snapshot, "listing_updates"), readings_with_ids
    ).drop("row_no")


def load_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode new addresses in the pending files, append both matches and failures, and return the results."""
    snapshot = Snapshot(spark, data_dir)
    workspace = create_scratch_workspace(snapshot, "geocodes", "gazetteer")
    listings = parsing.with_address(
        parsing.filter_accepted(parsing.split_lines(_pending_lines(snapshot)))
    )
    return load.insert_geocodes(workspace, listings)


def upsert_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert attributes from the pending files into the properties table, and return the merged table."""
    snapshot = Snapshot(spark, data_dir)
    merged = maintain.upsert_properties(
        create_scratch_workspace(snapshot, "listing_properties"),
        _listings_with_property_ids(snapshot),
    )
    return merged.selectExpr("prop_id", "merge_action", *PROPERTIES_SCHEMA.names[1:])


def refresh_failed_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode stored addresses that have no coordinates, then upsert and return the results."""
    workspace = create_scratch_workspace(
        Snapshot(spark, data_dir), "listing_properties", "geocodes", "gazetteer"
    )
    return maintain.refresh_geocodes(workspace).select(
        "address", "merge_action", "matched", *GEOCODE_RESULT_SCHEMA.names
    )


def repair_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null keys, deduplicate the store's tables by key, and return row counts before and after."""
    return maintain.repair_keys(
        create_scratch_workspace(Snapshot(spark, data_dir), *STORE_TABLES)
    )


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and the number of rows failing each key and referential integrity check."""
    return maintain.audit_store(
        create_scratch_workspace(Snapshot(spark, data_dir), *STORE_TABLES)
    )
