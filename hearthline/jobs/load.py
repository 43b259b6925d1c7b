"""Load files from the drop folder into the store.

New rows for all three tables are staged and validated before any are committed. Writes insert only
missing keys, and files are marked done last, so the load is idempotent and can be rerun after any failure.
"""

from collections.abc import Callable
from functools import reduce
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from hearthline.jobs.expectations import FillCheck, validate_completeness
from hearthline.operators.keys import anti_join, filter_by_key_ranges
from hearthline.plans import geocoding, identity, loading, parsing
from hearthline.schemas import GEOCODES_SCHEMA, REJECTED_LINES_SCHEMA
from hearthline.session import run_concurrently
from hearthline.sources.drop_folder import PENDING, with_line_numbers
from hearthline.sources.scratch import materialize, materialize_with_metrics
from hearthline.sources.tables import StagedWrite, Table
from hearthline.sources.workspace import Workspace

# Called with the new updates just before they are committed, since a rerun could not identify them as new afterwards.
LoadCallback = Callable[[DataFrame], object]


class LoadResult(NamedTuple):
    """The parsed lines, the row counts added per file and table, and the checks that the load passed."""

    lines: DataFrame
    rows_added: DataFrame
    checks: list[FillCheck]


def load_drop_folder(
    workspace: Workspace,
    *,
    reprocess: bool = False,
    geocode: bool = True,
    min_filled_pct: int = 0,
) -> LoadResult:
    """Load the pending files and mark them done. ``reprocess`` also reads the done and archived files.

    If ``geocode`` is false, new addresses are neither geocoded nor stored as failures; a later refresh picks them up.
    Each required column must be populated in at least ``min_filled_pct`` percent of the new properties and
    updates. Otherwise ``LoadValidationError`` is raised, no store table changes and no file is marked done.
    """
    drop_folder = workspace.drop_folder
    pending = drop_folder.names_in(PENDING)
    lines = drop_folder.read_all() if reprocess else drop_folder.read(pending)
    result = load_lines(
        workspace,
        parsing.parse_readings(lines),
        geocode=geocode,
        min_filled_pct=min_filled_pct,
    )
    drop_folder.mark_done(pending)
    return result


def load_lines(
    workspace: Workspace,
    lines: DataFrame,
    *,
    geocode: bool = True,
    min_filled_pct: int = 0,
    announce: LoadCallback | None = None,
) -> LoadResult:
    """Insert new rows from drop folder lines parsed by ``parse_readings`` into the store, and log the load."""
    if not 0 <= min_filled_pct <= 100:
        raise ValueError(
            f"min_filled_pct must lie between 0 and 100, not {min_filled_pct}"
        )
    parsed, reject_file_filter = _materialize_with_location_bins(workspace, lines)
    spark = workspace.spark
    listings = parsing.filter_accepted(parsed)

    def stage_listings() -> list[StagedWrite]:
        listings_with_ids = identity.with_property_ids(
            listings, workspace.properties.read()
        )
        return run_concurrently(
            spark,
            lambda: workspace.properties.draft(
                loading.get_new_properties(parsing.with_attributes(listings_with_ids))
            ),
            lambda: workspace.updates.draft(
                _build_new_updates(workspace, listings_with_ids, listings)
            ),
        )

    def log_rejects() -> None:
        if reject_file_filter is not None:
            quarantine_rejects(
                workspace,
                with_line_numbers(parsed.where(reject_file_filter)),
                reject_file_filter,
            )

    (properties, updates), geocodes, _ = run_concurrently(
        spark,
        stage_listings,
        lambda: geocode
        and workspace.geocodes.draft(
            _build_new_geocodes(workspace, listings).select(*GEOCODES_SCHEMA.names)
        ),
        log_rejects,
    )
    # Commit properties first, so no stored update references an id that a later load could reassign.
    staged_writes = (
        [properties, updates, geocodes] if geocode else [properties, updates]
    )
    checks = validate_completeness(
        {workspace.properties: properties, workspace.updates: updates},
        min_filled_pct,
        staged_writes,
    )
    if announce:
        announce(workspace.updates.read([updates.commit]))
    for staged_write in staged_writes:
        staged_write.publish()
    return LoadResult(parsed, _log_appended_rows(workspace, listings), checks)


def clean_drop_folder(workspace: Workspace) -> DataFrame:
    """Parse pending files into typed listing rows, with line numbers as ``line_id``. Does not modify the store."""
    drop_folder = workspace.drop_folder
    lines = drop_folder.read(drop_folder.names_in(PENDING))
    binned, reject_file_filter = _materialize_with_location_bins(
        workspace, parsing.parse_lines(lines)
    )
    parsed = with_line_numbers(binned)
    listings = parsing.filter_accepted(parsed)
    cleaned, _ = run_concurrently(
        workspace.spark,
        lambda: identity.with_property_ids(listings, workspace.properties.read()),
        lambda: reject_file_filter is not None
        and quarantine_rejects(workspace, parsed, reject_file_filter),
    )
    return cleaned


def insert_properties(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Insert and return the new properties. ``listings`` must already have property ids."""
    return workspace.properties.insert(loading.get_new_properties(listings))


def insert_updates(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Insert and return the new updates. ``listings`` must already have property ids."""
    return workspace.updates.insert(_build_new_updates(workspace, listings, listings))


def insert_geocodes(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Geocode the listings' new addresses, insert both matches and failures, and return the lookups."""
    lookups = materialize(_build_new_geocodes(workspace, listings))
    workspace.geocodes.insert(lookups.selectExpr(*GEOCODES_SCHEMA.names))
    return lookups


def quarantine_rejects(
    workspace: Workspace, parsed: DataFrame, reject_file_filter: Column
) -> DataFrame:
    """Append rejected lines that are not yet quarantined, with their file, line number and rejection reason.

    ``reject_file_filter`` prunes existing rejects by ``source_file``, and must match every file with rejected lines.
    """
    rejects = parsing.filter_rejected(parsed)
    existing = workspace.rejected_lines.read().where(reject_file_filter)
    return workspace.rejected_lines.append(
        anti_join(rejects, existing, REJECTED_LINES_SCHEMA.names)
    )


def _build_new_updates(
    workspace: Workspace, listings_with_ids: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the new updates. Key ranges come from ``listings``, the same rows, to avoid the property id join."""
    return loading.get_new_updates(
        listings_with_ids,
        filter_by_key_ranges(workspace.updates.read(), listings, "update_id"),
    )


def _build_new_geocodes(workspace: Workspace, listings: DataFrame) -> DataFrame:
    return geocoding.geocode_new_addresses(
        listings, workspace.geocodes.read(), workspace.gazetteer.read()
    )


def _log_appended_rows(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Log the row counts appended per file and table since the last entry, including those from interrupted loads.

    An entry's tag records the table versions it covers. Each address is attributed to its first source file.
    """
    tables = workspace.store_tables
    last_entry = workspace.loads.latest()
    version_tag = "-".join(str(table.version()) for table in tables)
    if last_entry and last_entry.tag == version_tag:
        return workspace.loads.read([])
    logged_versions = (
        map(int, last_entry.tag.split("-"))
        if last_entry and last_entry.tag
        else repeat(0)
    )
    properties, updates, geocodes = map(Table.appended_after, tables, logged_versions)
    geocodes = geocodes.join(
        listings.groupBy("address").agg(F.min("source_file").alias("source_file")),
        "address",
    )
    lineage_dfs = (
        added.select("source_file", lit(table.name).alias("table_name"))
        for table, added in zip(tables, [properties, updates, geocodes], strict=True)
    )
    by_file_and_table = reduce(DataFrame.unionByName, lineage_dfs).groupBy(
        "source_file", "table_name"
    )
    return workspace.loads.append(
        by_file_and_table.agg(expr("count(*) AS rows_added")), version_tag
    )


def _materialize_with_location_bins(
    workspace: Workspace, lines: DataFrame
) -> tuple[DataFrame, Column | None]:
    """Add location bins and materialize the result, so downstream steps do not repeat the expensive parsing.

    The same pass yields a ``source_file`` range predicate covering the files with rejects, or None if there are none.
    """
    reject_file = when(col("verdict") != parsing.OK, col("source_file"))
    binned = parsing.with_location(lines, workspace.postals.read())
    parsed, bounds = materialize_with_metrics(
        binned, first=F.min(reject_file), last=F.max(reject_file)
    )
    return parsed, (
        None
        if bounds["first"] is None
        else col("source_file").between(bounds["first"], bounds["last"])
    )
