"""On-demand maintenance jobs that audit, repair, refresh, backfill or compact the store."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hearthline.operators.keys import deduplicate_stored
from hearthline.plans import audit, geocoding, loading
from hearthline.schemas import BOOLEAN, LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize
from hearthline.sources.workspace import StoreTable, Workspace

REPAIR_REPORT_SCHEMA = struct(
    table_name=STRING,
    rows_before=LONG,
    null_keys=LONG,
    repeats=LONG,
    rows_after=LONG,
    rewritten=BOOLEAN,
)


def audit_store(workspace: Workspace) -> DataFrame:
    """Check keys and referential integrity. Fails if a store table is missing a declared column."""
    run_concurrently(
        workspace.spark, *(table.check_files for table in workspace.store_tables)
    )
    return audit.audit(workspace.store_state())


def repair_keys(workspace: Workspace) -> DataFrame:
    """Deduplicate each store table, keeping the first row per key and dropping null keys, and report the counts."""
    repairs = (partial(_repair_table, table) for table in workspace.store_tables)
    return create_local_df(
        workspace.spark,
        run_concurrently(workspace.spark, *repairs),
        REPAIR_REPORT_SCHEMA,
    )


def _repair_table(table: StoreTable) -> tuple:
    stored = table.read()
    rows_before, null_keys, duplicates = audit.count_key_violations(
        stored, table.key
    ).first()
    has_violations = null_keys + duplicates > 0
    rows_after = (
        table.replace(deduplicate_stored(stored, table.key)).count()
        if has_violations
        else rows_before
    )
    return table.name, rows_before, null_keys, duplicates, rows_after, has_violations


def upsert_properties(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Upsert listings with property ids into the properties table, and return it with each row's merge action."""
    table = workspace.properties
    stored = table.read()
    incoming = materialize(
        loading.with_merge_actions(loading.aggregate_properties(listings), stored)
    )
    merged = table.replace(
        _assign_row_numbers(table, loading.merge_properties(incoming, stored))
    )
    return merged.join(
        incoming.select("prop_id", "merge_action"), "prop_id", "left"
    ).fillna({"merge_action": "kept"})


def refresh_geocodes(workspace: Workspace) -> DataFrame:
    """Retry geocoding for addresses without coordinates, upsert the changes, and return the lookups."""
    table = workspace.geocodes
    stored = table.read()
    lookups = materialize(
        geocoding.retry_missing_geocodes(
            workspace.properties.read(), stored, workspace.gazetteer.read()
        )
    )
    changes = lookups.where("merge_action != 'kept'").selectExpr(*table.schema.names)
    if not changes.isEmpty():
        table.replace(
            stored.join(changes, "row_no", "left_anti").unionByName(
                _assign_row_numbers(table, changes)
            )
        )
    return lookups


def backfill_labels(workspace: Workspace, labels: Mapping[str, str]) -> DataFrame:
    """Add a column per new text label to the properties table, backfill it from all scrape files, and return the table.

    ``labels`` maps labels to column names. Later loads leave these columns null until the next backfill.
    """
    table = workspace.properties
    drop_folder = workspace.drop_folder
    if conflicts := {name.lower() for name in labels.values()} & {
        "row_no",
        *table.declared.names,
    }:
        raise ValueError(
            f"{table.name} has the column(s) {', '.join(sorted(conflicts))} already"
        )
    return table.widen(
        loading.with_label_columns(table.read(), drop_folder.read_all(), labels)
    )


def compact(workspace: Workspace) -> DataFrame:
    """Compact each incrementally appended table into a single write, and report its previous write count."""
    logs = [
        workspace.fetches,
        workspace.archived_failures,
        workspace.retries,
        workspace.rejected_lines,
    ]
    tables = [workspace.pages, *workspace.store_tables, *logs]
    write_counts = run_concurrently(
        workspace.spark, *(table.compact for table in tables)
    )
    report = [
        (table.name, count) for table, count in zip(tables, write_counts, strict=True)
    ]
    return create_local_df(
        workspace.spark, report, struct(table_name=STRING, writes_before=LONG)
    )


def _assign_row_numbers(table: StoreTable, df: DataFrame) -> DataFrame:
    """Fill in missing ``row_no`` values, so updated rows keep their insertion order and new rows sort last."""
    return df.withColumn("row_no", coalesce("row_no", table.fresh_row_no()))
