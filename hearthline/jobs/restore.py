"""Initialize a workspace from a snapshot, for production use or to run a job in isolation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.plans.migration import get_province_postal_codes
from hearthline.session import run_concurrently
from hearthline.sources.scratch import scratch_location
from hearthline.sources.snapshot import Snapshot
from hearthline.sources.tables import Table
from hearthline.sources.workspace import Workspace

STORE_TABLES = ("listing_properties", "listing_updates", "geocodes")
LOAD_TABLES = (*STORE_TABLES, "gazetteer", "postal_codes")
ALL_TABLES = (*LOAD_TABLES, "scrape_lines", "listing_pages", "failed_urls")

# File names come from the data. Anything but a plain name risks path traversal and is not a scrape file.
PLAIN_FILE_NAME = r"\A[A-Za-z0-9][\w.-]*\z"


def restore(
    workspace: Workspace, snapshot: Snapshot, tables: Sequence[str] = ALL_TABLES
) -> Workspace:
    """Restore the named tables into a workspace without modifying the snapshot.

    The store, pages and gazetteer are linked rather than copied, so the snapshot must remain available.
    Existing workspace data is left unchanged.
    """
    run_concurrently(
        workspace.spark,
        *(partial(_restore_table, workspace, snapshot, name) for name in tables)
    )
    return workspace


def create_scratch_workspace(snapshot: Snapshot, *tables: str) -> Workspace:
    """Create a workspace in scratch space, initialized with the named snapshot tables."""
    return restore(
        Workspace(snapshot.spark, scratch_location(snapshot.spark, "workspace")),
        snapshot,
        tables,
    )


def _restore_table(workspace: Workspace, snapshot: Snapshot, name: str) -> None:
    linked_tables = {
        table.name: table
        for table in [*workspace.store_tables, workspace.pages, workspace.gazetteer]
    }
    if name == "scrape_lines":
        workspace.drop_folder.deliver(
            snapshot[name].where(col("source_file").rlike(PLAIN_FILE_NAME)),
            renumber=False,
        )
    elif name == "postal_codes":
        _initialize_table(workspace.postals, get_province_postal_codes(snapshot[name]))
    elif name == "failed_urls":
        failures = snapshot[name].selectExpr(
            "*", "NULL::bigint AS fetch_id", "NULL::string AS run"
        )
        _initialize_table(
            workspace.open_failures, failures.where("NOT archived").drop("archived")
        )
        _initialize_table(
            workspace.archived_failures, failures.where("archived").drop("archived")
        )
    elif not linked_tables[name].version():
        linked_tables[name].start_from(snapshot.location(name))


def _initialize_table(table: Table, df: DataFrame) -> None:
    if not table.version():
        table.replace(df)
