"""Rebuild a lost store from the legacy listings file and all scrape files."""

from pyspark.sql import DataFrame

from hearthline.jobs import load, maintain, migrate
from hearthline.jobs.restore import restore
from hearthline.operators.keys import salted_lookup_join
from hearthline.plans.market import with_property_location
from hearthline.schemas import UPDATES_SCHEMA
from hearthline.sources.snapshot import Snapshot
from hearthline.sources.workspace import Workspace

# Marker file that identifies a rebuild workspace, and the commit tag that marks its migration as complete.
STARTED, MIGRATED = "_REBUILD", "migrated"


def rebuild_store(workspace: Workspace, snapshot: Snapshot) -> DataFrame:
    """Build a store in a new workspace, and return its updates joined with their property locations.

    Migrates the legacy file and repairs its keys. Orphaned updates are quarantined, since their property id
    could be assigned to a new listing. Then every scrape file is loaded, including those marked done.
    Safe to rerun after a failure: an incomplete migration restarts, and the load inserts only missing rows.
    """
    if not (workspace.root / STARTED).exists():
        if any(table.version() for table in workspace.store_tables):
            raise FileExistsError(f"{workspace.root} has a store already")
        (workspace.root / STARTED).write_text("")
    if not workspace.updates.find(MIGRATED):
        migrate.replace_store(
            workspace,
            snapshot.spread("legacy_listings", "row_no"),
            snapshot["postal_codes"],
        )
        maintain.repair_keys(workspace)
        _quarantine_orphans(workspace)
    restore(workspace, snapshot, ["scrape_lines", "gazetteer"])
    load.load_drop_folder(workspace, reprocess=True)
    enriched_updates = with_property_location(*workspace.store_state())
    return enriched_updates.select(
        *UPDATES_SCHEMA.names, "address", "unit", "mls_no", "loc_bin", "lat", "lon"
    )


def _quarantine_orphans(workspace: Workspace) -> None:
    updates = workspace.updates.read()
    prop_ids = workspace.properties.read().select("prop_id")
    orphans, matched = (
        salted_lookup_join(updates, prop_ids, ["prop_id"], "row_no", how)
        for how in ["anti", "semi"]
    )
    workspace.orphaned_updates.replace(orphans)
    workspace.updates.replace(matched, MIGRATED)
