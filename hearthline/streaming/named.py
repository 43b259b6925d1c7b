"""Registry of named streaming jobs. Each watches a folder of Parquet files and stores its tables in a workspace."""

from functools import partial

from hearthline.sources.snapshot import TABLE_SCHEMAS
from hearthline.sources.workspace import Workspace
from hearthline.streaming import alerts, closing, failures, readings
from hearthline.streaming.job import StreamJob

# Maps each job name to its factory and the table that defines its input schema.
STREAMS = {
    "unique-readings": (readings.unique_readings, "listing_updates"),
    "status-counts": (readings.status_counts, "listing_updates"),
    "current-listings": (readings.current_listings, "listing_updates"),
    "market-events": (readings.market_events, "listing_updates"),
    "price-alerts": (alerts.price_alerts, "listing_updates"),
    "closed-days": (closing.close_days, "listing_updates"),
    "open-failures": (failures.open_failures, "listing_pages"),
}


def build_named_stream(workspace: Workspace, name: str, input_path: str) -> StreamJob:
    """Build the named job over files arriving in ``input_path``. It resumes from its checkpoint in the workspace."""
    job_factory, table_name = STREAMS[name]
    if job_factory is readings.market_events:
        job_factory = partial(job_factory, properties=workspace.properties.read())
    source_df = workspace.spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        input_path, recursiveFileLookup=True
    )
    return job_factory(source_df, workspace.root / "streams" / name)
