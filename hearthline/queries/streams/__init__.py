"""Queries that replay the snapshot through a streaming job and return the job's final output table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.restore import (
    LOAD_TABLES,
    PLAIN_FILE_NAME,
    create_scratch_workspace,
)
from hearthline.plans import formula_models, scrape_files
from hearthline.sources.scratch import scratch_location
from hearthline.sources.snapshot import Snapshot
from hearthline.streaming import alerts, closing, failures, ingest, readings, scoring
from hearthline.streaming.replay import replay_files, replay_table


def stream_scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrape files into the store as they arrive, and return the inserted readings."""
    snapshot = Snapshot(spark, data_dir)
    source_workspace = create_scratch_workspace(snapshot, "scrape_lines")
    target_workspace = create_scratch_workspace(snapshot, *LOAD_TABLES)
    return replay_files(
        source_workspace.drop_folder,
        target_workspace.drop_folder,
        ingest.scrape_ingest(target_workspace),
    )


def stream_drain_drop_folder(
    spark: SparkSession, data_dir: str, max_files: int = 10
) -> DataFrame:
    """Process pending files in bounded micro-batches, archive them, and return the outcome for every file.

    For an invalid file name, such as one containing a slash, the line count comes from the snapshot.
    """
    snapshot = Snapshot(spark, data_dir)
    processed_files = ingest.drain_drop_folder(
        create_scratch_workspace(snapshot, "scrape_lines", *LOAD_TABLES), max_files
    )
    manifest = scrape_files.build_file_manifest(
        snapshot["scrape_lines"]
    ).withColumnRenamed("n_lines", "given_lines")
    return manifest.join(processed_files, "source_file", "left").selectExpr(
        "source_file",
        "file_state",
        "batch_no IS NOT NULL AS archived",
        f"IF(source_file RLIKE r'{PLAIN_FILE_NAME}', n_lines, given_lines) AS n_lines",
        "zeroifnull(n_updates_added) AS n_updates_added",
        "batch_no",
    )


def stream_close_days(
    spark: SparkSession, data_dir: str, delay: timedelta = closing.WATERMARK_DELAY
) -> DataFrame:
    """Emit each day's aggregates once, with bounded state, and account for replayed and late readings."""
    updates = Snapshot(spark, data_dir)["listing_updates"]
    return replay_table(updates, "row_no", partial(closing.close_days, delay=delay))


def stream_update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings by update ID, dropping those with a null ID."""
    return replay_table(
        Snapshot(spark, data_dir)["listing_updates"], "row_no", readings.unique_readings
    )


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the market events table, correcting it when an earlier reading arrives late."""
    updates, properties = Snapshot(spark, data_dir).updates_and_properties()
    return replay_table(
        updates, "row_no", partial(readings.market_events, properties=properties)
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily and weekly counts of readings per status."""
    return replay_table(
        Snapshot(spark, data_dir)["listing_updates"], "row_no", readings.status_counts
    )


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's latest status and price."""
    return replay_table(
        Snapshot(spark, data_dir)["listing_updates"],
        "row_no",
        readings.current_listings,
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a reading changes a listing's price."""
    return replay_table(
        Snapshot(spark, data_dir)["listing_updates"], "row_no", alerts.price_alerts
    )


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the URLs that still need a retry as fetched pages arrive."""
    return replay_table(
        Snapshot(spark, data_dir)["listing_pages"], "fetch_id", failures.open_failures
    )


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the simple price model, then score streamed asking prices with the saved model."""
    updates, properties = Snapshot(spark, data_dir).updates_and_properties()
    sales = formula_models.sales(
        formula_models.build_model_features(updates, properties)
    )
    model_dir = scratch_location(spark, "models")
    scoring.save_model(formula_models.train("simple", sales), model_dir)
    return replay_table(
        updates,
        "row_no",
        partial(scoring.price_scoring, properties=properties, saved_model=model_dir),
    )
