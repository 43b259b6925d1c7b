"""Queries that extract fetched pages into scrape files and run the daily pipeline end to end."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import extract
from hearthline.jobs.daily import run_daily
from hearthline.jobs.restore import ALL_TABLES, create_scratch_workspace
from hearthline.sources.snapshot import DEFAULT_AS_OF, Snapshot

# Run label logged for jobs triggered outside a scheduled run.
ON_DEMAND = "on-demand"


def extract_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from fetched pages into one scrape file per run, log failed URLs, and return all outcomes."""
    snapshot = Snapshot(spark, data_dir)
    pages = snapshot.spread("listing_pages", "fetch_id")
    return extract.extract_pages(
        create_scratch_workspace(snapshot), pages, ON_DEMAND
    ).drop("fetched_at")


def retry_failed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unresolved failures using the next day's fetch, archive the log, and return each retry's outcome."""
    snapshot = Snapshot(spark, data_dir)
    pages = snapshot.spread("listing_pages", "fetch_id")
    return extract.retry_failures(
        create_scratch_workspace(snapshot, "failed_urls"), pages, ON_DEMAND
    )


def daily_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the extract, retry, load and report steps, and return counts of pages, recovered URLs and stored rows."""
    return run_daily(
        spark,
        create_scratch_workspace(Snapshot(spark, data_dir), *ALL_TABLES).root,
        as_of,
    )
