"""Scheduled daily job: extract, retry, load and report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hearthline.functions.dates import as_utc
from hearthline.jobs import extract, load, report
from hearthline.plans.pages import FAILED, RECOVERED, SCRAPED
from hearthline.schemas import LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.drop_folder import PENDING
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import scratch_scope
from hearthline.sources.workspace import Workspace


def run_daily(
    spark: SparkSession, workspace_root: object, as_of: datetime
) -> DataFrame:
    """Run the daily pipeline on the workspace at ``workspace_root`` and return the run's counts.

    ``as_of`` identifies the run. To resume after an interruption, rerun with the same ``as_of``:
    completed writes are skipped and the counts are unchanged.
    """
    workspace = Workspace(spark, workspace_root)
    as_of = as_utc(as_of)
    run_id = f"{as_of:%Y%m%dT%H%M%S}"
    with scratch_scope(spark):
        extract.extract_new_pages(workspace, run_id)
        retries_df = extract.reconcile_failures(workspace, run_id, as_of.date())
        if workspace.drop_folder.names_in(PENDING):
            load.load_drop_folder(workspace)
    header_df = report.build_report(workspace, as_of)

    outcome = col("outcome")
    fetches_df = extract.read_run_fetches(workspace, run_id)
    # Reuse the property and update counts that the report just computed from the loaded store.
    (n_scraped, n_failed), n_recovered, header_row, n_geocodes = run_concurrently(
        spark,
        fetches_df.agg(count_if(outcome == SCRAPED), count_if(outcome == FAILED)).first,
        retries_df.where(outcome == RECOVERED).count,
        header_df.first,
        workspace.geocodes.read().count,
    )
    counts = {
        "pages_scraped": n_scraped,
        "pages_failed": n_failed,
        "urls_recovered": n_recovered,
        workspace.properties.name: header_row.n_properties,
        workspace.updates.name: header_row.n_updates,
        workspace.geocodes.name: n_geocodes,
    }
    return create_local_df(spark, counts.items(), struct(measure=STRING, n=LONG))
