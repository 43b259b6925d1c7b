"""Extract fetched pages into the drop folder and process retries from the failure log."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, trim

from hearthline.functions.dates import utc_date
from hearthline.operators.keys import anti_join, lookup_join, filter_by_key_ranges
from hearthline.plans import pages as plans
from hearthline.schemas import FAILURE_LOG_SCHEMA, FETCH_LOG_SCHEMA
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize
from hearthline.sources.workspace import Workspace

# In a fetch log commit tag, separates the run id from the pages table version that the commit covers.
PAGES_TAG_MARKER = "-pages-"


def extract_pages(
    workspace: Workspace, pages_df: DataFrame, run_id: str, tag: str | None = None
) -> DataFrame:
    """Parse pages into one file per scrape run, log the failed URLs, and return the records.

    Log rows are labelled with ``run_id``. Pages already in the fetch log are excluded, and URLs already logged
    for the same scrape run are skipped. The log is read only for the pages' fetch dates. It is committed last,
    so an interrupted extraction can simply be rerun.
    """
    prior_fetches_df = None
    if workspace.fetches.version():
        scrape_runs = (
            plans.with_source_file(pages_df)
            .select(utc_date("fetched_at"), "source_file")
            .distinct()
            .collect()
        )
        fetch_log_df = _read_fetches_for_days(
            workspace, {fetch_date for fetch_date, _ in scrape_runs}
        )
        logged_ids_df = materialize(
            filter_by_key_ranges(fetch_log_df, pages_df, "fetch_id").select("fetch_id")
        )
        new_ids_df = materialize(
            anti_join(pages_df.select("fetch_id"), logged_ids_df, ["fetch_id"])
        )
        pages_df = anti_join(
            filter_by_key_ranges(pages_df, new_ids_df, "fetch_id"),
            logged_ids_df,
            ["fetch_id"],
        )
        prior_fetches_df = fetch_log_df.where(
            col("source_file").isin([file_name for _, file_name in scrape_runs])
        )

    records_df = materialize(plans.parse_pages(pages_df, prior_fetches_df))
    fetch_date = utc_date("fetched_at")
    log_rows_df = records_df.withColumns(
        {"run": lit(run_id), "failed_on": fetch_date, "fetched_on": fetch_date}
    )
    failures_df = log_rows_df.where(col("outcome") == plans.FAILED).select(
        *FAILURE_LOG_SCHEMA.names
    )
    staged_log_write, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.fetches.draft(
            log_rows_df.select(*FETCH_LOG_SCHEMA.names), tag
        ),
        lambda: workspace.drop_folder.deliver(plans.records_to_lines(records_df)),
        lambda: workspace.open_failures.append(
            anti_join(failures_df, workspace.open_failures.read(), ["fetch_id"])
        ),
    )
    staged_log_write.publish()
    return records_df


def extract_new_pages(workspace: Workspace, run_id: str) -> None:
    """Extract the pages missing from the fetch log, regardless of how they were appended or compacted.

    The log's latest tag is a high-water mark, used only to avoid rereading commits that were already processed.
    """
    last_commit = workspace.fetches.latest()
    processed_version = (
        int(last_commit.tag.rpartition("-")[2])
        if last_commit and PAGES_TAG_MARKER in (last_commit.tag or "")
        else 0
    )
    if new_commits := [
        commit for commit in workspace.pages.live() if commit.number > processed_version
    ]:
        extract_pages(
            workspace,
            workspace.pages.read(new_commits),
            run_id,
            f"{run_id}{PAGES_TAG_MARKER}{new_commits[-1].number}",
        )


def read_run_fetches(workspace: Workspace, run_id: str) -> DataFrame:
    """Return the fetches that ``extract_new_pages`` logged for a run, reading only that run's commits."""
    return workspace.fetches.read(
        workspace.fetches.tagged(f"{run_id}{PAGES_TAG_MARKER}*")
    )


def retry_failures(workspace: Workspace, pages_df: DataFrame, run_id: str) -> DataFrame:
    """Retry open failures using pages that have not been extracted, and return the outcomes.

    Only pages fetched for failed URLs on their retry date are parsed. Recovered records are written to
    the drop folder before the failure log is updated, so an interruption cannot lose them.
    """
    scheduled_df = materialize(
        plans.schedule_retries(_read_retryable_failures(workspace, run_id))
    )
    records_df = materialize(
        plans.parse_pages(plans.match_retry_fetches(scheduled_df, pages_df))
    )
    outcomes_df = workspace.retries.append(
        plans.get_retry_outcomes(scheduled_df, records_df), f"retry-{run_id}"
    )
    recovered_ids_df = outcomes_df.where(col("outcome") == plans.RECOVERED).select(
        "fetch_id"
    )
    workspace.drop_folder.deliver(
        plans.records_to_lines(
            records_df.join(recovered_ids_df, "fetch_id", "left_semi")
        )
    )
    _update_failure_log(workspace, outcomes_df, run_id)
    return outcomes_df


def reconcile_failures(workspace: Workspace, run_id: str, today: date) -> DataFrame:
    """Reconcile open failures against the fetch log, and return the outcomes.

    Records for recovered pages are already in the drop folder. A URL that has not been refetched stays
    open until its retry date has passed. The fetch log is read only for the retry dates.
    """
    scheduled_df = plans.schedule_retries(_read_retryable_failures(workspace, run_id))
    retry_days = [
        day for (day,) in scheduled_df.select("retry_on").distinct().collect()
    ]
    attempts_df = plans.match_retry_fetches(
        scheduled_df, _read_fetches_for_days(workspace, retry_days)
    )
    outcomes_df = workspace.retries.append(
        plans.get_retry_outcomes(scheduled_df, attempts_df), f"retry-{run_id}"
    )
    _update_failure_log(
        workspace,
        outcomes_df.where(
            (col("outcome") != plans.NOT_FETCHED) | (col("retry_on") < today)
        ),
        run_id,
    )
    return outcomes_df


def _read_fetches_for_days(workspace: Workspace, days: Iterable[date]) -> DataFrame:
    return workspace.fetches.read().where(col("fetched_on").isin(list(days)))


def _read_retryable_failures(workspace: Workspace, run_id: str) -> DataFrame:
    """Read the open failures, excluding those logged by this run, which are left for the next run."""
    return workspace.open_failures.read().where(~col("run").eqNullSafe(run_id))


def _update_failure_log(
    workspace: Workspace, outcomes_df: DataFrame, run_id: str
) -> None:
    """Archive the open failures that match ``outcomes_df``, and log the URLs that failed again.

    Both writes are tagged with the run id, so reruns are idempotent.
    """
    failure_log_df = workspace.open_failures.read()
    processed_keys_df = outcomes_df.selectExpr(
        "failed_on", "url AS link", "true AS settled"
    )
    joined_df = lookup_join(
        failure_log_df.withColumn("link", trim("url")),
        processed_keys_df,
        ["failed_on", "link"],
    )
    is_processed = isnotnull("settled") & ~col("run").eqNullSafe(run_id)
    failed_again_df = outcomes_df.where(col("outcome") == plans.FAILED_AGAIN).select(
        "url", col("retry_on").alias("failed_on"), "fetch_id", lit(run_id).alias("run")
    )
    pending_df = joined_df.where(~is_processed).select(*FAILURE_LOG_SCHEMA.names)
    workspace.archived_failures.log(
        joined_df.where(is_processed).select(*FAILURE_LOG_SCHEMA.names),
        f"retry-{run_id}",
    )
    workspace.open_failures.replace(
        pending_df.unionByName(
            anti_join(failed_again_df, failure_log_df, ["fetch_id"])
        ),
        f"retry-{run_id}",
    )
