"""Track the URLs that still need a retry from a stream of fetched pages.

Each URL's last success is held in Spark's state store, and a batch touches only the state of its own URLs.
The quarantine table aggregates unresolved failures per URL, so a dead URL with a third of all fetches does not
skew it. Individual failure timestamps go to a log partitioned by day. The log is read only when a late success
falls between a URL's unresolved failures, and only from the date of that success onward.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from hearthline.functions.dates import utc_date
from hearthline.functions.markup import resolve_page_parts, with_page_parts
from hearthline.operators.keys import anti_join, lookup_join, salted_lookup_join
from hearthline.plans.pages import clean_title, is_stub_page
from hearthline.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import Table
from hearthline.streaming.job import StreamChannel, StreamJob

QUARANTINE_SCHEMA = struct(
    url=STRING,
    n_open=LONG,
    first_failed=TIMESTAMP,
    last_failed=TIMESTAMP,
    last_success=TIMESTAMP,
)
FAILURE_TIMES_SCHEMA = struct(url=STRING, fetched_at=TIMESTAMP, failed_on=DATE)


def open_failures(pages: DataFrame, folder: Location) -> StreamJob:
    """Quarantine failed fetches until their URL has a successful fetch with the same or a later timestamp.

    Each batch appends one row per URL with new unresolved failures. The quarantine table is rewritten only when
    a quarantined URL has a newer success. The rewrite compacts it to one row per URL and drops recovered URLs.
    """
    parsed_df = with_page_parts(pages, title_only=True).withColumn(
        "parts", resolve_page_parts(title_only=True)
    )
    titles_df = parsed_df.withColumn("title", clean_title(col("parts.title")))
    outcomes_df = titles_df.select(
        "url", "fetched_at", is_stub_page(col("title")).alias("failed")
    )
    # The quarantine job scans its input twice, so pass it the fetch outcomes rather than the full pages.
    channel = StreamChannel(folder / "outcomes", outcomes_df.schema)
    quarantine_job = _build_quarantine_job(channel.stream, folder / "keeper")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        channel.put(batch_df, tag)
        channel.pass_to(quarantine_job)

    return StreamJob(outcomes_df, folder, process_batch, quarantine_job.result)


def _build_quarantine_job(outcomes_df: DataFrame, folder: Location) -> StreamJob:
    quarantine_table = Table(folder / "quarantine", QUARANTINE_SCHEMA)
    failure_log = Table(
        folder / "failures",
        FAILURE_TIMES_SCHEMA,
        sorted_by="fetched_at",
        dated_by="failed_on",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        materialized_df = materialize(batch_df, folder.spark)
        successes_df = materialized_df.where("latest IS NOT NULL").select(
            "url", "latest"
        )
        new_failures_df = materialize(
            _get_unresolved_failures(
                materialized_df.where("failed"), successes_df, "left"
            )
        )
        failure_log.log(
            new_failures_df.select(
                "url", "first_failed", utc_date("first_failed")
            ).toDF(*FAILURE_TIMES_SCHEMA.names),
            tag,
        )

        quarantined_df = lookup_join(quarantine_table.read(), successes_df, ["url"])
        is_partly_resolved = expr("first_failed <= latest AND latest < last_failed")
        changed_df = quarantined_df.where(
            "latest IS NOT NULL AND NOT latest <=> last_success"
        )
        n_changed, recount_from = changed_df.agg(
            count("*"), F.min(when(is_partly_resolved, utc_date("latest")))
        ).first()
        if not n_changed:
            quarantine_table.append(_aggregate_by_url(new_failures_df), tag)
            return

        updated_df = quarantined_df.withColumn(
            "last_success", coalesce("latest", "last_success")
        ).drop("latest")
        unresolved_df = updated_df.where(
            "last_success IS NULL OR last_success < first_failed"
        ).unionByName(new_failures_df)
        if recount_from:
            recount_urls_df = (
                quarantined_df.where(is_partly_resolved)
                .select("url", "latest")
                .distinct()
            )
            recounted_df = _get_unresolved_failures(
                failure_log.read().where(col("failed_on") >= recount_from),
                recount_urls_df,
                "inner",
            )
            unresolved_df = anti_join(
                unresolved_df, recount_urls_df, ["url"]
            ).unionByName(recounted_df)
        quarantine_table.replace(_aggregate_by_url(unresolved_df), tag)

    last_successes_df = outcomes_df.groupBy("url").agg(
        expr("max(IF(failed, NULL, fetched_at)) AS latest")
    )
    combined_df = outcomes_df.where("failed").unionByName(
        last_successes_df, allowMissingColumns=True
    )
    return StreamJob(
        combined_df,
        folder,
        process_batch,
        lambda: _aggregate_by_url(quarantine_table.read()),
        "update",
    )


def _get_unresolved_failures(
    failures_df: DataFrame, successes_df: DataFrame, how: str
) -> DataFrame:
    """Return a quarantine row for each failure not resolved by its URL's ``latest`` success."""
    joined_df = salted_lookup_join(
        failures_df.select("url", "fetched_at"),
        successes_df,
        ["url"],
        "fetched_at",
        how,
    )
    unresolved_df = joined_df.where("latest IS NULL OR latest < fetched_at")
    return unresolved_df.selectExpr(
        "url", "1L", "fetched_at", "fetched_at", "latest"
    ).toDF(*QUARANTINE_SCHEMA.names)


def _aggregate_by_url(failures_df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum("n_open"),
        F.min("first_failed"),
        F.max("last_failed"),
        F.max("last_success"),
    ]
    return failures_df.groupBy("url").agg(*agg_exprs).toDF(*QUARANTINE_SCHEMA.names)
