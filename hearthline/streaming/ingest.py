"""Ingest scrape files into the store as they arrive, or process a backlog in bounded batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hearthline.jobs.load import load_lines
from hearthline.plans.market import with_property_location
from hearthline.plans.parsing import parse_readings
from hearthline.schemas import LONG, STRING, struct
from hearthline.sources.drop_folder import SUPERSEDED, with_ordered_line_ids
from hearthline.sources.tables import Table
from hearthline.sources.workspace import Workspace
from hearthline.streaming.job import StreamJob


def scrape_ingest(workspace: Workspace) -> StreamJob:
    """Watch the drop folder and load each pending file once, regardless of the age of its records.

    The checkpoint tracks processed files, so they are not renamed. A batch retried after a restart
    inserts only missing keys. The result contains the readings this stream added, enriched with
    addresses and coordinates from the store. The stream records their ids separately, so other loads
    and rewrites of the store do not affect which readings are returned.
    """
    drop_folder = workspace.drop_folder
    folder = workspace.root / "streams" / "scrape_ingest"
    added_ids_table = Table(folder / "added", struct(update_id=LONG))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        file_name = col("source_file")
        is_pending = file_name.endswith(".csv") & ~file_name.isin(
            drop_folder.names_in(SUPERSEDED)
        )
        lines_df = with_ordered_line_ids(batch_df.where(is_pending))
        load_lines(
            workspace,
            lines_df,
            announce=lambda readings_df: added_ids_table.append(
                readings_df.select("update_id"), tag
            ),
        )

    def get_appended_readings() -> DataFrame:
        updates_df, properties_df, geocodes_df = workspace.store_state()
        readings_df = updates_df.join(added_ids_table.read(), "update_id", "left_semi")
        return with_property_location(readings_df, properties_df, geocodes_df).drop(
            "row_no", "days_on_market", "mls_no"
        )

    return StreamJob(
        parse_readings(drop_folder.stream()),
        folder,
        process_batch,
        get_appended_readings,
    )


def drain_drop_folder(workspace: Workspace, max_files: int = 10) -> DataFrame:
    """Load all pending runs in name order, at most ``max_files`` per batch, and archive each batch once it is stored.

    The stream watches the intake folder, where complete runs are staged. Spark's built-in per-trigger limit would
    count a run's part files separately and order them by age, and its built-in archiving misses the last batch.
    Call this again to resume after an interruption: the staged batch is completed first, inserting only missing keys.

    Return every file in the drop folder and its archive, with its line count and the number of readings added by draining.
    """
    if max_files < 1:
        raise ValueError(f"a batch needs at least one file, not {max_files}")
    drop_folder = workspace.drop_folder
    folder = workspace.root / "streams" / "drain"
    audit_table = Table(
        folder / "added",
        struct(source_file=STRING, n_updates_added=LONG, batch_no=LONG),
    )

    def process_batch(lines_df: DataFrame, tag: str) -> None:
        agg_exprs = [
            expr("count(*) AS n_updates_added"),
            lit(int(staged_batch.name)).alias("batch_no"),
        ]

        def record_added_counts(readings_df: DataFrame) -> None:
            audit_table.append(readings_df.groupBy("source_file").agg(*agg_exprs), tag)

        load_lines(
            workspace, with_ordered_line_ids(lines_df), announce=record_added_counts
        )

    job = StreamJob(
        parse_readings(drop_folder.stream(drop_folder.intake)),
        folder,
        process_batch,
        audit_table.read,
    )
    while staged_batch := drop_folder.admit(max_files):
        job.catch_up()
        drop_folder.archive_batch(staged_batch)
    return (
        drop_folder.inventory()
        .join(job.result(), ["source_file", "batch_no"], "left")
        .fillna(0, "n_updates_added")
    )
