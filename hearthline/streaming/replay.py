"""Replay historical data through a streaming job to see the output it would have produced.

The job is stopped and restarted from its checkpoint between batches, like a scheduled job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthline.sources.drop_folder import DropFolder
from hearthline.sources.location import Location
from hearthline.sources.scratch import scratch_location
from hearthline.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_table(
    df: DataFrame,
    arrival_col: str,
    job_factory: Callable[[DataFrame, Location], StreamJob],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Feed all rows to a job in consecutive ranges of ``arrival_col``, and return the job's result."""
    spark = df.sparkSession
    folder = scratch_location(spark, "replay")
    staging_folder = folder / "waiting"
    input_folder = (folder / "inbox").make_folder()
    boundaries = df.approxQuantile(
        arrival_col, [i / num_batches for i in range(1, num_batches + 1)], 0.01
    )[:-1]
    batch_index = sum(
        ((col(arrival_col) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_folder.path
    )

    job = job_factory(
        spark.readStream.schema(df.schema).parquet(
            input_folder.path, recursiveFileLookup=True
        ),
        folder / "job",
    )
    for i in range(num_batches):
        if (partition_folder := staging_folder / f"delivery={i}").exists():
            partition_folder.move_to(input_folder / str(i))
            job.catch_up()
    return job.result()


def replay_files(
    source: DropFolder,
    target: DropFolder,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Move scrape files into a job's input folder: already loaded files first, then the rest in name order."""
    names = source.location.names()
    loaded_files, pending_files = (
        [name for name in names if name.endswith(".done") is is_done]
        for is_done in (True, False)
    )
    for name in loaded_files:
        (source.location / name).move_to(target.location / name)
    for i in range(num_batches):
        for name in pending_files[
            len(pending_files)
            * i
            // num_batches : len(pending_files)
            * (i + 1)
            // num_batches
        ]:
            (source.location / name).move_to(target.location / name)
        job.catch_up()
    return job.result()
