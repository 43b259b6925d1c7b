"""Shared building blocks for streaming jobs: checkpointed queries with exactly-once batch semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthline.operators.keys import first_per_key
from hearthline.schemas import LONG, struct
from hearthline.sources.location import Location
from hearthline.sources.scratch import scratch_scope
from hearthline.sources.tables import Table

# Compact a change log once it exceeds this many writes, so read cost stays proportional to the number of keys.
MAX_CHANGE_WRITES = 20


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a function that reads the current result.

    After a restart, Spark retries the unfinished batch with the same batch id. ``handle_batch``
    receives a tag derived from that id, which makes its writes idempotent.
    """

    rows: DataFrame
    folder: Location
    handle_batch: Callable[[DataFrame, str], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Run in the background from the checkpoint, with an optional trigger such as ``processingTime='1 minute'``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return (
            checkpointed_writer.trigger(**trigger) if trigger else checkpointed_writer
        ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.folder.spark):
            self.handle_batch(batch, f"batch-{batch_id}")


class StreamChannel:
    """A staging folder that feeds the output batches of one stream into another.

    Spark lists the entire source folder for every batch. Processed batches are therefore moved to
    the sibling ``archive`` folder, so the listing cost does not grow over time.
    """

    def __init__(self, folder: Location, schema: StructType):
        self.folder = folder.make_folder()
        self.archive = Location(folder.spark, f"{folder}-archive").make_folder()
        self.stream = folder.spark.readStream.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def put(self, df: DataFrame, tag: str) -> None:
        """Publish a batch atomically and idempotently."""
        if not (self.folder / tag).exists() and not (self.archive / tag).exists():
            # Spark ignores names that start with an underscore.
            temp_folder = self.folder / f"_{uuid4().hex}"
            df.write.parquet(temp_folder.path)
            temp_folder.move_to(self.folder / tag)

    def pass_to(self, consumer: StreamJob) -> None:
        """Run the consumer of ``stream`` over all published batches, and archive them once they are checkpointed."""
        pending_batches = [
            name for name in self.folder.names() if not name.startswith("_")
        ]
        consumer.catch_up()
        for name in pending_batches:
            (self.folder / name).move_to(self.archive / name)


def append_output(table: Table, batch: DataFrame, tag: str) -> None:
    """Append a stateful stream's batch idempotently. A retried batch is still evaluated so that Spark commits its state."""
    if table.find(tag):
        batch.write.format("noop").mode("append").save()
    else:
        table.append(batch, tag)


class ChangeLog:
    """A sink for a streaming aggregation in update mode, where each batch appends its changed rows.

    It is never used as a streaming source. ``current`` returns the latest row per key, and ``compact`` drops older rows.
    """

    def __init__(self, location: Location, schema: StructType, keys: Sequence[str]):
        self.table = Table(
            location,
            struct(**{field.name: field.dataType for field in schema}, change_no=LONG),
        )
        self.keys = keys

    def append(self, changes_df: DataFrame, tag: str) -> None:
        append_output(
            self.table,
            changes_df.withColumn("change_no", lit(self.table.version() + 1)),
            tag,
        )
        if len(self.table.live()) > MAX_CHANGE_WRITES:
            self.compact()

    def current(self) -> DataFrame:
        return self._latest().drop("change_no")

    def compact(self) -> None:
        self.table.replace(self._latest())

    def _latest(self) -> DataFrame:
        return first_per_key(self.table.read(), self.keys, [desc("change_no")])
