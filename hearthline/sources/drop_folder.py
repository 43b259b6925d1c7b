"""The drop folder: the landing zone where scrape runs deliver records for the load job.

Each run is a headerless text file named ``listings_`` + yyyyMMdd + run number + ``.csv``, renamed to ``.done``
once loaded. A run is written in parallel as ordered part files, which the file system concatenates. Where
concatenation is unsupported, as on object stores, the run is a folder of part files and is read the same way.

When the folder is drained, loaded runs do not stay in it. They move in numbered batches to a sibling *intake*
folder, which a stream reads, and then to an *archive*.
"""

import re
from collections.abc import Iterable
from functools import partial
from hashlib import sha256
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    replace,
    sha2,
    url_decode,
)

from hearthline.operators.keys import lookup_join
from hearthline.schemas import LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.literal import create_local_df
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize

# Capture groups: date, run number and file extension.
SCRAPE_FILE_PATTERN = r"listings_([0-9]{8})([0-9]+)\.(csv|done)"

PENDING = "pending"
DONE = "done"
SUPERSEDED = "superseded"
IGNORED = "ignored"

PART_BYTES = 128 * 2**20

# The name of a staged run inside its outbox folder.
CONTENT_PARTITION_DIR = "content=lines"

# By default, a file stream skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class DropFolder:
    """Lists, reads, delivers and tracks the state of scrape files. Deliveries are staged in ``outbox``."""

    def __init__(
        self, location: Location, outbox: Location, part_bytes: int = PART_BYTES
    ):
        self.location = location
        self.outbox = outbox
        self.part_bytes = part_bytes
        self.intake, self.archive = (
            Location(location.spark, f"{location}-{suffix}")
            for suffix in ("intake", "archive")
        )

    def states(self) -> dict[str, str]:
        """Map each file name in the folder to its state. A file is superseded if a matching ``.done`` file exists."""
        states = dict.fromkeys(self.location.names(), IGNORED)
        for name in states:
            if re.fullmatch(SCRAPE_FILE_PATTERN, name):
                states[name] = (
                    DONE
                    if name == _done_file_name(name)
                    else SUPERSEDED if _done_file_name(name) in states else PENDING
                )
        return states

    def names_in(self, *states: str) -> list[str]:
        return [name for name, state in self.states().items() if state in states]

    def read(self, names: list[str]) -> DataFrame:
        """Read the lines of the named files, with ``with_ordered_line_ids`` applied."""
        return self._read([self.location / name for name in names])

    def read_all(self) -> DataFrame:
        """Read the lines of all runs, whether pending, done, superseded or archived."""
        folder_runs = [
            self.location / name for name in self.names_in(PENDING, DONE, SUPERSEDED)
        ]
        return self._read(folder_runs + self._drained_runs())

    def stream(self, folder: Location | None = None) -> DataFrame:
        """Stream the lines of ``.csv`` runs from the drop folder or ``folder``. A run never spans micro-batches.

        Callers should apply ``with_ordered_line_ids`` to each micro-batch.
        """
        folder = (folder or self.location).make_folder()
        reader = folder.spark.readStream.options(
            pathGlobFilter="{listings_*.csv,part-*}", maxFileAge=MAX_FILE_AGE
        )
        return _with_source_metadata(
            reader.text(folder.path, lineSep="\n", recursiveFileLookup=True)
        )

    def admit(self, max_files: int) -> Location | None:
        """Return the next intake batch, or None if there is nothing to load.

        An interrupted batch is resumed first. Otherwise, up to ``max_files`` pending runs are moved
        into a new batch in name order.
        """
        if unfinished := self.intake.names():
            return self.intake / unfinished[0]
        if not (names := self.names_in(PENDING)[:max_files]):
            return None
        batch = (
            self.intake
            / f"{int(next(self.archive.names_from_last('[0-9]*'), 0)) + 1:08d}"
        ).make_folder()
        for name in names:
            (self.location / name).move_to(batch / name)
        return batch

    def archive_batch(self, batch: Location) -> None:
        """Move an intake batch to the archive with a single rename."""
        batch.move_to(self.archive.make_folder() / batch.name)

    def inventory(self) -> DataFrame:
        """List each ``source_file`` in the drop folder or archive with ``n_lines`` and, if archived, ``batch_no``."""
        spark = self.location.spark
        locations = {
            (name, None): self.location / name for name in self.location.names()
        }
        for batch_no in self.archive.names():
            locations |= {
                (name, int(batch_no)): self.archive / batch_no / name
                for name in (self.archive / batch_no).names()
            }
        text_df = spark.read.schema("value string").text(
            [location.path for location in locations.values()], lineSep="\n"
        )
        # Aggregate first, so that paths are decoded and matched once per file instead of once per line.
        path_counts = text_df.groupBy(col("_metadata.file_path").alias("path")).count()
        decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
        run_path = regexp_extract(decoded_path, r"([^/]+/[^/]+)(/part-[^/]*)?\z", 1)
        run_counts = path_counts.groupBy(run_path.alias("place")).agg(
            F.sum("count").alias("count")
        )
        file_rows = [
            (*file_key, "/".join(location.path.split("/")[-2:]))
            for file_key, location in locations.items()
        ]
        files = create_local_df(
            spark, file_rows, struct(source_file=STRING, batch_no=LONG, place=STRING)
        )
        # Use a null-safe join: plain equality adds a not-null filter on the join key, which Spark would run per line.
        files_with_counts = lookup_join(files, run_counts, ["place"], nulls_match=True)
        return files_with_counts.selectExpr(
            "source_file", "zeroifnull(count) AS n_lines", "batch_no"
        )

    def mark_done(self, names: Iterable[str]) -> None:
        """Rename pending files to ``.done``."""
        for name in names:
            (self.location / name).move_to(self.location / _done_file_name(name))

    def deliver(self, lines: DataFrame, *, renumber: bool = True) -> list[str]:
        """Write the ``raw_line`` values of each ``source_file`` in ``line_id`` order and return the new file names.

        Each file is delivered atomically and never overwrites another: if its run number is in use,
        loaded or not, it gets the next available number for that date. Delivery is idempotent: each file
        is staged in a content-addressed outbox folder, which is left empty as a delivery marker.
        ``lines`` is evaluated several times. A name that the file system rejects raises an error.
        """
        sizes, marker_dirs = {}, {}
        for name, size, digest in _describe_files(lines):
            sizes[name], marker_dirs[name] = (
                size,
                self.outbox / f"{_staging_name(name)}-{size}-{digest}",
            )
        unwritten_sizes = {
            name: sizes[name]
            for name, marker_dir in marker_dirs.items()
            if not marker_dir.exists()
        }
        if unwritten_sizes:
            self._write(lines, unwritten_sizes, marker_dirs)

        delivered = []
        existing_names = {
            *self.location.make_folder().names(),
            *(run.name for run in self._drained_runs()),
        }
        for name, marker_dir in sorted(marker_dirs.items()):
            content = marker_dir / CONTENT_PARTITION_DIR
            if content.exists():
                target_name = (
                    _next_available_name(name, existing_names, set(marker_dirs))
                    if renumber
                    else name
                )
                content.move_to(self.location / target_name)
                delivered.append(target_name)
                existing_names.add(target_name)
        return delivered

    def _drained_runs(self) -> list[Location]:
        batches = [
            folder / batch_no
            for folder in (self.archive, self.intake)
            for batch_no in folder.names()
        ]
        return [batch / name for batch in batches for name in batch.names()]

    def _read(self, runs: list[Location]) -> DataFrame:
        text_df = self.location.spark.read.schema("value string").text(
            [run.path for run in runs], lineSep="\n"
        )
        return with_ordered_line_ids(_with_source_metadata(text_df))

    def _write(
        self, lines: DataFrame, sizes: dict[str, int], marker_dirs: dict[str, Location]
    ) -> None:
        """Stage each run in its marker folder. Lines are range-partitioned to balance the write across tasks."""
        num_partitions = (
            self.location.spark.sparkContext.defaultParallelism
            + sum(sizes.values()) // self.part_bytes
        )
        run_lines = lines.where(col("source_file").isin(*sizes)).withColumn(
            "run", sha2("source_file", 256)
        )
        sorted_lines = run_lines.repartitionByRange(
            num_partitions, "run", "line_id"
        ).sortWithinPartitions("run", "line_id")
        staging = self.outbox / f"_writing-{uuid4().hex}"
        sorted_lines.select("run", "raw_line").write.partitionBy("run").text(
            staging.path
        )
        can_concat = staging.can_concat()

        def finalize_run(name: str) -> None:
            run_dir = staging / f"run={_staging_name(name)}"
            temp_dir = (staging / _staging_name(name)).make_folder()
            content = (
                (run_dir / "whole").concat([run_dir / part for part in run_dir.names()])
                if can_concat
                else run_dir
            )
            content.move_to(temp_dir / CONTENT_PARTITION_DIR)
            temp_dir.move_to(marker_dirs[name])

        run_concurrently(
            staging.spark, *(partial(finalize_run, name) for name in sizes)
        )
        staging.file_system.delete(staging.hadoop_path, True)


def with_ordered_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that sorts lines in source file order. Must be applied before any shuffle.

    Loading needs only this ordering, which requires no shuffle however the files are split across tasks.
    """
    position_expr = "struct(part, split_start, monotonically_increasing_id() AS slot)"
    return lines.selectExpr(
        f"{position_expr} AS line_id", "* EXCEPT (part, split_start)"
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert ``line_id`` to a line number within each file. ``lines`` must be unfiltered and materialized."""
    lines_with_split = lines.withColumn(
        "_split", F.struct("source_file", "line_id.part", "line_id.split_start")
    )
    cumulative_window = Window.partitionBy("_split.source_file").orderBy("_split")
    offsets = materialize(
        lines_with_split.groupBy("_split")
        .agg(expr("count(*) AS n"), F.max("line_id.slot").alias("last_slot"))
        .select(
            "_split",
            (F.sum("n").over(cumulative_window) - col("last_slot")).alias("_shift"),
        )
    )
    return (
        lines_with_split.join(offsets, "_split")
        .withColumn("line_id", expr("line_id.slot + _shift"))
        .drop("_split", "_shift")
    )


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line with its run name, part file name and split offset."""
    return text_df.select(
        regexp_extract(
            "_metadata.file_path", rf"/({SCRAPE_FILE_PATTERN})(/part-[^/]*)?\z", 1
        ).alias("source_file"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        expr(r"trim(TRAILING '\r' FROM value)").alias("raw_line"),
    )


def _describe_files(lines: DataFrame) -> list:
    """Collect each file's name, size and content digest. The result is about as small as a directory listing."""
    aggregates = [
        expr("sum(octet_length(raw_line) + 1)"),
        expr("hex(bit_xor(xxhash64(line_id, raw_line)))"),
    ]
    return lines.groupBy("source_file").agg(*aggregates).collect()


def _staging_name(name: str) -> str:
    """Hash a run name for the outbox, where a long name plus suffixes could exceed the file name length limit."""
    return sha256(name.encode()).hexdigest()


def _done_file_name(name: str) -> str:
    return f"{name.rpartition('.')[0]}.done"


def _next_available_name(
    name: str, existing_names: set[str], reserved_names: set[str]
) -> str:
    """Return ``name`` if that run does not exist yet, otherwise the date's next unused and unreserved run name."""
    if existing_names.isdisjoint({name, _done_file_name(name)}):
        return name
    day, run_no, _ = re.fullmatch(SCRAPE_FILE_PATTERN, name).groups()
    candidates = (f"listings_{day}{number}.csv" for number in count(int(run_no) + 1))
    return next(
        candidate
        for candidate in candidates
        if (existing_names | reserved_names).isdisjoint(
            {candidate, _done_file_name(candidate)}
        )
    )
