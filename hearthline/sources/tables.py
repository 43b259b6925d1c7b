"""Parquet tables with atomic commits, so that an interrupted job cannot corrupt them.

Every write goes to a new numbered folder and becomes visible only once its commit marker exists. A table
consists of its latest full write plus subsequent appends. Readers therefore never see partial writes,
even on object stores, and a DataFrame stays pinned to the table version it was read from.
Superseded and uncommitted folders are not cleaned up, and an empty append leaves no folder.
Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from hearthline.schemas import require_columns
from hearthline.session import task_count
from hearthline.sources.literal import create_local_df
from hearthline.sources.location import Location

FULL, APPEND, LINK = "full", "append", "link"
COMMIT_MARKER = "_COMMITTED"
LINK_TARGET = "_TARGET"
COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)\.(full|append|link)(?:\.([\w-]+))?")


class Commit(NamedTuple):
    """A single write. Its optional tag is an idempotency key that lets a rerun detect completed work."""

    number: int
    kind: str
    tag: str | None
    location: Location

    def finished(self) -> bool:
        return (self.location / COMMIT_MARKER).exists()

    def finish(self, **metadata: object) -> None:
        (self.location / COMMIT_MARKER).write_text(json.dumps(metadata))

    def notes(self) -> dict:
        """Return the metadata stored in the commit marker to avoid later scans. It may be empty after a crash."""
        return json.loads((self.location / COMMIT_MARKER).read_text() or "{}")

    def data_path(self) -> str:
        return (
            (self.location / LINK_TARGET).read_text()
            if self.kind == LINK
            else self.location.path
        )


class StagedWrite(NamedTuple):
    """Data that is written but not yet committed. ``figures`` holds the metrics observed during the write."""

    commit: Commit
    figures: dict

    def publish(self) -> list[Commit]:
        """Commit the write and return its commit in a list. An empty append is discarded and returns an empty list."""
        if self.commit.kind == APPEND and not self.figures["rows"]:
            self.discard()
            return []
        self.commit.finish(last_row_no=self.figures.get("last_row_no"))
        return [self.commit]

    def discard(self) -> None:
        """Delete the folder created by this write."""
        self.commit.location.file_system.delete(self.commit.location.hadoop_path, True)


class CommitFolder:
    """A folder of numbered, atomic commits."""

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark
        self.name = location.name

    def live(self) -> list[Commit]:
        """Return the commits that make up the current state, oldest first."""
        commits = []
        for commit in filter(Commit.finished, self._started()):
            commits.append(commit)
            if commit.kind != APPEND:
                break
        return commits[::-1]

    def latest(self) -> Commit | None:
        return next(filter(Commit.finished, self._started()), None)

    def version(self) -> int:
        """Return the current version, which increases with every completed commit and is 0 before the first."""
        latest = self.latest()
        return latest.number if latest else 0

    def find(self, tag: str) -> Commit | None:
        """Return the completed commit with this tag, if any, even if it has since been superseded."""
        return next(iter(self.tagged(tag)), None)

    def tagged(self, glob: str) -> list[Commit]:
        """Return all completed commits whose tag matches ``glob``, including superseded ones."""
        return [commit for commit in self._started(f".*.{glob}") if commit.finished()]

    def commit(
        self, kind: str, write_fn: Callable[[Location], object], tag: str | None = None
    ) -> Commit:
        """Call ``write_fn`` on the next folder and commit it, unless this tag is already committed."""
        if tag and (existing_commit := self.find(tag)):
            return existing_commit
        commit = self._next(kind, tag)
        write_fn(commit.location)
        commit.finish()
        return commit

    def _next(self, kind: str, tag: str | None) -> Commit:
        number = next((commit.number for commit in self._started()), 0) + 1
        name = f"{number:08d}.{kind}.{tag}" if tag else f"{number:08d}.{kind}"
        if not COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        return Commit(number, kind, tag, self.location / name)

    def _started(self, suffix: str = "") -> Iterator[Commit]:
        """Iterate over all writes, committed or not, newest first."""
        matches = filter(
            None,
            map(
                COMMIT_FOLDER_PATTERN.fullmatch,
                self.location.names_from_last(f"[0-9]*{suffix}"),
            ),
        )
        return (
            Commit(int(match[1]), match[2], match[3], self.location / match[0])
            for match in matches
        )


class Table(CommitFolder):
    """A table with a declared schema. Writes validate the columns first and return the rows as stored.

    Each file is sorted by ``sorted_by`` to enable data skipping for range filters.
    Log tables are partitioned by the date column ``dated_by`` to enable partition pruning.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        sorted_by: str | None = None,
        dated_by: str | None = None,
    ):
        super().__init__(location)
        self._schema = schema
        self.sorted_by = sorted_by
        self.dated_by = dated_by

    @property
    def schema(self) -> StructType:
        return self._schema

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """Read the current table, or only the given commits. A table with no commits is empty."""
        paths = [
            commit.data_path()
            for commit in (self.live() if commits is None else commits)
        ]
        schema = self.schema
        if not paths:
            return create_local_df(self.spark, [], schema)
        # Each commit has its own partition folders, which partition discovery would otherwise reject as conflicting.
        df = (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )
        return df.select(*schema.names) if self.dated_by else df

    def appended_after(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``, excluding appends superseded by a full write."""
        return self.read(
            [
                commit
                for commit in self.live()
                if commit.kind == APPEND and commit.number > version
            ]
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows, unless this tag is already committed."""
        return self.read(self._write(APPEND, df, tag))

    def log(self, df: DataFrame, tag: str | None = None) -> None:
        """Like ``append``, but return nothing, which avoids listing the written files."""
        self._write(APPEND, df, tag)

    def draft(self, df: DataFrame, tag: str | None = None) -> StagedWrite:
        """Stage an append that becomes visible only once it is published."""
        return self._draft(APPEND, df, self.schema, tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self.read(self._write(FULL, df, tag))

    def compact(self) -> int:
        """Compact the live commits into one and return the number of commits before compaction."""
        commits = self.live()
        if len(commits) > 1:
            df = self.read(commits)
            self.replace(
                df.repartitionByRange(self.sorted_by) if self.sorted_by else df
            )
        return len(commits)

    def start_from(self, source: Location) -> None:
        """Make this table a shallow clone of existing Parquet data. The source is never copied or modified."""
        target = source.file_system.makeQualified(source.hadoop_path).toString()
        self.commit(LINK, lambda location: (location / LINK_TARGET).write_text(target))

    def check_files(self) -> None:
        """Fail if stored files are missing a declared column, which ``read`` would silently fill with nulls."""
        for commit in self.live():
            require_columns(
                self.name,
                self.spark.read.parquet(commit.data_path()).columns,
                self._schema.names,
            )

    def _write(self, kind: str, df: DataFrame, tag: str | None) -> list[Commit]:
        if tag and (existing_commit := self.find(tag)):
            return [existing_commit]
        return self._draft(kind, df, self.schema, tag).publish()

    def _draft(
        self,
        kind: str,
        df: DataFrame,
        schema: StructType,
        tag: str | None,
        *metrics: Column,
    ) -> StagedWrite:
        """Stage ``df`` in the next commit folder, observing the row count and ``metrics`` during the write."""
        require_columns(self.name, df.columns, schema.names, exactly=True)
        commit = self._next(kind, tag)
        observation = Observation()
        output_df = df.to(schema)
        sort_columns = [column for column in (self.dated_by, self.sorted_by) if column]
        if self.dated_by:
            # Range partitioning yields few files per date, but still spreads a full-crawl day across tasks.
            output_df = output_df.repartitionByRange(
                task_count(self.spark), *sort_columns
            )
        output_df = (
            output_df.sortWithinPartitions(*sort_columns) if sort_columns else output_df
        )
        observed_df = output_df.observe(observation, count("*").alias("rows"), *metrics)
        observed_df.write.parquet(commit.location.path, partitionBy=self.dated_by)
        return StagedWrite(commit, observation.get)
