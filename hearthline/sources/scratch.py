"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor loss,
and downstream steps get column pruning and accurate size statistics for join planning.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hearthline.session import is_local
from hearthline.sources.location import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, str] = {}
_local_folders: list[str] = []


def set_local_scratch_folder(folder: str) -> None:
    """Set the fallback scratch folder for local-mode sessions without ``spark.checkpoint.dir``."""
    _local_folders.append(folder)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to truncate lineage, using the ``reader`` session if given."""
    path = scratch_location(rows.sparkSession, "rows").path
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregate metrics, which are observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique temporary path, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return (_scope.get() or _process_folder(spark)) / f"{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Long-running streams need this to free storage."""
    folder = scratch_location(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


def _process_folder(spark: SparkSession) -> Location:
    """Get or create this process's subfolder of the shared scratch folder."""
    shared_path = _shared_folder(spark)
    if shared_path not in _process_folders:
        folder = (
            Location(spark, shared_path) / f"hearthline-{uuid4().hex}"
        ).make_folder()
        folder.file_system.deleteOnExit(folder.hadoop_path)
        _process_folders[shared_path] = folder.path
    return Location(spark, _process_folders[shared_path])


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not (_local_folders and is_local(spark)):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or _local_folders[-1]
