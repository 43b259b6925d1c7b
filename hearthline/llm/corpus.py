"""Utilities for reading a corpus, selecting training data and limiting a job's disk usage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from hearthline.operators.keys import first_per_key, semi_join
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize, scratch_location, scratch_scope
from hearthline.sources.snapshot import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of narrow rows per task on the build side of a hash join.
MAX_HASH_JOIN_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across the cores if it is small."""
    location = Location(spark, data_dir) / "documents.parquet"
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), location, "doc_id"
    )


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Documents with a null id are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label_col``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the minimum text.
    """
    valid_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias(label_col))
    )
    candidates = materialize(semi_join(valid_labels, docs, ["doc_id"]))
    # Pre-filter hashes far above the sampling cutoff; otherwise every task would send its own lowest max_rows rows.
    id_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = (
        candidates.where(id_hash * candidates.count() <= 2 * max_rows + 100)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    # Broadcast the sample to avoid shuffling the documents. The limit bounds its size.
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return materialize(first_per_key(texts, ["doc_id"], ["text"]))


def hint_hash_join_if_small(
    df: DataFrame, max_rows: int = MAX_HASH_JOIN_ROWS
) -> DataFrame:
    """Hint a shuffle hash join on a materialized DataFrame with unique keys, to avoid sorting the other side's texts.

    A hash table cannot spill, so the hint is added only if partitions are small. Otherwise Spark uses sort-merge join.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if df.count() <= max_rows * n_partitions else df


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job, materialize its result in scratch space, and clean up its intermediate data.

    Each step writes a Parquet table, so Spark is configured to delete shuffle files immediately instead of
    waiting for the next JVM garbage collection.
    """
    output_path = scratch_location(spark, "rows").path
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            df = build()
            df.write.parquet(output_path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(output_path)
