"""Publish the store as tables in the session catalog, bucketed by ``prop_id`` for repeated analysis.

Joins, windows and aggregations on that key then need no shuffle. The tables outlive the session if the
catalog is backed by a metastore. Each run writes its own files in the workspace, so a rerun does not
affect active readers, and an interrupted write leaves the previously published tables intact.
"""

import json
import re
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when

from hearthline.operators.keys import deduplicate_stored, find_hot_keys
from hearthline.plans.histories import build_listing_histories
from hearthline.session import run_concurrently, task_count
from hearthline.sources.location import Location
from hearthline.sources.tables import FULL, CommitFolder
from hearthline.sources.workspace import StoreTable, Workspace

PREFIX = "published_"

# Table property that holds the hot keys: ids of featured listings that each account for over 1% of the rows.
FEATURED = "featured_prop_ids"


def publish_store(
    workspace: Workspace, prefix: str = PREFIX, buckets: int | None = None
) -> list[str]:
    """Publish the first stored row per property id and update id, replacing existing tables; return the table names.

    Each name is ``prefix``, optionally database-qualified, followed by the store table's name. Fails if a view
    or managed table already has that name, since dropping it would lose its definition or data.
    """
    if not re.fullmatch(r"(\w+\.)?\w*", prefix):
        raise ValueError(
            f"a prefix is an optional database with a dot, and the start of a table name: {prefix!r}"
        )
    spark = workspace.spark
    tables = [workspace.properties, workspace.updates]
    names = [f"{prefix}{table.name}" for table in tables]
    for name in filter(spark.catalog.tableExists, names):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"{name} exists, and is no published table")

    def write_and_swap(folder: Location) -> None:
        writes = (
            partial(
                _write_bucketed_table,
                table,
                folder,
                prefix,
                buckets or task_count(spark),
            )
            for table in tables
        )
        for staging_name, name in zip(
            run_concurrently(spark, *writes), names, strict=True
        ):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    CommitFolder(workspace.root / "published").commit(FULL, write_and_swap)
    return names


def read_published_histories(spark: SparkSession, prefix: str = PREFIX) -> DataFrame:
    """Return the history of each published listing. See ``build_listing_histories``."""
    updates, properties = (
        f"{prefix}listing_{suffix}" for suffix in ("updates", "properties")
    )
    hot_keys = json.loads(
        spark.sql(f"SHOW TBLPROPERTIES {updates} ('{FEATURED}')").first().value
    )
    return build_listing_histories(
        spark.table(updates), spark.table(properties), hot_keys
    )


def _write_bucketed_table(
    table: StoreTable, folder: Location, prefix: str, buckets: int
) -> str:
    """Write a bucketed staging table and return its unique name.

    One task per bucket writes the non-skewed rows. Rows with a hot or null ``prop_id`` are spread across
    extra partitions. Their files contain no other rows, so scans for other listings can skip them.
    """
    stored = table.read()
    staging_name = f"{prefix}draft_{uuid4().hex}"
    hot_keys = find_hot_keys(stored, "prop_id") if table.key != "prop_id" else []
    bucket_id, salt = (
        pmod(F.hash(column), lit(buckets)) for column in ("prop_id", "row_no")
    )
    partition_id = when(
        isnull("prop_id") | col("prop_id").isin(hot_keys), buckets + salt
    ).otherwise(bucket_id)
    writer = (
        deduplicate_stored(stored, table.key)
        .repartitionById(2 * buckets, partition_id)
        .write.format("parquet")
    )
    table_path = folder.file_system.makeQualified(
        (folder / table.name).hadoop_path
    ).toString()
    writer.bucketBy(buckets, "prop_id").sortBy("prop_id").saveAsTable(
        staging_name, path=table_path
    )
    table.spark.sql(
        f"ALTER TABLE {staging_name} SET TBLPROPERTIES ('{FEATURED}' = '{json.dumps(hot_keys)}')"
    )
    return staging_name
