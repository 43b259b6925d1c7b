"""Read and write CSV files with headers, preserving commas, quotes, line breaks and empty strings."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit
from pyspark.sql.types import StructType

from hearthline.schemas import STRING, require_columns, struct
from hearthline.sources.csv_records import read_records

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Unquoted empty fields are always null. A null marker that never occurs in the data preserves "" as an empty string.
UNUSED_NULL_MARKER = "\x00null"

# Files up to this size fit in one typical input partition.
SPLIT_THRESHOLD_BYTES = 128 * 2**20


def to_snake_case(header: str) -> str:
    """Convert headers like 'FSA-Province', 'Place Name' and 'PostalCode' to fsa_province, place_name and postal_code."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", header)
    return "_".join(re.findall(r"[^\W_]+", spaced)).lower()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_marker: str = UNUSED_NULL_MARKER,
    multi_line: bool = True,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read the columns in ``schema``, matching them to snake-cased headers and failing on type mismatches.

    Spark reads each multiline CSV file in a single task. If any file exceeds ``split_above`` bytes,
    record boundaries are first located in parallel; see ``read_records``. Set ``multi_line=False`` to
    skip that step when no field contains a line break.
    """
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line,
        "nullValue": null_marker,
        "mode": "FAILFAST",
    }
    headers = [
        to_snake_case(header)
        for header in spark.read.options(**options).csv(path).columns
    ]
    require_columns(path, headers, schema.names)
    file_schema = struct(
        **{
            name: schema[name].dataType if name in schema.names else STRING
            for name in headers
        }
    )
    if multi_line and _has_file_larger_than(spark, path, split_above):
        parsed_record = from_csv("record", lit(file_schema.toDDL()), options).alias(
            "cells"
        )
        return (
            read_records(spark, path)
            .select(parsed_record)
            .select("cells.*")
            .selectExpr(*schema.names)
        )
    return (
        spark.read.options(**options)
        .schema(file_schema)
        .csv(path)
        .selectExpr(*schema.names)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory, with one CSV file per partition."""
    df.write.options(
        **CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)


def _has_file_larger_than(spark: SparkSession, path: str, size_bytes: int) -> bool:
    """Return whether any file at ``path`` exceeds ``size_bytes``, reading only file metadata."""
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .where(col("length") > size_bytes)
        .isEmpty()
    )
