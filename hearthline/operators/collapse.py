"""Aggregate the readings of each key into their most frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearthline.operators.keys import lookup_join
from hearthline.sources.scratch import materialize

# Maximum readings per key for which a single task holds the distinct values in memory.
MAX_IN_MEMORY_READINGS = 20_000


def most_frequent(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    greatest: Sequence[str] = (),
    max_in_memory: int = MAX_IN_MEMORY_READINGS,
) -> DataFrame:
    """Return one row per key with each column's most frequent non-null value, choosing the smallest on ties.

    Additional columns in ``greatest`` are aggregated with ``max``. Spark's ``mode`` holds all distinct
    values of a key in one task, so keys with more than ``max_in_memory`` readings use a distributed
    count per value instead. ``df`` is scanned several times.
    """
    max_exprs = [F.max(column).alias(column) for column in greatest]
    mode_exprs = [expr(f"mode(`{column}`, true) AS `{column}`") for column in columns]

    def aggregate_in_memory(readings: DataFrame) -> DataFrame:
        # A key's few readings are scattered across partitions, so they are cheaper to shuffle than partial count maps.
        return readings.repartition(key).groupBy(key).agg(*mode_exprs, *max_exprs)

    hot_keys_df = (
        df.groupBy(key)
        .agg(expr("count(*) AS _readings"), *max_exprs)
        .where(col("_readings") > max_in_memory)
    )
    if hot_keys_df.isEmpty():
        return aggregate_in_memory(df)

    hot_keys_df = materialize(hot_keys_df.drop("_readings"))
    regular_df, hot_df = (
        lookup_join(df, hot_keys_df.select(key), [key], how, nulls_match=True)
        for how in ["anti", "semi"]
    )
    hot_modes_df = (
        value_counts(hot_df, [key], columns)
        .groupBy(key, "position")
        .agg(expr("min(struct(-n AS rarity, value)).value AS value"))
        .groupBy(key)
        .agg(expr("map_from_entries(collect_list(struct(position, value))) AS best"))
    )
    field_by_column = _map_value_fields(df, columns)
    select_exprs = (
        f"best[{position}].{field_by_column[column]} AS `{column}`"
        for position, column in enumerate(columns)
    )
    hot_result_df = lookup_join(
        hot_keys_df, hot_modes_df, [key], nulls_match=True
    ).selectExpr(key, *select_exprs, *greatest)
    return aggregate_in_memory(regular_df).unionByName(hot_result_df)


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per key and ``position`` in ``columns``.

    ``value`` is a struct with one field per column type, which preserves each type's sort order.
    """
    dtypes = dict(df.dtypes)
    field_by_column = _map_value_fields(df, columns)
    field_types = {field: dtypes[column] for column, field in field_by_column.items()}
    stack_args = []
    for position, column in enumerate(columns):
        field_exprs = (
            f"`{column}`" if field == field_by_column[column] else f"NULL::{dtype}"
            for field, dtype in field_types.items()
        )
        stack_args += [str(position), *field_exprs]
    fields_sql = ", ".join(field_types)

    # Most readings are duplicates, so pre-aggregate identical rows before unpivoting.
    row_counts_df = df.groupBy(*keys, *columns).agg(expr("count(*) AS _copies"))
    return (
        row_counts_df.selectExpr(
            *keys,
            "_copies",
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (position, {fields_sql})",
        )
        .where(" OR ".join(f"{field} IS NOT NULL" for field in field_types))
        .groupBy(*keys, "position", *field_types)
        .agg(F.sum("_copies").alias("n"))
        .selectExpr(*keys, "position", f"struct({fields_sql}) AS value", "n")
    )


def _map_value_fields(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to its field in the ``value`` struct."""
    dtypes = dict(df.dtypes)
    distinct_types = sorted({dtypes[column] for column in columns})
    return {column: f"slot{distinct_types.index(dtypes[column])}" for column in columns}
