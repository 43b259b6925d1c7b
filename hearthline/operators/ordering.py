"""Order-dependent operations that avoid sorting a whole table, or a whole hot key, in one task.

Rows are range-partitioned into blocks of roughly equal size. Each block is processed independently,
and only one value per block is carried over to the next. Blocks are materialized to scratch storage
so that both passes see the same partitioning, even if executors are lost in between.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from hearthline.operators.keys import lookup_join
from hearthline.session import task_count
from hearthline.sources.scratch import materialize

# monotonically_increasing_id() equals partition id * PARTITION_STRIDE + row offset within the partition.
PARTITION_STRIDE = 2**33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as ``output_col``. ``order_by`` should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    block_sql = f"int(_slot DIV {PARTITION_STRIDE})"
    # Only one count per shuffle partition is collected to the driver.
    block_sizes = dict(indexed_df.groupBy(expr(block_sql)).count().collect())
    block_starts = accumulate(
        (block_sizes.get(index, 0) for index in range(max(block_sizes, default=0))),
        initial=1,
    )
    block_start_sql = (
        f"array({', '.join(f'{start}L' for start in block_starts)})[{block_sql}]"
    )
    return indexed_df.withColumn(
        output_col, expr(f"{block_start_sql} + _slot % {PARTITION_STRIDE}")
    ).drop("_slot")


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a row number like ``with_global_row_number``, restarting at 1 for each key."""
    numbered_df = with_global_row_number(df, [*keys, *order_by], output_col)
    key_starts = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    joined_df = lookup_join(numbered_df, key_starts, keys, nulls_match=True)
    return joined_df.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over each key's preceding rows as ``output_col``; null for the first row."""
    return _with_preceding_aggregate(
        df, keys, order_by, value, output_col, F.max, greatest
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over each key's preceding rows as ``output_col``; zero for the first row."""
    return _with_preceding_aggregate(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    agg_func: Callable[..., Column],
    merge_func: Callable[[str, str], Column],
) -> DataFrame:
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # At most one key spans each block boundary, so this has fewer rows than there are blocks.
    carryover_df = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_of_block"))
        .select(
            *keys,
            "_block",
            agg_func("_of_block").over(preceding_blocks).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    # Partition directly by block id, since hashing could send several blocks of a hot key to one task.
    repartitioned_df = blocks.repartitionById(task_count(df.sparkSession), "_block")
    partial_agg_df = repartitioned_df.withColumn(
        output_col, agg_func(value).over(preceding_rows)
    )
    joined_df = lookup_join(
        partial_agg_df, broadcast(carryover_df), [*keys, "_block"], nulls_match=True
    )
    return joined_df.withColumn(output_col, merge_func(output_col, "_carried")).drop(
        "_block", "_carried"
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``lag(input_col)`` per key as ``output_col``. ``order_by`` is ascending and must have no ties."""
    lagged_df = with_preceding_max(
        df, keys, order_by, struct(*order_by, input_col), output_col
    )
    return lagged_df.withColumn(output_col, col(output_col)[input_col])


def bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending integer ``bounds`` that are <= ``value`` using binary search; 0 for null."""
    bounds_array = from_json(lit(str(list(bounds))), "array<bigint>")
    steps = array(*(lit(2**power) for power in range(len(bounds).bit_length(), -1, -1)))

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
