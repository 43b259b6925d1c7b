"""Exact quantiles and robust z-scores for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile, try_divide

from hearthline.operators.keys import lookup_join
from hearthline.sources.scratch import materialize

# Scales the median absolute deviation (MAD) to match the standard deviation for normally distributed data.
MAD_SCALE = 1.4826

# Maximum number of distinct values per group that a task holds in memory.
MAX_IN_MEMORY_VALUES = 250_000

# Each narrowing pass splits a group's current bracket into SKETCH_STEPS buckets and keeps at most BRACKET_STEPS.
SKETCH_STEPS = 1000
BRACKET_STEPS = 6


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probability: float,
    output_col: str,
    *,
    row_count: int | None = None,
    max_held: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute the interpolated quantile of each group's non-null values as ``output_col``.

    Spark's ``percentile`` holds all distinct values of a group in one task. If a group may have more
    than ``max_held``, quantile sketches first bracket the result, and values are clamped to the
    bracket's bounds. This reduces the number of distinct values without changing the quantile.

    ``df`` is scanned several times and should be cheap to read. Pass ``row_count`` to skip counting its rows.
    """
    values_df = df.select(*keys, value.cast("double").alias("_value")).where(
        "_value IS NOT NULL"
    )
    bracketed_df = values_df.withColumns(
        {"_low": lit(float("-inf")), "_high": lit(float("inf"))}
    )
    max_candidates = df.count() if row_count is None else row_count
    while max_candidates > max_held:
        bracketed_df = join_group_stats(
            values_df, _narrow_brackets(bracketed_df, keys, probability), keys
        )
        max_candidates = max_candidates * BRACKET_STEPS // SKETCH_STEPS
    clamped = expr("least(greatest(_value, _low), _high)")
    return bracketed_df.groupBy(*keys).agg(
        percentile(clamped, probability).alias(output_col)
    )


def _narrow_brackets(
    bracketed_df: DataFrame, keys: Sequence[str], probability: float
) -> DataFrame:
    """Return tighter quantile bounds for each group. An extra bucket on each side covers the sketch's rank error."""
    percentiles_sql = ", ".join(
        f"{step / SKETCH_STEPS}D" for step in range(SKETCH_STEPS + 1)
    )
    in_bracket_sql = "_value > _low AND _value < _high"
    sketches_df = bracketed_df.groupBy(*keys).agg(
        expr(f"{probability}D * (count(*) - 1) - count_if(_value <= _low) AS _rank"),
        expr(f"count_if({in_bracket_sql}) AS _inside"),
        expr(
            f"percentile_approx(IF({in_bracket_sql}, _value, NULL), array({percentiles_sql}), {4 * SKETCH_STEPS}) AS _steps"
        ),
        expr("first(_low) AS _low"),
        expr("first(_high) AS _high"),
    )
    low_step = f"floor(try_divide(floor(_rank), _inside) * {SKETCH_STEPS}) - 1"
    high_step = f"ceil(try_divide(ceil(_rank) + 1, _inside) * {SKETCH_STEPS}) + 1"
    return sketches_df.selectExpr(
        *keys,
        f"IF({low_step} >= 0, _steps[int(least({low_step}, {SKETCH_STEPS}))], _low) AS _low",
        f"IF({high_step} <= {SKETCH_STEPS}, _steps[int(greatest({high_step}, 0))], _high) AS _high",
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join group statistics onto each row, evaluating them once. Without keys, ``stats_df`` must be a single row."""
    if keys:
        return lookup_join(df, materialize(stats_df), keys, nulls_match=True)
    stats_row = stats_df.first()
    return df.withColumns(
        {
            field.name: lit(stats_row[field.name]).cast(field.dataType)
            for field in stats_df.schema
        }
    )


def with_robust_z(df: DataFrame, keys: Sequence[str], input_col: str) -> DataFrame:
    """Add each group's ``median`` and scaled ``mad`` of ``input_col``, and each row's ``robust_z`` score.

    The score is null where the MAD is zero. ``df`` is scanned several times.
    """
    row_count = df.count()
    median_df = exact_quantile(
        df, keys, col(input_col), 0.5, "median", row_count=row_count
    )
    with_median_df = join_group_stats(df, median_df, keys)
    deviation = col(input_col) - col("median")
    mad_df = exact_quantile(
        with_median_df, keys, F.abs(deviation), 0.5, "mad", row_count=row_count
    )
    with_mad_df = join_group_stats(
        with_median_df, mad_df.withColumn("mad", col("mad") * MAD_SCALE), keys
    )
    return with_mad_df.withColumn("robust_z", try_divide(deviation, col("mad")))
