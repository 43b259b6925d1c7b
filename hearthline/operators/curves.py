"""Exact local quadratic regression over time (Cleveland's LOESS), using only Spark aggregations.

Each row is joined to its key's few evaluation points, and the rest is partial aggregation. The
cost is linear, and a hot key is distributed across the cluster like any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from hearthline.operators.keys import lookup_join
from hearthline.operators.ordering import with_global_row_number
from hearthline.sources.scratch import materialize

# The quadratic is built from polynomials that are orthogonal under the weights w, one pass for each.
# Unlike the normal equations, this is numerically stable when timestamps fall in a few tight clusters.
LINEAR_TERM = "(u - centre)"
QUADRATIC_TERM = f"({LINEAR_TERM} * ({LINEAR_TERM} - skew) - variance)"
AGGREGATION_PASSES = [
    [
        "sum(w * u) / sum(w) AS centre",
        "sum(w * y) / sum(w) AS level",
        "min(t) AS earliest",
        "max(t) AS latest",
    ],
    [
        f"sum(w * {LINEAR_TERM} * {LINEAR_TERM}) / sum(w) AS variance",
        f"try_divide(sum(w * pow({LINEAR_TERM}, 3)), sum(w * {LINEAR_TERM} * {LINEAR_TERM})) AS skew",
        f"try_divide(sum(w * {LINEAR_TERM} * (y - level)), sum(w * {LINEAR_TERM} * {LINEAR_TERM})) AS slope",
        "bool_or(earliest < t AND t < latest) AS three_times",
    ],
    [
        f"try_divide(sum(w * {QUADRATIC_TERM} * (y - level - slope * {LINEAR_TERM})), sum(w * pow({QUADRATIC_TERM}, 2))) AS bend"
    ],
]


def fit_loess_curves(
    df: DataFrame, key: str, time_col: str, value_col: str, span: float, num_points: int
) -> DataFrame:
    """Fit a curve per key at evenly spaced whole seconds, using the nearest ``span`` fraction of its rows.

    Returns the key, ``point_no``, ``at_time`` and ``fitted``, which is null where fewer than three
    distinct timestamps have nonzero weight. Rows with a null key, time or value are dropped.
    """
    series = df.select(
        col(key).alias("key"),
        unix_micros(time_col).alias("t"),
        col(value_col).alias("y"),
    ).dropna()
    series = with_global_row_number(materialize(series), ["key", "t", "y"], "place")
    key_stats = materialize(
        series.groupBy("key").agg(
            expr("min(t) AS start"),
            expr("max(t) - min(t) AS length"),
            expr(f"floor(round(count(*) * {span}D, 6)) AS nearest"),
        )
    )
    # Use integer arithmetic so rounding errors cannot shift a timestamp into the previous second.
    micros_expr = f"start + length::decimal(20) * point_no DIV {num_points - 1}"
    targets = key_stats.withColumn(
        "point_no", expr(f"explode(sequence(0, {num_points - 1}))")
    ).selectExpr(
        "key", "point_no", f"{micros_expr} - pmod({micros_expr}, 1000000) AS moment"
    )

    fits = bandwidths = _compute_bandwidths(series, key_stats, targets)
    for agg_exprs in AGGREGATION_PASSES:
        fits = _with_weighted_sums(series, fits, agg_exprs)
    valid_fits = fits.where("three_times").withColumn("u", lit(0.0))
    fitted_df = valid_fits.selectExpr(
        "key",
        "point_no",
        f"level + slope * {LINEAR_TERM} + bend * {QUADRATIC_TERM} AS fitted",
    )
    return bandwidths.join(fitted_df, ["key", "point_no"], "left").select(
        col("key").alias(key),
        "point_no",
        timestamp_micros("moment").alias("at_time"),
        "fitted",
    )


def _compute_bandwidths(
    series: DataFrame, key_stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each target's bandwidth (``reach``): the distance to its k-th nearest row.

    The k nearest rows are consecutive, so this is the minimum distance to the far end of any k-row window.
    """
    window_starts = lookup_join(series, key_stats, ["key"], "inner").selectExpr(
        "key", "t AS low", "place + nearest - 1 AS place"
    )
    windows = window_starts.join(
        series.selectExpr("key", "t AS high", "place"), ["key", "place"], "left"
    )
    bandwidth = expr(
        "min(IF(low <= high, greatest(moment - low, high - moment), NULL)) AS reach"
    )
    return materialize(
        lookup_join(windows, targets, ["key"], "inner")
        .groupBy(*targets.columns)
        .agg(bandwidth)
    )


def _with_weighted_sums(
    series: DataFrame, fits: DataFrame, agg_exprs: Sequence[str]
) -> DataFrame:
    """Add aggregates over the rows within each target's bandwidth, using scaled offset ``u`` and tricube weight ``w``."""
    neighbours = lookup_join(series, fits, ["key"], "inner").where(
        "abs(t - moment) < reach"
    )
    weighted_df = neighbours.selectExpr("*", "(t - moment) / reach AS u").selectExpr(
        "*", "pow(1 - abs(u * u * u), 3) AS w"
    )
    return materialize(weighted_df.groupBy(*fits.columns).agg(*map(expr, agg_exprs)))
