"""Competing-risks survival analysis with left truncation and right censoring (Aalen-Johansen estimator).

A *spell* is observed from ``first_day`` to ``last_day``, both relative to its own start. It ends in one of
several outcomes, or has a null outcome if it is censored. It is *at risk* only while observed, so neither short
spells that ended before observation nor long ones that are still open bias the estimate.

Days are integers, so partial aggregation reduces a group of any size to one row per day before it is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    product,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from hearthline.operators.keys import lookup_join


def cumulative_incidence_curves(
    spells: DataFrame, keys: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Return ``n_at_risk``, ``n_ended``, and end-of-day survival and cumulative incidence per key and event ``day``.

    ``share_open`` is the survival estimate and ``open_error`` its Greenwood standard error, null once survival is 0.
    Each of ``outcomes`` gets a count ``n_<outcome>`` and a cumulative incidence ``share_<outcome>``; other outcomes
    only count as ended. A spell is still at risk on its last observed day. Null keys form their own group. Spells
    with a null day, or with ``last_day`` before ``first_day``, are ignored.
    """
    stack_expr = "stack(2, first_day, 1, 0, string(NULL), last_day, 0, 1, outcome) AS (day, entering, leaving, outcome)"
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in outcomes
    ]
    flow_exprs = [
        "sum(entering - leaving) AS change",
        "sum(leaving) AS n_leaving",
        "count(outcome) AS n_ended",
    ]
    daily_counts = (
        spells.where("first_day <= last_day")
        .select(*keys, expr(stack_expr))
        .groupBy(*keys, "day")
        .agg(*map(expr, flow_exprs), *outcome_counts)
    )

    window = Window.partitionBy(*keys).orderBy("day")
    n_at_risk = col("n_at_risk")
    n_ended = col("n_ended")
    survival = (
        daily_counts.withColumn(
            "n_at_risk", F.sum("change").over(window) + col("n_leaving")
        )
        .where(n_ended > 0)
        .withColumn("share_open", product(1 - n_ended / n_at_risk).over(window))
        .withColumn("weight", lag("share_open", default=1.0).over(window) / n_at_risk)
    )
    relative_error = sqrt(
        F.sum(try_divide(n_ended / n_at_risk, n_at_risk - n_ended)).over(window)
    )
    return survival.select(
        *keys,
        "day",
        "n_at_risk",
        "n_ended",
        *(f"n_{outcome}" for outcome in outcomes),
        "share_open",
        when(col("share_open") > 0, col("share_open") * relative_error).alias(
            "open_error"
        ),
        *(
            F.sum(col("weight") * col(f"n_{outcome}"))
            .over(window)
            .alias(f"share_{outcome}")
            for outcome in outcomes
        ),
    )


def with_outcome_probability(
    spells: DataFrame,
    curves: DataFrame,
    keys: Sequence[str],
    outcome: str,
    horizon: int,
) -> DataFrame:
    """Add ``chance``, the probability of ``outcome`` in the next ``horizon`` days given survival past ``last_day``.

    ``n_precedents`` counts the spells with the same key that ended in that interval. Without any, ``chance`` is null.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one day, not {horizon}")
    step = struct(
        "day", "n_ended", "n_at_risk", col(f"n_{outcome}").alias("n_wanted")
    ).alias("step")
    curve_steps = curves.select(*keys, col("day").alias("last_day"), step)
    durations = (
        spells.select(*keys, "last_day").where("last_day IS NOT NULL").distinct()
    )
    horizon_window = (
        Window.partitionBy(*keys).orderBy("last_day").rangeBetween(1, horizon)
    )
    backward_recurrence = "(later, step) -> (step.n_wanted + (step.n_at_risk - step.n_ended) * later) / step.n_at_risk"
    probabilities = (
        curve_steps.unionByName(durations, allowMissingColumns=True)
        .withColumn(
            "ahead", sort_array(collect_list("step").over(horizon_window), asc=False)
        )
        .where("step IS NULL")
        .select(
            *keys,
            "last_day",
            expr("aggregate(ahead, 0L, (n, step) -> n + step.n_ended) AS n_precedents"),
            expr(
                f"IF(size(ahead) > 0, aggregate(ahead, 0D, {backward_recurrence}), NULL) AS chance"
            ),
        )
    )
    return lookup_join(
        spells.drop("n_precedents", "chance"),
        probabilities,
        [*keys, "last_day"],
        nulls_match=True,
    )
