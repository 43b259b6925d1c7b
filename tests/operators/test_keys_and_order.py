"""Tests for joins, row numbering and window operations on multi-partition data with a hot key."""

from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc_nulls_last, col, count, spark_partition_id

from hearthline.operators.collapse import most_frequent
from hearthline.operators.components import connected_components
from hearthline.operators.keys import (
    anti_join,
    first_per_key,
    deduplicate_stored,
    lookup_join,
    salted_lookup_join,
    filter_by_key_ranges,
)
from hearthline.operators.ordering import (
    bucket_index,
    with_global_row_number,
    with_row_number_per_key,
    with_preceding_sum,
    with_lag,
)
from tests import brute_force
from tests.builders import frame
from tests.helpers import assert_same_rows, final_plan, collect_tuples, utc

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which half have key 7 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 100 END AS key"
    )
    return spark.range(3000, numPartitions=5).selectExpr(
        key_expr, "hash(id) AS place", "nullif(id % 11, 0) AS value"
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = frame(spark, "k int", [(1,), (None,)])
    lookup_df = frame(spark, "k int, v string", [(1, "a"), (None, "b")])
    assert collect_tuples(lookup_join(df, lookup_df, ["k"])) == [(1, "a"), (None, None)]
    assert collect_tuples(lookup_join(df, lookup_df, ["k"], nulls_match=True)) == [
        (1, "a"),
        (None, "b"),
    ]
    assert collect_tuples(anti_join(df, lookup_df.where("k = 1"), ["k"])) == [(None,)]
    assert collect_tuples(anti_join(df, lookup_df, ["k"])) == []


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_aqe_skew_join_applies_after_deduplication(spark, configure, how):
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
    }
    configure({f"spark.sql.adaptive.{name}": size for name, size in aqe_conf.items()})
    configure({"spark.sql.shuffle.partitions": "40"})
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 1, id) AS k", "xxhash64(id) AS payload"
    )
    deduplicated_df = deduplicate_stored(
        spark.range(1000).selectExpr("id AS row_no", "id % 900 AS k"), "k"
    )
    assert "skew=true" in final_plan(
        lookup_join(df, deduplicated_df, ["k"], how).groupBy("k").avg("payload")
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, skewed, key_type
):
    lookup_df = frame(
        spark, f"key {key_type}, name string", [(7, "hot"), (None, "none"), (5, "cold")]
    )
    salted_df = salted_lookup_join(
        skewed, lookup_df, ["key"], "place", "left", nulls_match=True
    )
    assert_same_rows(
        salted_df, lookup_join(skewed, lookup_df, ["key"], nulls_match=True)
    )
    assert (
        max(
            n
            for _, n in collect_tuples(salted_df.groupBy(spark_partition_id()).count())
        )
        < 3000 / 4
    )


def test_first_per_key_limits_rows_before_the_shuffle(skewed):
    plan = final_plan(first_per_key(skewed, ["key"], ["place"]))
    assert "Partial" in plan.partition("Exchange hashpartitioning")[2]


def test_key_range_filter_pushes_down_separate_ranges_for_short_and_late_ids(
    spark, tmp_path
):
    hours_df = spark.range(1_586_000_000, 1_599_000_000, 3600)
    hours_df.selectExpr(
        "explode(array(id * 100000 + 12300, id * 10 + 7)) AS id"
    ).write.parquet(str(tmp_path / "ids"))
    stored_df = spark.read.parquet(str(tmp_path / "ids"))
    ids = [
        15_989_996_007,
        158_600_360_012_300,
        159_899_240_012_300,
        159_899_960_012_300,
    ]
    filtered_df = filter_by_key_ranges(
        stored_df, frame(spark, "id bigint", [(id,) for id in [*ids, None]]), "id"
    )
    assert collect_tuples(filtered_df) == sorted(
        (id,) for id in [*ids, 159_899_600_012_300]
    )
    assert "PushedFilters: [Or(Or(And(GreaterThanOrEqual(id,15989996007)" in final_plan(
        filtered_df
    )
    assert filter_by_key_ranges(stored_df, stored_df, "id").count() == stored_df.count()
    assert filter_by_key_ranges(stored_df, spark.range(0), "id").isEmpty()


def test_hot_key_detection_is_cached_per_dataframe(spark, skewed, monkeypatch):
    lookup_df = frame(spark, "key bigint, name string", [(7, "hot")])
    expected = salted_lookup_join(skewed, lookup_df, ["key"], "place", "inner")
    monkeypatch.delattr(type(skewed), "freqItems")
    assert_same_rows(
        salted_lookup_join(
            skewed.where("true"), lookup_df, ["key"], "place", "inner", hot_in=skewed
        ),
        expected,
    )


def test_preceding_sum_carries_across_hot_key_blocks(skewed):
    window_spec = "PARTITION BY key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = skewed.selectExpr(
        "*", f"coalesce(sum(value) OVER ({window_spec}), 0) AS before"
    )
    assert_same_rows(
        with_preceding_sum(skewed, ["key"], ["place"], col("value"), "before"), expected
    )


@pytest.mark.parametrize("bounds", [[], [3], [-1, 2, 3, 7], list(range(0, 18, 2))])
def test_bucket_index_counts_bounds_at_or_below_value(spark, bounds):
    bucketed_df = spark.range(-2, 20).withColumn("n", bucket_index(bounds, col("id")))
    assert collect_tuples(bucketed_df) == [
        (value, sum(bound <= value for bound in bounds)) for value in range(-2, 20)
    ]


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    numbered_df = with_global_row_number(skewed, [asc_nulls_last("key"), "place"], "n")
    assert_same_rows(
        numbered_df,
        skewed.selectExpr(
            "*", "row_number() OVER (ORDER BY key NULLS LAST, place) AS n"
        ),
    )


def test_global_row_numbers_are_correct_after_task_retries(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    numbered_df = with_global_row_number(
        skewed.mapInArrow(fail_first_attempt, skewed.schema), ["place"], "n"
    )
    assert_same_rows(
        numbered_df, skewed.selectExpr("*", "row_number() OVER (ORDER BY place) AS n")
    )


def test_row_numbers_restart_for_each_key(skewed):
    expected = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY place) AS n"
    )
    assert_same_rows(with_row_number_per_key(skewed, ["key"], ["place"], "n"), expected)


def test_lag_carries_across_hot_key_blocks(skewed):
    expected = skewed.selectExpr(
        "*", "lag(value) OVER (PARTITION BY key ORDER BY place) AS before"
    )
    lagged_df = with_lag(skewed, ["key"], ["place"], "value", "before")
    assert_same_rows(lagged_df, expected)
    assert (
        max(
            n
            for _, n in collect_tuples(
                lagged_df.groupBy(spark_partition_id()).agg(count("before"))
            )
        )
        < 3000 / 5
    )


@pytest.mark.parametrize("max_held", [0, 4, 1000])
def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark, max_held):
    rng = Random(1)
    choices = [
        ["b", "a", "Z", "", None],
        [9.0, 10.0, -1.5, None],
        [utc("2020-01-01"), utc("2020-01-02"), None],
    ]
    rows = [
        (rng.choice([0, rng.randrange(60)]), *map(rng.choice, choices))
        for _ in range(400)
    ]
    rows.append((99, None, None, None))

    def compute_mode(values):
        counts = Counter(value for value in values if value is not None)
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    expected = []
    for key in sorted({row[0] for row in rows}):
        _, texts, numbers, timestamps = zip(
            *(row for row in rows if row[0] == key), strict=True
        )
        expected.append(
            (
                key,
                compute_mode(texts),
                compute_mode(numbers),
                max(filter(None, timestamps), default=None),
            )
        )
    df = frame(spark, "k bigint, t string, n double, at timestamp", rows)
    assert (
        collect_tuples(most_frequent(df, "k", ["t", "n"], ["at"], max_held)) == expected
    )


@pytest.mark.parametrize("merge_edges", [1, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(spark, merge_edges):
    rng = Random(2)
    chain = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1700, 2300)),
        (5000, 5000),
        (None, 1),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)]
    actual = connected_components(
        frame(spark, "a bigint, b bigint", edges), merge_edges
    )
    assert collect_tuples(actual) == sorted(
        brute_force.components([edge for edge in edges if None not in edge]).items()
    )
