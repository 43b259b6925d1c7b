"""Key-based deduplication, joins and filters."""

from collections.abc import Sequence
from itertools import pairwise
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hearthline.session import task_count

# Fraction of a table's rows that makes a key hot. A table has at most 1 / threshold hot keys.
HOT_KEY_THRESHOLD = 0.01

# Salts are hash-partitioned, so using several per task evens out collisions.
SALTS_PER_TASK = 4

# Integer keys are bucketed by length and this many leading digits. For update ids, which start with
# epoch seconds, a bucket spans a little over a day. A scan filters on at most MAX_SCAN_RANGES ranges.
KEY_RANGE_DIGITS = 5
MAX_SCAN_RANGES = 64

# Hot key hashes for each live DataFrame, so that a job detects them only once per table.
_hot_hash_cache: WeakKeyDictionary[DataFrame, dict[str, list[int]]] = (
    WeakKeyDictionary()
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key.

    Spark applies the limit of one row per key before the shuffle as well as after it, so a hot key
    shuffles at most one row from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate_stored(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stored table, keeping the first inserted row for each non-null key."""
    return first_per_key(df.where(f"`{key}` IS NOT NULL"), [key], ["row_no"])


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one or a few rows per key, keeping one copy of the join keys.

    The join always uses null-safe equality, and null keys are filtered from ``lookup_df`` unless
    ``nulls_match`` is set. This matters for skew: Spark splits a skewed join partition only if both sides
    come directly from a shuffle and no later step relies on the join's partitioning. Plain equality
    would reuse the partitioning of the step that deduplicated ``lookup_df`` and prevent the split.
    """
    if not nulls_match:
        lookup_df = lookup_df.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_twin_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str,
    *,
    nulls_match: bool = False,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``lookup_join`` on keys known to be skewed, without relying on Spark's skew detection.

    One pass over the key columns finds the hot keys, either in ``df`` or in its source table ``hot_in``
    if that is cheaper to scan. Rows with hot keys are spread across all tasks by hashing the
    ``salt_by`` column, and only the matching rows of ``lookup_df`` are replicated for each salt.
    """
    # Cast both sides to the same types so that equal keys have equal hashes.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    source_df = df if hot_in is None else hot_in
    hot_hashes = _hot_hash_cache.setdefault(source_df, {})
    if str(key_hash) not in hot_hashes:
        (hot_hashes[str(key_hash)],) = (
            source_df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_THRESHOLD)
            .first()
        )
    is_hot = array_contains(
        from_json(lit(str(hot_hashes[str(key_hash)])), "array<bigint>"), key_hash
    )
    num_salts = when(is_hot, SALTS_PER_TASK * task_count(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_df, replicated_df, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys whose fraction of rows exceeds ``HOT_KEY_THRESHOLD``, in ascending order."""
    (candidates,) = df.select(key).dropna().freqItems([key], HOT_KEY_THRESHOLD).first()
    counts = dict(
        df.groupBy(when(col(key).isin(candidates), col(key))).count().collect()
    )
    return sorted(
        value
        for value in candidates
        if counts[value] > HOT_KEY_THRESHOLD * sum(counts.values())
    )


def anti_join(df: DataFrame, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored_df``, using null-safe equality."""
    return lookup_join(
        df, stored_df.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )


def semi_join(df: DataFrame, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``stored_df``, using null-safe equality."""
    return lookup_join(
        df, stored_df.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def filter_by_key_ranges(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to integer key ranges covering the incoming keys, retaining every possible conflict.

    The range predicates are pushed down to the Parquet scan. When keys increase over time, a daily load
    therefore reads a day of history, and a late-arriving reading or a shorter id only adds its own range.
    """
    bucket_expr = f"length(`{key}`), left(`{key}`, {KEY_RANGE_DIGITS})"
    ranges_df = (
        incoming_df.dropna(subset=key)
        .groupBy(expr(f"struct({bucket_expr})"))
        .agg(F.min(key), F.max(key))
    )
    ranges = sorted((low, high) for _, low, high in ranges_df.collect())
    if not ranges:
        return stored_df.limit(0)
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            ranges[0][0],
            ranges[-1][1],
            *(bound for gap in gaps[: MAX_SCAN_RANGES - 1] for bound in gap),
        ]
    )
    predicates = (
        f"`{key}` BETWEEN {low}L AND {high}L"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return stored_df.where(" OR ".join(predicates))
