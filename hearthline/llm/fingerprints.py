"""Document fingerprints: the k smallest hashes of a text's word shingles (Broder's bottom-k sketch).

A sketch is an ascending array of distinct 63-bit hashes. A sketch with fewer than k hashes covers all shingles
of its text, and estimates from such sketches are exact. Sketches are comparable if they were built
with the same k and width. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hearthline.functions.text import bind_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
MAX_HASH = 2**63 - 1


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Compute the sketch of a text, lower-casing it and splitting it into words on ASCII whitespace.

    A text with fewer than ``width`` words is one shingle. A null text or one without words yields an empty sketch.
    All of a text's hashes are held in memory during the sort, which matters for very long texts.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)

    def hash_shingles(hashes: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            # ``get`` returns null past the last word, and the hash skips nulls.
            return shiftrightunsigned(
                xxhash64(*(get(hashes, start + offset) for offset in range(width))), 1
            )

        starts = sequence(lit(0), greatest(size(hashes) - width, lit(0)))
        return when(size(hashes) == 0, hashes).otherwise(
            transform(starts, hash_shingle_at)
        )

    return _bottom_k(
        bind_once(transform(words, lambda word: xxhash64(word)), hash_shingles), k
    )


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of both shingle sets, or null if either sketch is null.

    Merging the sketches of chunks that overlap by ``width - 1`` words gives exactly the sketch of the full text.
    """
    return _bottom_k(concat(a, b), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged sketch per key, such as for a book from its chapters or a source from its documents.

    Null keys are grouped like any other, and null sketches count as empty. Each task emits at most k hashes per key.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer(column).alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = hashes.withColumn("place", rank).where(col("place") <= k)
    merged = smallest_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", col("hashes").alias(column))


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch present in both. Two empty texts score 1."""

    def shared_fraction(union: Column) -> Column:
        return try_divide(
            size(array_intersect(array_intersect(a, b), union)), size(union)
        )

    return when(a == b, 1.0).otherwise(bind_once(merge(a, b, k), shared_fraction))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that are also in ``reference``. Return 1 for an empty query.

    A full sketch can only be probed for hashes up to its maximum. Return null if ``query`` has none in that range.
    """
    cutoff = coalesce(get(reference, k - 1), lit(MAX_HASH))
    n_comparable = bind_once(
        cutoff, lambda limit: array_size(F.filter(query, lambda value: value <= limit))
    )
    n_shared = array_size(array_intersect(query, reference))
    return when(array_size(query) == 0, 1.0).otherwise(
        try_divide(n_shared, n_comparable)
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles, based on the k-th smallest hash."""
    estimate = try_divide(lit((k - 1.0) * MAX_HASH), get(hashes, k - 1))
    return coalesce(estimate, array_size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(text: Column) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    return transform(
        regexp_extract_all(text, lit(".{16}"), 0),
        lambda digits: conv(digits, 16, 10).cast("bigint"),
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)
