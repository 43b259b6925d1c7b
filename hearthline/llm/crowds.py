"""Split skewed buckets by recursively applying exact prefix and positional filtering (Xiao et al.).

Pages generated from one template fill large buckets without being near-duplicates, and comparing all pairs is
quadratic. To avoid this, shingles are sorted globally, rarest first. The similarity threshold bounds how many
of a document's shingles can be missing from a match (its *mismatch budget*). The first shingle shared by two
near-duplicates therefore occurs early in both, the second soon after it, and so on. A skewed bucket is split
into one child bucket per shingle that could be the next shared one, and the children are split again as long
as that reduces the cost. No matching pair is lost.

Shingles that occur in the same set of documents, such as those around a template value, form one weighted token.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from hearthline.llm.odd_sketch import Similarity, shingle_sets
from hearthline.llm.words import to_list_array, map_chunks, lengths_to_offsets
from hearthline.operators.keys import (
    anti_join,
    lookup_join,
    semi_join,
    salted_lookup_join,
)
from hearthline.sources.scratch import materialize

# A bucket is skewed if more than this many members fall outside its largest label group.
SKEWED_BUCKET_SIZE = 128

# Approximate overhead of one bucket member, measured in sketch comparisons.
MEMBER_COST = 64

# Maximum split depth. This only bounds the work: buckets still skewed at this depth are compared in full.
MAX_SPLITS = 12

# A document with several texts is processed once per text.
TEXT_KEY = ["doc_id", "version"]


def find_skewed_buckets(members: DataFrame) -> DataFrame:
    """Return the skewed buckets and their unsplit comparison ``cost``, given rows of ``bucket`` and ``label``."""
    return materialize(
        _estimate_bucket_costs(members, "bucket").where(
            col("outsiders") > SKEWED_BUCKET_SIZE
        )
    )


def split_skewed_buckets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` of the ``members`` whose skewed buckets are worth splitting, and their new buckets.

    Any two of them that are near-duplicates and have a different ``label`` share a new bucket.
    """
    labelled = lookup_join(
        texts.select("doc_id", "text"),
        members.select("doc_id", "label").distinct(),
        ["doc_id"],
        "inner",
    )
    tokens = materialize(_build_ordered_tokens(labelled, similarity))
    initial_state = tokens.selectExpr(
        *TEXT_KEY, "label", "size", "0 AS next", "0L AS matched"
    )
    candidates = materialize(
        lookup_join(
            members.select("bucket", "doc_id"), initial_state, ["doc_id"], "inner"
        )
    )
    buckets_to_split, _ = _split(candidates, tokens, similarity)
    rebucketed_ids = materialize(
        semi_join(candidates, buckets_to_split, ["bucket"]).select("doc_id").distinct()
    )

    # Restart from a single root bucket so that a pair is not compared again for every band it shares.
    root_members = semi_join(initial_state, rebucketed_ids, ["doc_id"]).withColumn(
        "bucket", lit(0).cast("bigint")
    )
    active = materialize(
        _expand_prefixes(
            root_members.withColumn("least", lit(0)), tokens, similarity
        ).drop("parent")
    )
    finalized = active.limit(0)
    for _ in range(MAX_SPLITS - 1):
        buckets_to_split, children = _split(active, tokens, similarity)
        if buckets_to_split.isEmpty():
            break
        finalized = finalized.unionByName(
            anti_join(active, buckets_to_split, ["bucket"])
        )
        active = materialize(
            semi_join(children, buckets_to_split.toDF("parent"), ["parent"]).drop(
                "parent"
            )
        )
    return rebucketed_ids, finalized.unionByName(active).select("bucket", "doc_id")


def _estimate_bucket_costs(members: DataFrame, *bucket_cols: str) -> DataFrame:
    size_aggs = [
        expr("sum(count) AS members"),
        expr("sum(count) - max(count) AS outsiders"),
    ]
    buckets = (
        members.groupBy(*bucket_cols, "label")
        .count()
        .groupBy(*bucket_cols)
        .agg(*size_aggs)
    )
    return buckets.withColumn(
        "cost", expr(f"double(members) * (outsiders + {MEMBER_COST})")
    )


def _split(
    members: DataFrame, tokens: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame | None]:
    """Return the skewed buckets that cost less when split, and the members of all candidate child buckets."""
    skewed = find_skewed_buckets(members).select("bucket", "cost")
    if skewed.isEmpty():
        return skewed.drop("cost"), None
    min_sizes = semi_join(
        members.groupBy("bucket").agg(F.min("size").alias("least")), skewed, ["bucket"]
    )
    children = materialize(
        _expand_prefixes(
            salted_lookup_join(members, min_sizes, ["bucket"], "doc_id", "inner"),
            tokens,
            similarity,
        )
    )
    split_costs = (
        _estimate_bucket_costs(children, "parent", "bucket")
        .groupBy("parent")
        .agg(F.sum("cost"))
        .toDF("bucket", "after")
    )
    return (
        materialize(
            lookup_join(skewed, split_costs, ["bucket"])
            .where("zeroifnull(after) < cost")
            .select("bucket")
        ),
        children,
    )


def _expand_prefixes(
    members: DataFrame, tokens: DataFrame, similarity: Similarity
) -> DataFrame:
    """Emit a row for each token that a member could share next with a match of at least ``least`` shingles.

    Earlier shingles that were not ``matched`` are missing from the other text and must fit the mismatch budget.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_overlap = f"greatest(size * {numerator} DIV {denominator}, (size + least) * {numerator} DIV {numerator + denominator})"
    positions = f"filter(sequence(next, size(tokens) - 1), at -> tokens[at].before - matched <= size - {min_overlap})"
    with_tokens = lookup_join(
        members, tokens.select(*TEXT_KEY, "tokens"), TEXT_KEY, "inner"
    )
    return with_tokens.withColumn("at", explode(expr(positions))).selectExpr(
        *TEXT_KEY,
        "label",
        "size",
        "least(at + 1, size(tokens) - 1) AS next",
        "matched + tokens[at].weight AS matched",
        "bucket AS parent",
        "xxhash64(bucket, tokens[at].token) AS bucket",
    )


def _build_ordered_tokens(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's ``size`` and sorted ``tokens``, with their ``weight`` and the total weight ``before`` them.

    Shingles unique to one label sort first and produce no token. The last token is a sentinel shared by all texts.
    """
    shingles = map_chunks(
        "text", partial(_shingle_lists, similarity), "array<bigint>"
    ).alias("shingles")
    shingled = materialize(
        texts.distinct().select(
            "doc_id", xxhash64("text").alias("version"), "label", shingles
        )
    )
    postings = shingled.select(*TEXT_KEY, "label", explode("shingles").alias("shingle"))
    shingle_aggs = [
        "count(*) AS holders",
        "bit_xor(xxhash64(doc_id, version)) AS token",
        "min(label) < max(label) AS spread",
    ]
    shared = materialize(
        postings.groupBy("shingle").agg(*map(expr, shingle_aggs)).where("spread")
    )
    token_groups = salted_lookup_join(
        postings, shared, ["shingle"], "doc_id", "left"
    ).groupBy(*TEXT_KEY, "label", "holders", "token")
    prefix_weight = F.sum("count").over(
        Window.partitionBy(*TEXT_KEY).orderBy("holders", "token")
    ) - col("count")
    sorted_tokens = "sort_array(collect_list(struct(before, token, count AS weight)) FILTER (WHERE token IS NOT NULL))"
    end_token = "struct(sum(count) AS before, 0L AS token, 0L AS weight)"
    text_aggs = [
        expr("sum(count) AS size"),
        expr(f"array_append({sorted_tokens}, {end_token}) AS tokens"),
    ]
    return (
        token_groups.count()
        .withColumn("before", prefix_weight)
        .groupBy(*TEXT_KEY, "label")
        .agg(*text_aggs)
    )


def _shingle_lists(similarity: Similarity, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, similarity.width)
    return to_list_array(
        lengths_to_offsets([len(shingles) for shingles in sets]),
        np.concatenate(sets).view(np.int64),
    )
