"""Tests for MaxScore top-k retrieval against brute-force scoring."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hearthline.llm import cross_check
from hearthline.llm.max_score import Postings, quantise, top_k
from hearthline.llm.queries import best_inner_products
from tests.builders import frame
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, weights map<bigint, bigint>"

VECTOR_GENERATORS = {
    "dense": lambda rng: {term: rng.randint(-99, 99) for term in range(8)},
    "tied": lambda rng: {term: rng.randint(-1, 1) for term in range(3)},
    "sparse": lambda rng: {
        term: term + rng.randrange(3)
        for term in (int(40 ** rng.random()) for _ in "abc")
    },
}


@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
def test_top_k_matches_brute_force(spark, kind):
    rng = Random(1)
    rows = [(vec_id, VECTOR_GENERATORS[kind](rng)) for vec_id in range(-6000, 6000)]
    queries = rows[::800]
    result_df = top_k(
        frame(spark, VECTORS_SCHEMA, queries),
        frame(spark, VECTORS_SCHEMA, rows),
        shard_rows=1200,
        block_queries=6,
    )
    assert collect_tuples(result_df) == brute_force.top_k(queries, rows, 10)


def test_non_essential_term_is_probed_only_for_essential_term_candidates():
    class PostingsSpy(Postings):
        def traverse(self, slot):
            calls.append(("traversed", slot))
            return super().traverse(slot)

        def probe(self, slot, rows):
            calls.append(("probed", slot, len(rows)))
            return super().probe(slot, rows)

    calls = []
    weights = [[1, 50 * (n % 500 == 0)] for n in range(1000)]
    index = PostingsSpy(
        pa.table({"vec_id": range(1000), "terms": [[0, 1]] * 1000, "weights": weights})
    )
    ids, scores = index.beating(np.array([0, 1, 7]), np.array([2, 1, 9]), threshold=10)
    assert (ids.tolist(), scores.tolist(), calls) == (
        [0, 500],
        [52, 52],
        [("traversed", 1), ("probed", 0, 2)],
    )


def test_skips_invalid_vectors_and_ranks_zero_and_negative_scores(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [-1.0]),
        (2, []),
        (3, [0.0, 1.0, 5.0]),
        (3, [0.0, 1.0, 5.0]),
        (None, [9.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan]), (7, [math.inf])]
    embeddings = with_conflicting_columns(
        frame(spark, "vec_id bigint, embedding array<float>", rows)
    )
    vectors = embeddings.withColumn("weights", quantise(col("embedding")))
    actual = collect_tuples(top_k(vectors.where("vec_id = 0 OR vec_id > 3"), vectors))
    assert actual == [
        (0, 1, 2, 0),
        (0, 2, 3, -1024),
        (0, 3, 3, -1024),
        (0, 4, 1, -(1024**2)),
    ]


def test_large_magnitude_vectors_score_exactly_and_overflow_raises_only_within_top_k(
    spark,
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e6, 0.0]),
        (2, [3.0, 1e30]),
        (3, [-1e30, 0.0]),
        (4, [0.5, 0.0]),
    ]
    embeddings = frame(spark, "vec_id bigint, embedding array<float>", rows)
    vectors = embeddings.withColumn("weights", quantise(col("embedding")))
    actual = collect_tuples(
        top_k(vectors.where("vec_id = 0"), vectors, k=3), "rank", "vec_id", "score"
    )
    assert actual == [
        (1, 1, 2_097_152_000_000),
        (2, 2, 3 * 1024**2),
        (3, 4, 1024**2 // 2),
    ]
    with pytest.raises(Exception, match="score of 3 for query 0 overflows"):
        top_k(vectors.where("vec_id = 0"), vectors, k=4).collect()


def test_allows_self_match_and_returns_no_rows_when_either_input_is_empty(spark):
    single_df = frame(spark, VECTORS_SCHEMA, [(1, {5: 3})])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert collect_tuples(top_k(single_df, single_df, exclude_self=False)) == [
        (1, 1, 1, 9)
    ]
    assert top_k(single_df, empty_df).isEmpty() and top_k(empty_df, single_df).isEmpty()


def test_corpus_results_match_reference_sql(spark, corpus_dir, run_sql):
    assert_same_rows(
        best_inner_products(spark, corpus_dir),
        run_sql(cross_check.BEST_INNER_PRODUCTS_SQL),
    )
