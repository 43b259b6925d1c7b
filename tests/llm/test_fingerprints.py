"""Test bottom-k sketch estimates against exact shingle sets."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthline.llm import fingerprints
from hearthline.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)
from hearthline.llm.queries import source_fingerprints
from tests.builders import frame
from tests.helpers import final_plan, collect_dicts, collect_tuples
from tests.llm.brute_force import jaccard, shingles
from tests.llm.samples import LONG_TEXT, replace_random_words, make_random_text


def estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    """Estimate (Jaccard similarity, containment of a in b, distinct shingle count of a) for each text pair (a, b)."""
    pairs_df = frame(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    a, b = col("a"), col("b")
    sketches_df = pairs_df.withColumns({"a": sketch(a), "b": sketch(b)})
    estimates_df = sketches_df.select(
        "n", estimate_jaccard(a, b), estimate_containment(a, b), distinct_shingles(a)
    ).toDF(*"nrcd")
    return [row[1:] for row in collect_tuples(estimates_df)]


def test_estimates_are_exact_for_short_and_blank_texts(spark):
    cases = {
        ("a b c d e f", "A  b\tc\nd e F g"): (2 / 3, 1, 2),
        ("a b", "a b c"): (0, 0, 1),
        ("a b", "b a"): (0, 0, 1),
        ("x " * 50, "x " * 5): (1, 1, 1),
        (None, " \n"): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert estimate_similarities(spark, list(cases)) == list(cases.values())


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    rng = Random(1)
    texts = [make_random_text(rng, 1500) for _ in range(60)]
    pairs = [
        (
            text,
            f"{replace_random_words(rng, text, 5 * n)} {make_random_text(rng, 10 * n)}",
        )
        for n, text in enumerate(texts)
    ]
    shingle_sets = [(shingles(a, 5), shingles(b, 5)) for a, b in pairs]
    expected = np.array(
        [(jaccard(a, b), len(a & b) / len(a), len(a)) for a, b in shingle_sets]
    )
    errors = (np.array(estimate_similarities(spark, pairs)) - expected) / [1, 1, 1500]
    assert (np.abs(errors.mean(axis=0)) < [0.02, 0.02, 0.04]).all()
    assert (np.abs(errors).max(axis=0) < [0.17, 0.2, 0.35]).all()


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = LONG_TEXT.split()
    chunks = [
        ("book", " ".join(words[start : start + 1004]))
        for start in range(0, len(words), 1000)
    ]
    texts_df = frame(
        spark,
        "key string, text string",
        [*chunks, *chunks[:2], ("whole", LONG_TEXT), (None, None)],
    )
    merged = dict(
        collect_tuples(
            merge_sketches_by_key(
                texts_df.withColumn("sketch", sketch(col("text"))), ["key"]
            )
        )
    )
    assert (
        merged["book"] == merged["whole"]
        and len(merged["book"]) == 128
        and merged[None] == []
    )

    half_sketches = (
        sketch(lit(" ".join(half))) for half in (words[:30_004], words[30_000:])
    )
    assert (
        spark.range(1).select(merge(*half_sketches).alias("both")).first().both
        == merged["whole"]
    )


def test_edge_case_sketches_round_trip_through_hex(odd_docs, no_docs):
    sketches_df = odd_docs.withColumn("sketch", sketch(col("text")))
    rows = collect_dicts(
        sketches_df.withColumn(
            "again", fingerprints.from_hex(fingerprints.to_hex(col("sketch")))
        )
    )
    assert [len(row["sketch"]) for row in rows] == [0, 0, 0, 1, 4, 4, 4, 4, 1, 128]
    assert all(row["sketch"] == row["again"] for row in rows)
    assert merge_sketches_by_key(
        no_docs.withColumn("sketch", sketch(col("text"))), ["source"]
    ).isEmpty()


def test_source_fingerprints_use_no_python_udfs(spark, corpus_dir, run_sql):
    fingerprints_df = source_fingerprints(spark, corpus_dir)
    plan = final_plan(fingerprints_df)
    assert "Python" not in plan and "Arrow" not in plan and "Partial" in plan
    texts_by_source = dict(
        row.values()
        for row in collect_dicts(
            run_sql("SELECT source, list(text) FROM documents GROUP BY source")
        )
    )
    for source, estimate in collect_tuples(
        fingerprints_df, "source", "distinct_shingles"
    ):
        assert estimate == pytest.approx(
            len(set().union(*(shingles(text, 5) for text in texts_by_source[source]))),
            rel=0.35,
        )
