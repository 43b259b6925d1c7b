"""Test that fill-in-the-middle examples match a list-slicing reference and round-trip losslessly."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from hearthline.llm import cross_check
from hearthline.llm.fill_in_middle import (
    LINE_PATTERN,
    RESULT_COLUMNS,
    InfillingConfig,
    SentinelTokens,
    fill_in_middle,
    restore,
)
from hearthline.llm.queries import infilling_round_trip
from tests.helpers import assert_same_rows, final_plan, collect_dicts, collect_tuples
from tests.llm.samples import documents

# Synthetic fragments covering whitespace variants, non-BMP characters and partial sentinel tokens.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85 <>PSM",
    "  ",
    "word",
    "é",
    "🏡",
    "é",
    "\x00",
    "<P",
    "M>",
]


def reference_example(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(config.unit, text)
    digest = sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in config.markers)
        or draws[2] % 100 >= config.rate_pct
    ):
        return len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[stop:], units[start:stop])]
    form, order = (
        ("spm", (1, 0, 2)) if draws[3] % 100 < config.spm_pct else ("psm", (0, 1, 2))
    )
    return (
        len(units),
        form,
        len(parts[0]),
        len(parts[2]),
        "".join(config.markers[i] + parts[i] for i in order),
    )


@pytest.mark.parametrize(
    "recipe",
    [
        InfillingConfig(),
        InfillingConfig(7, 100, 30, LINE_PATTERN, SentinelTokens("[a]", "[b]", "§")),
    ],
)
def test_examples_match_reference_and_round_trip(spark, odd_docs, recipe):
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 60)))
        for n in range(-1000, 1000)
    ]
    docs_df = odd_docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    examples_df = fill_in_middle(docs_df, recipe)
    assert sorted(examples_df.columns) == sorted({*docs_df.columns, *RESULT_COLUMNS})
    actual = collect_dicts(
        examples_df.withColumn(
            "restored", restore(col("output"), col("form"), recipe.markers)
        )
    )
    assert len(actual) == 2010 and {row["form"] for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    for row in actual:
        assert tuple(row[name] for name in RESULT_COLUMNS) == reference_example(
            row["doc_id"], row["text"] or "", recipe
        )
        assert row["restored"] == (row["text"] or "")


def test_handles_millions_of_units_and_long_whitespace_runs(spark):
    docs_df = spark.sql(
        "VALUES (1, repeat('a ', 6000000)), (2, 'a' || space(2000000)) AS docs (doc_id, text)"
    )
    examples_df = fill_in_middle(docs_df, InfillingConfig(rate_pct=100))
    matches_original = restore(col("output"), col("form")) == col("text")
    assert collect_tuples(examples_df.select("doc_id", "n", matches_original)) == [
        (1, 6_000_001, True),
        (2, 2, True),
    ]


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("ab", "bc", "d"), ("", "b", "c")],
)
def test_rejects_sentinel_tokens_that_can_overlap(no_docs, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(no_docs, InfillingConfig(markers=SentinelTokens(*markers)))


def test_unit_pattern_must_cover_entire_text(spark):
    with pytest.raises(Exception, match="do not cover"):
        fill_in_middle(
            documents(spark, [(1, "two words")]), InfillingConfig(unit=r"\w+")
        ).collect()


def test_plan_has_one_udf_evaluation_and_no_shuffle(odd_docs, no_docs):
    plan = final_plan(fill_in_middle(odd_docs).where("n > 1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert fill_in_middle(no_docs).isEmpty()


def test_corpus_examples_match_reference_sql(spark, corpus_dir, run_sql):
    assert_same_rows(
        infilling_round_trip(spark, corpus_dir),
        run_sql(cross_check.INFILLING_ROUND_TRIP_SQL),
    )
