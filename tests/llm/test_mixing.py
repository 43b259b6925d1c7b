"""Tests for temperature-based source mixing: the exponent solver, token budgets and block permutations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthline.llm.mixing import (
    MixtureConfig,
    draw_mixture,
    mix_documents,
    solve_temperature,
)
from hearthline.llm.queries import temperature_mixture
from tests.builders import frame
from tests.helpers import to_pandas, assert_same_rows, collect_tuples
from tests.llm.samples import documents

SIZES = np.array([100.0, 2000.0, 90_000.0])
SOURCES = np.array([3, 1, 1])


def weights(config: MixtureConfig) -> np.ndarray:
    solution = solve_temperature(SIZES, SOURCES, config)
    return np.repeat(SIZES**solution.exponent / solution.normaliser, SOURCES)


@pytest.mark.parametrize("target", [0.3, 0.8, 1.0])
def test_exponent_achieves_target_entropy(target):
    shares = weights(MixtureConfig(target_entropy=target, max_epochs=1e9))
    assert shares.sum() == pytest.approx(1)
    assert -shares @ np.log(shares) / np.log(5) == pytest.approx(target)


def test_max_epochs_takes_precedence_over_entropy_and_budget():
    shares = weights(
        MixtureConfig(budget_share=1.0, target_entropy=1.0, max_epochs=3.0)
    )
    assert shares[0] * (SIZES @ SOURCES) / 100 == pytest.approx(3)
    capped = solve_temperature(
        SIZES, SOURCES, MixtureConfig(budget_share=9.0, max_epochs=2.0)
    )
    assert (capped.exponent, capped.budget) == (pytest.approx(1), 2 * SIZES @ SOURCES)


def test_shares_are_unchanged_when_entropy_already_exceeds_target():
    assert (
        solve_temperature(SIZES, SOURCES, MixtureConfig(target_entropy=0.01)).exponent
        == 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_each_source_fills_its_budget_with_full_epochs_and_blocks(spark):
    rng = Random(2)
    sources = ["hot"] * 1500 + ["middle"] * 300 + [None] * 100
    docs = documents(
        spark,
        [
            (n, "w " * rng.randint(1, 40), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    config = MixtureConfig(budget_share=0.7, target_entropy=0.97, block_tokens=100)
    mixture = draw_mixture(docs, config)
    sampled, corpus = (
        to_pandas(df).fillna({"source": "none"}) for df in (mixture, docs)
    )

    for source, group in sampled.groupby("source"):
        budget = group.weight.iloc[0] * 0.7 * corpus.n_chars.sum() / 2
        assert budget - 41 < group.n_tokens.sum() <= budget + 0.5
        assert not group.duplicated(["doc_id", "epoch"]).any()
        assert (
            group.groupby("epoch").size()[:-1] == (corpus.source == source).sum()
        ).all()
        assert group.n_tokens[group.position < 0.5].sum() / budget == pytest.approx(
            0.5, abs=0.15
        )
    assert sampled.groupby("source").epoch.max().to_dict() == {
        "hot": 0,
        "middle": 1,
        "none": 3,
    }

    # Excluding gap-filling rows, at most one block is truncated, and each epoch has its own block order.
    assert sampled[sampled.fills_gap].groupby("source").n_tokens.sum().max() < 40
    blocks = (
        sampled.query("source == 'none' & ~fills_gap")
        .groupby(["epoch", "block"])
        .position.agg(["size", "first"])
    )
    assert (blocks["size"][3] < blocks["size"][0][blocks["size"][3].index]).sum() <= 1
    assert list(blocks["first"][0].argsort()) != list(blocks["first"][1].argsort())

    assert_same_rows(draw_mixture(docs.repartition(3), config), mixture)
    assert collect_tuples(
        draw_mixture(docs, config._replace(seed=1)), "doc_id"
    ) != collect_tuples(mixture, "doc_id")


def test_sample_matches_sequential_scan_of_permutations(spark):
    rng = Random(3)
    token_counts = {n: int(rng.paretovariate(0.9)) for n in range(900)}
    docs = frame(
        spark,
        "doc_id bigint, source string, n bigint",
        [(n, f"s{n**2 % 16}", token_counts[n]) for n in token_counts],
    )
    config = MixtureConfig(
        budget_share=0.9, target_entropy=1.0, max_epochs=99.0, block_tokens=200
    )
    totals = dict(collect_tuples(docs.groupBy("source").sum("n")))
    budget = round(0.9 * sum(totals.values()) / len(totals))
    expected = []
    for source, total in totals.items():
        epochs_df = docs.where(col("source") == source).selectExpr(
            "doc_id",
            f"explode(sequence(0, {(budget - 1) // total})) AS epoch",
            f"pmod(xxhash64(0, doc_id), {-(-total // 200)}) AS block",
        )
        remaining_budget = budget
        for epoch, *_, doc_id in collect_tuples(
            epochs_df.selectExpr(
                "epoch", f"xxhash64(0, '{source}', epoch, block)", "doc_id"
            )
        ):
            if token_counts[doc_id] <= remaining_budget:
                expected.append((doc_id, epoch))
                remaining_budget -= token_counts[doc_id]
    assert collect_tuples(
        draw_mixture(docs, config, tokens="n"), "doc_id", "epoch"
    ) == sorted(expected)


def test_document_exceeding_budget_does_not_starve_its_source(spark):
    rows = [(n, "w " * 100, "en", "mixed" if n < 200 else "plain") for n in range(1400)]
    mixture = draw_mixture(
        documents(spark, [*rows, (5000, "w " * 100_000, "en", "mixed")])
    )
    assert collect_tuples(mixture.groupBy("source").sum("n_tokens")) == [
        ("mixed", 20_000),
        ("plain", 96_000),
    ]


def test_edge_case_rows_are_sampled_with_all_columns(odd_docs):
    upsampled_df = mix_documents(
        odd_docs, MixtureConfig(budget_share=2.0, target_entropy=0.0)
    )
    assert_same_rows(upsampled_df, odd_docs.union(odd_docs))


def test_uses_precomputed_token_counts_and_skips_sources_without_tokens(spark, no_docs):
    docs = documents(spark, [(1, "a b", "en", "web"), (2, None, "en", "void")])
    docs = docs.selectExpr("*", "nullif(n_chars, 0) AS n")
    assert collect_tuples(
        draw_mixture(docs, MixtureConfig(budget_share=1.0), tokens="n"),
        "doc_id",
        "n_tokens",
    ) == [(1, 3)]
    assert mix_documents(no_docs).isEmpty()


def test_corpus_mixture_contains_about_80_percent_of_tokens(spark, corpus_dir, run_sql):
    total_tokens = sum(
        len(text.split())
        for text in run_sql("SELECT text FROM documents")["text"].to_pylist()
    )
    assert (
        0.75
        < to_pandas(temperature_mixture(spark, corpus_dir)).n_tokens.sum()
        / total_tokens
        <= 0.8
    )
