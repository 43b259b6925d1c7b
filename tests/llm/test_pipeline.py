"""Per-stage and end-to-end tests for the corpus pipeline."""

from random import Random

import corpus_pipeline
from hearthline.llm.corpus import read_table
from hearthline.sources.scratch import materialize
from tests.helpers import to_pandas, collect_tuples
from tests.llm.samples import documents, replace_random_words, make_random_text

FOOTER = "bade kilo muna peri sotu bade kilo"


def run_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            stage(spark, docs, "no stage reads this folder")
        )
    return results


def test_stage_outputs_propagate_downstream(spark, odd_docs, no_docs):
    rng = Random(1)
    rows = [
        (
            100 + n,
            f"{make_random_text(rng, 80)}\n{FOOTER}",
            "aa",
            "web" if n % 6 else "rare",
        )
        for n in range(60)
    ]
    rows += [
        (200, replace_random_words(rng, rows[1][1].split("\n")[0], 1), None, "web"),
        (99, FOOTER, "aa", "web"),
    ]
    docs = odd_docs.where("n_chars < 100").unionByName(
        documents(spark, rows), allowMissingColumns=True
    )
    results = run_stages(spark, docs)
    assert [df.dtypes for df in list(results.values())[:-1]] == [no_docs.dtypes] * 4
    lang_filtered, line_deduped, near_deduped, mixed, encoded = (
        to_pandas(df.where("doc_id > 0")) for df in results.values()
    )

    assert (
        set(lang_filtered.doc_id) == {4, 5, *(row[0] for row in rows)}
        and lang_filtered.lang.notna().all()
    )
    assert list(line_deduped.doc_id[line_deduped.text.str.contains(FOOTER)]) == [159]
    assert (
        set(lang_filtered.doc_id) - set(line_deduped.doc_id) == {99}
        and (line_deduped.n_chars == line_deduped.text.str.len()).all()
    )
    assert set(line_deduped.doc_id) - set(near_deduped.doc_id) == {200}
    counts_before = near_deduped.source.value_counts()
    counts_after = mixed.source.value_counts()
    assert (
        counts_after["web"] < counts_before["web"]
        and counts_after["rare"] > counts_before["rare"]
    )
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id) and encoded.round_trip.all()


def test_every_stage_handles_edge_case_rows_and_long_text(spark, odd_docs):
    results = {
        name: stage(spark, odd_docs, "never read")
        for name, stage in corpus_pipeline.STAGES
    }
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    all_ids = [doc_id for (doc_id,) in collect_tuples(odd_docs, "doc_id")]
    assert ids_by_stage["language_id"] == [-(2**63), 4, 5, 5, 6, None]
    assert (
        ids_by_stage["line_dedup"]
        == ids_by_stage["near_dedup"]
        == ids_by_stage["byte_bpe"]
        == all_ids
    )
    # The long text contains nearly all the words, so it exceeds the 80% token budget.
    assert 6 not in ids_by_stage["mix_sources"] and {4, 5, None} <= set(
        ids_by_stage["mix_sources"]
    )
    assert set(collect_tuples(results["byte_bpe"], "round_trip")) == {(True,)}


def test_language_filter_keeps_corpus_without_language_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert corpus_pipeline.keep_known_languages(spark, docs, "never read").count() == 2


def test_every_stage_handles_empty_input(spark, no_docs):
    assert all(df.isEmpty() for df in run_stages(spark, no_docs).values())


def test_end_to_end_run_yields_unique_token_sequence_per_document(spark, corpus_dir):
    encoded = to_pandas(corpus_pipeline.run(spark, corpus_dir)).drop_duplicates(
        "doc_id"
    )
    assert 0.6 < len(encoded) / read_table(spark, corpus_dir, "documents").count() < 0.8
    assert (
        encoded.round_trip.all() and not encoded.token_ids.map(tuple).duplicated().any()
    )
