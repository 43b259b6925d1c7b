"""Test language identification (word to character n-gram backoff) against a reference and on held-out documents."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from hearthline.llm.language import (
    UNSEEN_FREQUENCY,
    identify_languages,
    train_language_model,
)
from hearthline.llm.queries import document_languages
from tests.helpers import to_pandas, collect_tuples
from tests.llm.samples import documents, make_random_text

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba dé ki ñu so", "cc": "ша ки ba lo 東"}


def features(word: str, width: int) -> list[str]:
    padded = f" {word} "
    ngrams = (padded[start : start + width] for start in range(len(padded) - width + 1))
    return [ngram for ngram in ngrams if ngram != " "] if width else [word]


def reference_prediction(text: str, training_rows: list[tuple]) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, lang in training_rows:
        for word in training_text.split():
            for width in range(5):
                counts[lang, width].update(features(word, width))
    totals = {key: counter.total() for key, counter in counts.items()}

    def compute_log_frequencies(word: str) -> list[float]:
        for width in (0, 4, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, width)
                if any(counts[lang, width][f] for lang in SYLLABLES)
            ]:
                frequencies = (
                    [
                        counts[lang, width][f] / totals[lang, width]
                        for f in known_features
                    ]
                    for lang in SYLLABLES
                )
                return [
                    np.mean(
                        [math.log(frequency or UNSEEN_FREQUENCY) for frequency in row]
                    )
                    for row in frequencies
                ]
        return [math.log(UNSEEN_FREQUENCY)] * len(SYLLABLES)

    likelihoods = np.exp(
        np.mean([compute_log_frequencies(word) for word in text.split()], axis=0)
    )
    return list(SYLLABLES)[likelihoods.argmax()], likelihoods.max() / likelihoods.sum()


def test_scores_match_reference_backoff(spark):
    rng = Random(1)
    training_rows = [
        (n, make_random_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    texts = [
        make_random_text(rng, 4, f"{syllables} zz a q")
        for syllables in [*SYLLABLES.values()] * 20
    ] + ["zñz", "qqq ki"]
    model = train_language_model(documents(spark, training_rows))
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    for doc_id, lang, score in collect_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    ):
        assert (lang, score) == pytest.approx(
            reference_prediction(texts[doc_id], training_rows)
        )


def test_ties_and_unknown_scripts_default_to_first_language(spark):
    model = train_language_model(
        documents(spark, [(1, "same", "zz"), (2, "same", "mm")])
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "SAME!"), (2, "עברית")]), model
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (1, "mm", 0.5),
        (2, "mm", 0),
    ]


def test_million_character_word_is_processed_in_linear_time(spark):
    model = train_language_model(
        documents(spark, [(1, "東京" * 500_000, "cc"), (2, "bade", "aa")])
    )
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "京東" * 500_000)]), model),
        "lang_pred",
    ) == [("cc",)]


def test_model_retains_all_training_features(spark):
    text = f"{make_random_text(Random(2), 500)} {'lo' * 50_000}"
    model = train_language_model(documents(spark, [(1, text, "aa")]))
    widths = enumerate([0, 4, 3, 2, 1])
    expected = {
        (level, feature)
        for level, width in widths
        for word in text.split()
        for feature in features(word, width)
    }
    assert collect_tuples(model.entries, "level", "feature") == sorted(expected)


def test_word_seen_once_in_twelve_million_contributes_to_language_score(spark):
    common_df = spark.range(12).selectExpr(
        "'zz' AS lang", "repeat('ba ', 1000000) AS text"
    )
    rare_df = documents(
        spark, [(1, "kilo mude", "zz"), (2, "kilos mude", "aa")]
    ).select("lang", "text")
    model = train_language_model(common_df.union(rare_df))
    gains_df = (
        model.entries.where("level = 0")
        .selectExpr("feature", "posexplode(gains)")
        .where("col > 0")
    )
    word_languages = [
        (word, model.languages[lang_index])
        for word, lang_index in collect_tuples(gains_df, "feature", "pos")
    ]
    assert word_languages == [
        ("ba", "zz"),
        ("kilo", "zz"),
        ("kilos", "aa"),
        ("mude", "aa"),
        ("mude", "zz"),
    ]
    (prediction,) = collect_tuples(
        identify_languages(documents(spark, [(1, "kilo")]), model), "lang_pred", "score"
    )
    assert prediction == pytest.approx(("zz", 10 / 11))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "limit", [0, 1500], ids=["everything joined", "common features sent"]
)
def test_predictions_are_independent_of_broadcast_limit(spark, odd_docs, limit):
    rng = Random(3)
    training_rows = [
        (n, make_random_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    model = train_language_model(
        documents(spark, [*training_rows, (7, "tie", "zz"), (8, "tie", "mm")])
    )
    texts = [
        make_random_text(rng, 6, f"{syllables} zz a q")
        for syllables in [*SYLLABLES.values()] * 20
    ]
    texts += ["tie TIE ties", "עברית", "\u0301", "ки東" * 200_000]
    docs_df = odd_docs.unionByName(
        documents(spark, list(enumerate(texts, 100))), allowMissingColumns=True
    )
    broadcast_df = identify_languages(docs_df, model)
    joined_df = identify_languages(docs_df, model, common_bytes=limit)
    assert (
        model.entries.where("level = 0").count() * 24 > limit
        and joined_df.dtypes == broadcast_df.dtypes
    )
    expected, actual = (
        collect_tuples(df, "doc_id", "lang_pred", "score")
        for df in (broadcast_df, joined_df)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-12
    )
    assert {row[1] for row in actual} == {*SYLLABLES, "mm", "und"}


def test_texts_without_letters_are_undetermined(odd_docs):
    predictions_df = identify_languages(odd_docs, train_language_model(odd_docs))
    assert sorted(predictions_df.columns) == sorted(odd_docs.columns)
    rows = collect_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in rows] == [
        "xx",
        "und",
        "und",
        "und",
        "en",
        "en",
        "en",
        "en",
        "und",
        "en",
    ]
    assert all((score == 0) == (lang == "und") for _, lang, score in rows)


def test_all_texts_are_undetermined_without_training_data(odd_docs, no_docs):
    model = train_language_model(no_docs)
    assert set(
        collect_tuples(identify_languages(odd_docs, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(no_docs, model).isEmpty()


def test_accuracy_on_held_out_documents(spark, corpus_dir, run_sql):
    predictions_pdf = to_pandas(document_languages(spark, corpus_dir)).merge(
        to_pandas(run_sql("FROM documents"))
    )
    assert len(predictions_pdf) == 1000 and 150 < predictions_pdf.held_out.sum() < 250
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
