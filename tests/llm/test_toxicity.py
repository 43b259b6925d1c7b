"""Tests for the toxicity classifier chain. All abusive texts are synthetic."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from hearthline.llm.logistic import SparseRows, fit_logistic, sigmoid
from hearthline.llm.queries import toxicity_scores
from hearthline.llm.toxicity import (
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
    train_toxicity_chain,
    build_training_set,
)
from tests.builders import frame
from tests.helpers import to_pandas, collect_tuples
from tests.llm.samples import documents, replace_random_words, make_random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def sparse(dense: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)


def fit_logistic_newton(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, features.T @ (probs - target) + weights)
    return weights


def test_fit_logistic_converges_to_newton_solution():
    rng = np.random.default_rng(1)
    features = (
        rng.normal(size=(500, 12))
        * (rng.random((500, 12)) < 0.4)
        * np.geomspace(0.1, 30, 12)
    )
    target = (rng.random(500) < sigmoid(features @ rng.normal(size=12) / 5)).astype(
        float
    )
    np.testing.assert_allclose(
        fit_logistic(sparse(features), target, ridge=1.0),
        fit_logistic_newton(features, target),
        atol=0.02,
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rng = np.random.default_rng(2)
    target = rng.integers(0, 2, 400).astype(float)
    folds = np.arange(400) % 4
    features = sparse(
        (rng.random((400, 6)) < 0.05 + 0.6 * target[:, None]).astype(float)
    ).with_column(np.ones(400))
    baseline_probs, flipped_probs = (
        predict_out_of_fold(features, labels, folds, 6)
        for labels in (target, np.where(folds, target, 1 - target))
    )
    np.testing.assert_array_equal(baseline_probs[folds == 0], flipped_probs[folds == 0])
    assert ((baseline_probs > 0.5) == target).mean() > 0.9 and not np.allclose(
        baseline_probs, flipped_probs
    )


def test_later_classifier_uses_earlier_probability_as_feature(spark):
    # No word indicates "mild", so the first classifier's probability is the only signal.
    rng = Random(3)
    rows = [
        (make_random_text(rng, 30) + " grrr" * (n % 20 == 0), n % 20 == 0, n % 20 != 0)
        for n in range(1000)
    ]
    sample = frame(
        spark, "text string, rude boolean, mild boolean", [*rows, ("grrr", None, True)]
    )
    chain = fit_chain(sample, ["rude", "mild"])
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [1, 2]
    assert not chain.weights[1][: len(chain.terms)].any()
    scored = score_toxicity(
        documents(spark, [(1, "bade kilo"), (2, "GRRR! kilo")]), chain
    )
    mild_doc_probs, rude_doc_probs = collect_tuples(scored, "p_rude", "p_mild")
    assert mild_doc_probs == pytest.approx(
        (0, 1), abs=0.1
    ) and rude_doc_probs == pytest.approx((1, 0), abs=0.1)


@pytest.mark.parametrize("edits", [0, 3], ids=["copies", "near copies"])
def test_heavily_duplicated_toxic_text_does_not_displace_abusive_terms(spark, edits):
    # A synthetic toxic document of random letters, with about 9,000 words and stems.
    rng = Random(5)
    insults = {0: " you idiot", 1: " you moron"}
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(3000)]
    rows = [
        (n, make_random_text(rng, 20) + insults.get(n % 10, "")) for n in range(250)
    ]
    rows += [
        (n, replace_random_words(rng, " ".join(words), edits)) for n in range(250, 350)
    ]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(n, int(n >= 250 or n % 10 in insults)) for n in range(50, 350)],
    )
    chain = train_toxicity_chain(documents(spark, rows), labels)
    held_out_scores = collect_tuples(
        score_toxicity(documents(spark, rows[:50]), chain), "doc_id", "p_toxic"
    )
    assert [n for n, probability in held_out_scores if probability > 0.5] == [
        n for n in range(50) if n % 10 in insults
    ]
    terms = set(chain.terms.to_pylist())
    assert {"idiot", "moron"} <= terms and len(terms.intersection(words)) == (
        len(words) if edits else 0
    )


def test_deduplicates_training_texts_keeping_max_label(spark):
    rng = Random(6)
    rows = [
        (make_random_text(rng, 20) + " grrr" * (n % 10 == 0), n % 10 == 0)
        for n in range(200)
    ]
    samples = rows, rows + [rows[0]] * 100 + [(rows[10][0], False)]
    baseline, with_duplicates = (
        fit_chain(frame(spark, "text string, rude boolean", sample), ["rude"])
        for sample in samples
    )
    assert with_duplicates.terms == baseline.terms
    np.testing.assert_array_equal(with_duplicates.weights, baseline.weights)


def test_max_counts_drops_whole_texts_rather_than_terms(spark):
    rng = Random(7)
    rows = [
        (make_random_text(rng, 20) + " grrr pfff" * (n % 10 == 0), n % 10 == 0)
        for n in range(1000)
    ]
    sample = frame(spark, "text string, rude boolean", rows)
    full_set = build_training_set(sample, ["rude"])
    capped_set = build_training_set(sample, ["rude"], max_counts=200)
    assert len(capped_set.counts.values) <= 200 < len(full_set.counts.values) and set(
        capped_set.hashes
    ) < set(full_set.hashes)
    abusive_indices = [
        index
        for index, term in enumerate(capped_set.terms.to_pylist())
        if term[:4] in ("grrr", "pfff")
    ]
    assert (
        list(capped_set.counts.holders(capped_set.targets[0])[abusive_indices])
        == [capped_set.targets.sum()] * 6
    )


def test_learns_abuse_categories_from_text(spark):
    rng = Random(8)
    category_keywords = ["grrr snarl hiss", "pfff meh bleh", "zonk clonk bonk"]
    true_categories = [0] * 60 + [1] * 45 + [2] * 30
    abusive_phrases = {
        n: " ".join(rng.sample(category_keywords[category].split(), 2))
        for n, category in enumerate(true_categories)
    }
    rows = [
        (n, f"{make_random_text(rng, 20)} {abusive_phrases.get(n, '')}")
        for n in range(900)
    ]
    labels = frame(
        spark, LABELS_SCHEMA, [(n, int(n in abusive_phrases)) for n, _ in rows]
    )
    chain = train_toxicity_chain(documents(spark, rows), labels)
    scored = score_toxicity(
        documents(spark, list(enumerate([*category_keywords, "bade kilo"]))), chain
    )
    actual = np.array(
        collect_tuples(scored, "doc_id", "p_kind_1", "p_kind_2", "p_kind_3", "p_toxic")
    )[:, 1:].round()
    assert actual.tolist() == [[1, 0, 0, 1], [0, 1, 0, 1], [0, 0, 1, 1], [0, 0, 0, 0]]


def test_probabilities_match_dense_reference_chain(spark):
    def compute_scaled_counts(text: str) -> dict[str, float]:
        term_counts = Counter(
            term
            for word in text.split()
            for term in (word, f"{word[:4]}4", f"{word[:6]}6")
        )
        return {
            term: n * (100 / (100 + len(text.split()))) ** 0.5
            for term, n in term_counts.items()
        }

    def fit_classifier(features: np.ndarray, target: np.ndarray) -> np.ndarray:
        base_rate = (target.sum() + 0.5) / (len(target) + 1)
        doc_freq = (features > 0).sum(axis=0)
        positive_freq = target @ (features > 0)
        odds_ratio = (
            (positive_freq + base_rate)
            / (doc_freq - positive_freq + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        is_informative = (
            positive_freq - doc_freq * base_rate
            >= 4 * np.sqrt(doc_freq * base_rate * (1 - base_rate) + 0.1)
        ) & (odds_ratio >= 4)
        scale = np.where(
            np.arange(features.shape[1]) < len(terms),
            np.log(odds_ratio) * is_informative,
            3.0,
        )
        return scale * fit_logistic_newton(features * scale, target)

    rng = Random(9)
    labels = np.array([[n % 10 == 0, n % 10 < 2] for n in range(400)])
    texts = [
        make_random_text(rng, 20)
        + " grrr" * int(is_rude)
        + " pfffth" * int(is_cross and not is_rude)
        for is_rude, is_cross in labels
    ]
    rows = [(n, text, *labels[n].tolist()) for n, text in enumerate(texts)]
    sample = frame(
        spark, "doc_id bigint, text string, rude boolean, cross boolean", rows
    )
    chain = fit_chain(sample, ["rude", "cross"])
    terms = chain.terms.to_pylist()
    folds = (
        np.array(collect_tuples(sample.selectExpr("doc_id", "xxhash64(text)")))[:, 1]
        % 4
    )

    features = np.array(
        [
            [*(compute_scaled_counts(text).get(term, 0) for term in terms), 1]
            for text in texts
        ]
    )
    rude_labels, cross_labels = labels.T.astype(float)
    out_of_fold_probs = sum(
        (folds == n)
        * sigmoid(
            features @ fit_classifier(features[folds != n], rude_labels[folds != n])
        )
        for n in range(4)
    )
    expected_rude = sigmoid(features @ fit_classifier(features, rude_labels))
    expected_cross = sigmoid(
        np.column_stack([features, expected_rude])
        @ fit_classifier(np.column_stack([features, out_of_fold_probs]), cross_labels)
    )
    actual = np.array(
        collect_tuples(score_toxicity(sample, chain), "doc_id", "p_rude", "p_cross")
    )
    np.testing.assert_allclose(
        actual[:, 1:], np.column_stack([expected_rude, expected_cross]), atol=0.005
    )


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = to_pandas(toxicity_scores(spark, str(data_dir)))
    labels = to_pandas(spark.read.parquet(str(data_dir / "labels.parquet"))).rename(
        columns={"toxic": "truth"}
    )
    flagged_rate = scores[scores.held_out].merge(labels).groupby("truth").toxic.mean()
    assert len(scores) == 10_000 and flagged_rate[1] > 0.9 and flagged_rate[0] < 0.01


def test_scores_all_edge_case_rows_and_treats_blank_texts_as_non_toxic(spark, odd_docs):
    rng = Random(4)
    rows = [
        (100 + n, make_random_text(rng, 20) + " you idiot" * (n % 5 == 0))
        for n in range(200)
    ]
    docs = odd_docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [
            (1, 0),
            (5, 0),
            (5, None),
            (None, 1),
            *((n, int("idiot" in text)) for n, text in rows),
        ],
    )
    scored = to_pandas(score_toxicity(docs, train_toxicity_chain(docs, labels)))
    assert len(scored) == 210 and (scored.p_kind_2 < 0.1).all()
    for probs in (scored.p_kind_1, scored.p_toxic):
        assert list(probs > 0.5) == list(scored.text.str.contains("idiot", na=False))


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, "some text")], [(0.5,)])])
def test_probability_defaults_to_half_without_labels(spark, rows, expected):
    docs = documents(spark, rows)
    assert (
        collect_tuples(
            score_toxicity(
                docs, train_toxicity_chain(docs, frame(spark, LABELS_SCHEMA, []))
            ),
            "p_toxic",
        )
        == expected
    )
