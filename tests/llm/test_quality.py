"""Tests for the k-NN quality classifier: agreement with a reference implementation and held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from hearthline.llm import quality
from hearthline.llm.corpus import sample_labelled_documents
from hearthline.llm.quality import score_quality, train_quality_model, knn_vote
from hearthline.llm.queries import quality_scores
from tests.builders import frame
from tests.helpers import to_pandas, collect_tuples
from tests.llm.samples import documents, make_random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_blockwise_knn_vote_matches_full_sort(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_CELLS", 1000)
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(50, 8))
    vectors = rng.normal(size=(300, 8))
    labels = rng.integers(0, 2, 300)
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :7]
    expected = np.average(
        labels[nearest],
        weights=np.take_along_axis(queries @ vectors.T, nearest, 1),
        axis=1,
    )
    np.testing.assert_allclose(knn_vote(queries, vectors, labels, 7), expected)


def test_knn_vote_includes_ties_and_ignores_negative_similarities():
    vectors = np.array([[1.0, 0], [0.5, 0], [0.5, 0], [-1, 0]])
    labels = np.array([1.0, 0, 1, 0])
    assert knn_vote(np.array([[1.0, 0], [0, 1]]), vectors, labels, 2).tolist() == [
        0.75,
        0.5,
    ]
    assert knn_vote(np.array([[1.0, 0]]), vectors, labels, 99).tolist() == [0.75]


def test_scores_match_dense_svd_with_brute_force_knn(spark):
    def compute_term_weights(text: str) -> np.ndarray:
        counts = np.zeros(quality.N_TERMS)
        last_position = {}
        for position, word in enumerate(text.split()):
            shape = int(quality._hash_word_shapes(pa.array([word]))[0] % 256)
            distance = min(
                (position - last_position.get(word, position)).bit_length(), 15
            )
            counts[
                [
                    xxh3_64_intdigest(word.encode()) % 224,
                    224 + shape,
                    479 + min(len(word), 16),
                    496 + distance,
                ]
            ] += 1
            last_position[word] = position
        return np.sqrt(counts)

    def normalise_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    rng = Random(1)
    texts = [
        make_random_text(rng, 40, "ba de ki lo " + "BUY! 7 " * (n % 3))
        for n in range(120)
    ]
    labels = np.array([int(n % 3 == 0 or n % 7 == 0) for n in range(80)])
    features = np.array([*map(compute_term_weights, texts)])
    features *= 1 + np.log(81 / (1 + (features[:80] > 0).sum(axis=0)))
    embeddings = (
        np.round(
            normalise_rows(
                features @ np.linalg.svd(normalise_rows(features[:80]))[2][:8].T
            )
            * quality.QUANTISATION_SCALE
        )
        / quality.QUANTISATION_SCALE
    )
    similarities = embeddings @ embeddings[:80].T
    vote_weights = similarities * (
        similarities >= np.sort(similarities, axis=1)[:, [-5]]
    )

    docs = documents(spark, list(enumerate(texts)))
    model = train_quality_model(
        docs,
        frame(spark, LABELS_SCHEMA, list(enumerate(labels.tolist()))),
        dimensions=8,
    )
    actual = np.array(collect_tuples(score_quality(docs, model), "doc_id", "score"))[
        :, 1
    ]
    np.testing.assert_allclose(
        actual, vote_weights @ labels / vote_weights.sum(axis=1), atol=1e-3
    )


def test_held_out_accuracy_is_high_for_each_class(spark, corpus_dir, run_sql):
    scores = to_pandas(quality_scores(spark, corpus_dir))
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(to_pandas(run_sql("FROM labels")))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    labels = frame(
        spark, LABELS_SCHEMA, [(n, [0, 1, None, 7][n % 4]) for n in range(400)]
    )
    sample, repartitioned_sample = (
        collect_tuples(sample_labelled_documents(df, labels, "quality", 20))
        for df in (docs, docs.repartition(3))
    )
    assert (
        len(sample) == 20
        and sample == repartitioned_sample
        and {label for *_, label in sample} == {0, 1}
    )


def test_scores_all_edge_case_rows_and_assigns_mean_label_to_blank_texts(
    spark, odd_docs
):
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (4, 1), (5, 1), (5, 0), (6, 1), (None, 0), (3, None)],
    )
    scored = score_quality(odd_docs, train_quality_model(odd_docs, labels))
    assert sorted(scored.columns) == sorted(odd_docs.columns)
    scores = collect_tuples(scored, "doc_id", "score")
    assert len(scores) == 10 and scores[1:7] == [
        (1, 0.75),
        (2, 0.75),
        (3, 0.75),
        (4, 1),
        (5, 1),
        (5, 1),
    ]


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, "some text")], [(0.5,)])])
def test_score_defaults_to_half_without_labels(spark, rows, expected):
    docs = documents(spark, rows)
    assert (
        collect_tuples(
            score_quality(
                docs, train_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
            ),
            "score",
        )
        == expected
    )
