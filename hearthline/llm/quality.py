"""A k-nearest-neighbours document quality classifier based on latent semantic analysis (LSA).

Each text is represented as a bag of hashed terms: words, word shapes, word lengths and recurrence
distances, since spam, menus and filler differ from prose in form more than in topic.
The embedding space is spanned by the top singular vectors of the labelled documents' TF-IDF matrix.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthline.llm.corpus import sample_labelled_documents
from hearthline.llm.words import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    to_utf8_buffers,
    mix64,
    tokenize_whitespace,
    with_text_columns,
)

# Number of buckets per feature group: words, shapes, lengths and recurrence distances.
WORD_TERMS = 224
SHAPE_TERMS = 256
LENGTH_TERMS = 16
RECURRENCE_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + RECURRENCE_TERMS

# Unit vectors are quantised to multiples of 1 / QUANTISATION_SCALE. This makes their dot products exact
# in float32, so ties and scores do not depend on how texts are batched.
QUANTISATION_SCALE = 2**11

# Approximate number of cells per block of the cosine similarity matrix.
BLOCK_CELLS = 2**21


class QualityModel(NamedTuple):
    """The ``projection`` from term weights to embeddings, with the embedded training ``vectors`` and their ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 16_384,
    dimensions: int = 32,
) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, which also caps the model size. See ``sample_labelled_documents``."""
    sample = sample_labelled_documents(docs, labels, label, max_rows)
    table = (
        with_text_columns(sample, _term_lists, {"terms": "array<float>"})
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    weights = pc.list_flatten(table["terms"]).to_numpy().reshape(-1, N_TERMS)

    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalise_rows(weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
    )
    return QualityModel(
        projection, _embed(weights, projection), table[label].to_numpy().astype(float)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 5
) -> DataFrame:
    """Add ``score``: the mean label of each text's nearest neighbours, weighted by cosine similarity.

    The search is brute force over all labelled vectors. Ties with the k-th neighbour are included,
    and only positive similarities count. A text with no such neighbours, such as a null or empty one, gets the
    mean of all labels, or 0.5 if there are none, so callers should filter out blank texts separately. Time and
    memory grow linearly with text length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, vectors, labels = broadcast_model.value
        return [
            knn_vote(
                _embed(term_weights(texts), projection), vectors, labels, neighbours
            )
        ]

    return with_text_columns(docs, score_batch, {"score": "double"})


def knn_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each query's nearest neighbours."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = max(len(labels) - neighbours, 0)
    block_rows = max(BLOCK_CELLS // len(labels), 1)
    for start in range(0, len(queries), block_rows):
        similarities = queries[start : start + block_rows] @ vectors.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], QUANTISATION_SCALE**-2
        )
        rows, columns = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(labels)
        )
        weights = similarities[rows, columns].astype(float)
        label_sums, weight_sums = (
            np.bincount(rows, votes, len(similarities))
            for votes in (weights * labels[columns], weights)
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + block_rows],
            where=weight_sums > 0,
        )
    return scores


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term count, so that frequent terms do not dominate."""
    words = tokenize_whitespace(texts)
    length_buckets = (
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), LENGTH_TERMS) - 1
    )
    feature_groups = [
        (
            WORD_TERMS,
            (hash_strings(words.vocabulary) % WORD_TERMS).astype(np.int64)[words.codes],
        ),
        (
            SHAPE_TERMS,
            (_hash_word_shapes(words.vocabulary) % SHAPE_TERMS).astype(np.int64)[
                words.codes
            ],
        ),
        (LENGTH_TERMS, length_buckets[words.codes]),
        (
            RECURRENCE_TERMS,
            np.minimum(_bucket_recurrence_distances(words), RECURRENCE_TERMS - 1),
        ),
    ]
    text_indices = words.owners
    counts = [
        np.bincount(text_indices * n + terms, minlength=len(texts) * n).reshape(-1, n)
        for n, terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the classes of each word's first, middle and last bytes: letter, uppercase letter, digit or specific symbol."""
    byte_class = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        byte_class[ord(first) : ord(last) + 1] = ord(first)
    byte_class[128:] = ord("a")
    data, offsets = to_utf8_buffers(vocabulary)
    starts, ends = offsets[:-1], offsets[1:] - 1
    return mix64(
        byte_class[data[starts]] << 16
        | byte_class[data[(starts + ends + 1) // 2]] << 8
        | byte_class[data[ends]]
    )


def _bucket_recurrence_distances(words: TokenizedTexts) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text, or 0 if there is none."""
    order = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
        & 0xFFFFFFFF
    )
    is_repeat = (np.diff(words.codes[order]) == 0) & (np.diff(words.owners[order]) == 0)
    distances = np.zeros(len(order))
    distances[order[1:][is_repeat]] = np.diff(order)[is_repeat]
    return np.frexp(distances)[1]


def _term_lists(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(np.arange(len(texts) + 1) * N_TERMS, term_weights(texts).ravel())
    ]


def _embed(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_normalise_rows(weights @ projection) * QUANTISATION_SCALE)
        / QUANTISATION_SCALE
    ).astype(np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
