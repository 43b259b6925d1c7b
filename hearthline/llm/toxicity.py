"""Toxicity scoring with a classifier chain (Read et al.): one logistic regression per category, in a fixed order.

Each model's features are a text's discriminative words and stems, plus the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities, because in-sample predictions would
be over-optimistic and later classifiers would give them too much weight.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr, xxhash64

from hearthline.llm.corpus import sample_labelled_documents
from hearthline.llm.logistic import SparseRows, fit_logistic, sigmoid
from hearthline.llm.words import (
    to_list_array,
    tokenize_letters,
    iter_text_chunks,
    with_text_columns,
)
from hearthline.sources.scratch import materialize, scratch_scope

# Word prefixes of these lengths are used as stems to match inflected forms.
STEM_LENGTHS = (4, 6)

# A term is discriminative if its document frequency in a category is this many standard deviations above chance
# and it multiplies the category's odds by this ratio. This excludes words that only identify the language.
MIN_Z_SCORE = 4.0
MIN_ODDS_RATIO = 4.0

# Feature scale for the intercept and preceding categories, comparable to that of a reliable term.
CHAIN_SCALE = 3.0

# Length normalisation: term counts are divided by the square root of this value plus the word count.
LENGTH_PRIOR = 100

# Default limit on a sample's (discriminative term, text) pairs. Every ``BYTES_PER_COUNT`` term bytes add one pair.
MAX_COUNTS = 2_000_000
BYTES_PER_COUNT = 24

FOLDS = 4
CLUSTER_STEPS = 20


class ToxicityChain(NamedTuple):
    """A fitted chain. ``weights[i]`` holds the term weights, the intercept, then a weight per preceding category."""

    categories: tuple[str, ...]
    terms: pa.Array
    weights: tuple[np.ndarray, ...]


class TrainingSet(NamedTuple):
    """Training data: per-text ``counts`` of ``terms``, a row of binary ``targets`` per category, and text hashes."""

    terms: pa.Array
    counts: SparseRows
    targets: np.ndarray
    hashes: np.ndarray


def train_toxicity_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 40_000,
    max_counts: int = MAX_COUNTS,
    n_clusters: int = 3,
) -> ToxicityChain:
    """Train a classifier chain on a sample of documents that have only a binary ``toxic`` label.

    ``max_rows`` and ``max_counts`` limit the sample size; see ``build_training_set``. Toxic texts are clustered by
    their discriminative terms into the categories ``kind_1``, ``kind_2`` ..., largest first. The last category is
    ``toxic``. Use ``fit_chain`` instead if the labels already have categories.
    """
    dataset = build_training_set(
        sample_labelled_documents(docs_df, labels_df, "toxic", max_rows),
        ["toxic"],
        max_counts,
    )
    is_toxic = dataset.targets[0] == 1
    cluster_targets = np.zeros((n_clusters, len(is_toxic)))
    cluster_targets[
        cluster_rows(dataset.counts.where(is_toxic), n_clusters), is_toxic
    ] = 1
    categories = [*(f"kind_{i}" for i in range(1, n_clusters + 1)), "toxic"]
    return _fit_chain_classifiers(
        dataset._replace(targets=np.vstack([cluster_targets, dataset.targets])),
        categories,
    )


def fit_chain(
    sample_df: DataFrame, categories: Sequence[str], max_counts: int = MAX_COUNTS
) -> ToxicityChain:
    """Fit a chain on a bounded sample with ``text`` and a 0/1 column per category. See ``build_training_set``."""
    return _fit_chain_classifiers(
        build_training_set(sample_df, categories, max_counts), categories
    )


def build_training_set(
    sample_df: DataFrame, categories: Sequence[str], max_counts: int = MAX_COUNTS
) -> TrainingSet:
    """Select all discriminative terms in a sample and count them in each full text.

    Rows with a null label are dropped. Texts are deduplicated, keeping the maximum of each label, so duplicates
    neither make ordinary words look discriminative nor leak across folds. If very long texts produce more than
    ``max_counts`` (term, text) pairs, the sample is repeatedly halved by hash until it fits. This bounds
    training memory and model size without dropping terms from any sampled text.
    """
    max_labels = array(
        *(F.max(col(category).cast("double")) for category in categories)
    ).alias("marks")
    deduplicated_df = (
        sample_df.dropna(subset=list(categories)).groupBy("text").agg(max_labels)
    )
    size_expr = f"zeroifnull(sum(holders + octet_length(term) / {BYTES_PER_COUNT}))"
    feature_types = {"at": "array<int>", "value": "array<double>"}
    with scratch_scope(sample_df.sparkSession):
        hashed_df = materialize(deduplicated_df.withColumn("hash", xxhash64("text")))
        for n_halvings in count():
            subsample_df = hashed_df.where(
                col("hash") / 2.0**64 + 0.5 <= 0.5**n_halvings
            )
            terms_df = materialize(
                _select_discriminative_terms(subsample_df, len(categories))
            )
            if terms_df.selectExpr(size_expr).first()[0] <= max_counts:
                break
        terms = (
            terms_df.select("term").toArrow().sort_by("term")["term"].combine_chunks()
        )
        features_df = with_text_columns(
            subsample_df, partial(_extract_feature_arrays, terms=terms), feature_types
        )
        table = features_df.drop("text").toArrow().sort_by("hash")
    term_idx, values, targets = (
        pc.list_flatten(table[name]).to_numpy() for name in [*feature_types, "marks"]
    )
    counts = SparseRows(
        pc.list_parent_indices(table["at"]).to_numpy(),
        term_idx,
        values,
        (len(table), len(terms)),
    )
    return TrainingSet(
        terms, counts, targets.reshape(-1, len(categories)).T, table["hash"].to_numpy()
    )


def cluster_rows(matrix: SparseRows, n_clusters: int) -> np.ndarray:
    """Return each row's spherical k-means cluster, numbered by descending size. Identical rows share one cluster.

    The first centroid is the row most similar to the mean. Each later one is the most representative row
    that is dissimilar to the centroids already chosen.
    """
    if not len(matrix.values):
        return np.zeros(matrix.shape[0], int)
    unit_rows = matrix._replace(
        values=matrix.values
        / np.sqrt(np.bincount(matrix.rows, matrix.values**2))[matrix.rows]
    )

    def cosine_to_centroid(member_mask: np.ndarray) -> np.ndarray:
        centroid = unit_rows.column_sums(member_mask.astype(float))
        return unit_rows.times(centroid / (np.linalg.norm(centroid) or 1)).round(9)

    row_idx = np.arange(matrix.shape[0])
    cosines = np.zeros((n_clusters, matrix.shape[0]))
    cosine_to_mean = cosine_to_centroid(row_idx >= 0)
    for cluster in range(n_clusters):
        cosines[cluster] = cosine_to_centroid(
            row_idx == (cosine_to_mean * (1 - cosines.max(axis=0)) ** 2).argmax()
        )
    for _ in range(CLUSTER_STEPS):
        assignments = cosines.argmax(axis=0)
        cosines = np.array(
            [
                cosine_to_centroid(assignments == cluster)
                for cluster in range(n_clusters)
            ]
        )
    return np.argsort(
        np.argsort(-np.bincount(assignments, minlength=n_clusters), kind="stable")
    )[assignments]


def _fit_chain_classifiers(
    dataset: TrainingSet, categories: Sequence[str]
) -> ToxicityChain:
    features = dataset.counts.with_column(np.ones(len(dataset.hashes)))
    weights = []
    for target in dataset.targets:
        weights.append(_fit_classifier(features, target, len(dataset.terms)))
        if len(weights) < len(categories):
            features = features.with_column(
                predict_out_of_fold(
                    features, target, dataset.hashes % FOLDS, len(dataset.terms)
                )
            )
    return ToxicityChain(tuple(categories), dataset.terms, tuple(weights))


def predict_out_of_fold(
    features: SparseRows, target: np.ndarray, fold_ids: np.ndarray, n_terms: int
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    probabilities = np.empty(len(target))
    for holdout_mask in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        weights = _fit_classifier(
            features.where(~holdout_mask), target[~holdout_mask], n_terms
        )
        probabilities[holdout_mask] = sigmoid(
            features.where(holdout_mask).times(weights)
        )
    return probabilities


def score_toxicity(docs_df: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a ``p_<category>`` probability column for each category in the chain.

    Texts with no discriminative terms, including null and empty ones, get the baseline set by the intercepts.
    A chain trained on no documents always predicts 0.5, which counts as non-toxic. Duplicate rows get the
    same probabilities. Time and memory use are linear in text length.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (chain.terms, chain.weights)
    )

    def predict_proba(texts: pa.Array) -> list[np.ndarray]:
        terms, chain_weights = model_broadcast.value
        features = _extract_features(texts, terms)
        columns = [np.ones(len(texts))]
        for weights in chain_weights:
            features = features.with_column(columns[-1])
            columns.append(sigmoid(features.times(weights)))
        return columns[1:]

    return with_text_columns(
        docs_df,
        predict_proba,
        {f"p_{category}": "double" for category in chain.categories},
    )


def _z_score(pos_freq, doc_freq, prior: float):
    """Return the z-score of a term's positive document count against the class prior. Accepts columns or arrays."""
    return (pos_freq - doc_freq * prior) / (doc_freq * prior * (1 - prior) + 0.1) ** 0.5


def _odds_ratio(pos_freq, doc_freq, prior: float):
    """Return the positive-class odds given a term over the prior odds, smoothed with one average pseudo-document."""
    return (pos_freq + prior) / (doc_freq - pos_freq + 1 - prior) * (1 - prior) / prior


def _is_discriminative(pos_freq, doc_freq, prior: float):
    return (_z_score(pos_freq, doc_freq, prior) >= MIN_Z_SCORE) & (
        _odds_ratio(pos_freq, doc_freq, prior) >= MIN_ODDS_RATIO
    )


def _fit_classifier(
    features: SparseRows, target: np.ndarray, n_terms: int
) -> np.ndarray:
    """Fit one classifier, selecting terms from these rows only to avoid label leakage from other folds.

    Terms are scaled by their log odds ratio (Wang and Manning), so the L2 penalty shrinks rare but reliable ones less.
    """
    doc_freq = features.holders(np.ones(len(target)))
    pos_freq = features.holders(target)
    prior = (target.sum() + 0.5) / (len(target) + 1)
    scale = np.log(_odds_ratio(pos_freq, doc_freq, prior)) * _is_discriminative(
        pos_freq, doc_freq, prior
    )
    scale[n_terms:] = CHAIN_SCALE
    return scale * fit_logistic(features.scaled(scale), target)


def _select_discriminative_terms(df: DataFrame, n_categories: int) -> DataFrame:
    """Return each ``term`` that is discriminative for any category, with its document frequency (``holders``)."""
    category_ids = range(n_categories)
    priors = df.agg(
        *(
            expr(f"(count_if(marks[{i}] = 1) + 0.5D) / (count(*) + 1)")
            for i in category_ids
        )
    ).first()
    count_cols = ["holders", *(f"hits_{i}" for i in category_ids)]
    schema = ", ".join(["term string", *(f"{name} double" for name in count_cols)])
    partial_counts_df = df.mapInArrow(
        partial(_count_document_frequencies, names=count_cols), schema
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    category_stats = [
        (col(f"hits_{i}"), col("holders"), priors[i]) for i in category_ids
    ]
    any_discriminative = array_contains(
        array(*(_is_discriminative(*stats) for stats in category_stats)), True
    )
    return totals_df.where(any_discriminative).select("term", "holders")


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency within each chunk, overall and per category."""
    for chunk in iter_text_chunks(batches):
        words = tokenize_letters(chunk["text"])
        labels = chunk["marks"].flatten().to_numpy().reshape(len(chunk), -1)
        for form in _expand_word_forms(words.vocabulary):
            encoded = form.dictionary_encode()
            shape = len(chunk), len(encoded.dictionary)
            counts = SparseRows.counting(
                words.owners, encoded.indices.to_numpy()[words.codes], shape
            )
            freqs = [
                np.bincount(counts.columns, mask[counts.rows], shape[1])
                for mask in (np.ones(len(chunk)), *labels.T)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *np.array(freqs, float)], names=["term", *names]
            )


def _expand_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their stems, with each stem suffixed by its stem length."""
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, n), str(n), ""
        )
        for n in STEM_LENGTHS
    )
    return [vocabulary, *stems]


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    words = tokenize_letters(texts)
    term_lookups = (
        pc.index_in(form, terms).fill_null(-1).to_numpy()
        for form in _expand_word_forms(words.vocabulary)
    )
    term_idx = np.array([lookup[words.codes] for lookup in term_lookups])
    form_idx, word_idx = np.nonzero(term_idx >= 0)
    counts = SparseRows.counting(
        words.owners[word_idx], term_idx[form_idx, word_idx], (len(texts), len(terms))
    )
    length_norm = np.sqrt(LENGTH_PRIOR / (LENGTH_PRIOR + np.diff(words.offsets)))
    return counts._replace(values=counts.values * length_norm[counts.rows])


def _extract_feature_arrays(texts: pa.Array, terms: pa.Array) -> list[pa.Array]:
    features = _extract_features(texts, terms)
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return [
        to_list_array(offsets, features.columns.astype(np.int32)),
        to_list_array(offsets, features.values),
    ]
