"""Word-based language identification with backoff to character n-grams (Jauhiainen et al.'s HeLI method).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored
by the mean over its longest known n-grams. A word or n-gram unseen in a language gets a frequency below all
observed ones. A text's score is the mean over its words, which are its lower-cased runs of letters.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from hearthline.functions.text import text_array
from hearthline.llm.corpus import hint_hash_join_if_small, materialize_and_clean_up
from hearthline.llm.language_gains import MAX_NGRAM_LENGTH, compute_text_gains
from hearthline.llm.words import (
    character_ngrams,
    tokenize_letters,
    iter_chunk_slices,
    iter_text_chunks,
)
from hearthline.operators.keys import lookup_join
from hearthline.sources.scratch import materialize

UNDETERMINED = "und"

# Unseen features get this relative frequency, or the frequency of this count in the largest language if that
# is lower. A single occurrence therefore counts as evidence for its language, regardless of corpus size.
UNSEEN_FREQUENCY, UNSEEN_COUNT = 1e-7, 0.1

# Gains are fixed-point integers with this many units per nat. Sums are exact, so ties do not depend on the query plan.
GAIN_SCALE = 2**24

# Broadcast size limit, applied separately to the most frequent words and the most frequent n-grams.
MAX_BROADCAST_BYTES = 4 * 2**20

COUNT_SCHEMA = "lang int, feature string, n bigint, level bigint"


class LanguageModel(NamedTuple):
    """The languages in alphabetical order, and ``entries`` for all features seen in any of them.

    An entry has a ``feature``, its count ``n``, and ``gains``: per language, its log frequency minus that of an
    unseen feature. Its ``level`` is 0 for a word, 1 for the longest n-grams, and increases as they get shorter.
    """

    languages: list[str]
    entries: DataFrame


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count the words and n-grams of all documents with a non-null ``lang``. The model is stored in scratch space.

    Duplicate rows are counted each time they occur. A language whose texts contain no words is omitted.
    """
    labels = sorted(
        lang for (lang,) in docs.select("lang").dropna().distinct().collect()
    )
    lang_index = (array_position(text_array(labels), col("lang")) - 1).cast("int")
    labelled = docs.dropna(subset=["lang", "text"]).select(
        lang_index.alias("lang"), "text"
    )
    feature_counts = materialize_and_clean_up(
        docs.sparkSession, partial(_count_features, labelled, len(labels))
    )

    by_language = (
        feature_counts.select("level", posexplode("counts"))
        .groupBy("level", "pos")
        .sum("col")
    )
    totals = np.zeros((MAX_NGRAM_LENGTH + 1, len(labels)))
    for level, lang, total in by_language.collect():
        totals[level, lang] = total
    unseen_freqs = np.minimum(
        UNSEEN_FREQUENCY, UNSEEN_COUNT / totals.max(axis=1, initial=1)
    )

    def build_gain_expr(lang: int) -> str:
        unseen_counts = ", ".join(
            f"{count}D" for count in totals[:, lang] * unseen_freqs
        )
        ratio = f"try_divide(counts[{lang}], array({unseen_counts})[int(level)])"
        return f"bigint(zeroifnull(rint(ln({ratio}) * {GAIN_SCALE})))"

    trained_langs = np.flatnonzero(totals[0])
    exprs = [
        "aggregate(counts, 0L, (a, b) -> a + b) AS n",
        f"array({', '.join(map(build_gain_expr, trained_langs))}) AS gains",
    ]
    return LanguageModel(
        [labels[lang] for lang in trained_langs],
        feature_counts.selectExpr("level", "feature", *exprs),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, common_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the most likely language and its probability for the text's average word.

    Ties are broken alphabetically, and a text with no known features gets the first language with score 0.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Duplicate rows get the same result, and a very long text takes time and memory proportional to its
    length. ``common_bytes`` limits the broadcast size and does not affect the results.
    """
    defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
    if not model.languages:
        return docs.drop(*defaults).withColumns(defaults)
    keys = [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]
    predictions = materialize_and_clean_up(
        docs.sparkSession,
        partial(_predict_languages, docs.select(*keys, "text"), model, common_bytes),
    )
    rows = docs.drop(*defaults).select(*keys, struct("*").alias("row"))
    joined = lookup_join(
        rows, hint_hash_join_if_small(predictions), ["id_hash", "text_hash"]
    )
    return joined.select(
        "row.*",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def _predict_languages(
    texts: DataFrame, model: LanguageModel, common_bytes: int
) -> DataFrame:
    text_gains = compute_text_gains(
        texts, model.entries, len(model.languages), common_bytes
    )
    language = element_at(
        text_array(model.languages), expr("int(array_position(gains, best))")
    )
    normalizer = f"aggregate(gains, 0D, (so_far, gain) -> so_far + exp((gain - best) / (n_words * {GAIN_SCALE})))"
    prediction_cols = [
        language.alias("lang_pred"),
        expr(f"IF(best > 0, 1 / {normalizer}, 0) AS score"),
    ]
    return (
        text_gains.withColumn("best", array_max("gains"))
        .select("id_hash", "text_hash", *prediction_cols)
        .distinct()
    )


def _count_features(labelled: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per ``level`` and ``feature`` with its per-language ``counts``."""
    sums = ", ".join(f"sum(IF(lang = {lang}, n, 0))" for lang in range(n_languages))
    counts = expr(f"array({sums})::array<bigint> AS counts")
    words = materialize(
        labelled.mapInArrow(_count_words, COUNT_SCHEMA)
        .groupBy("level", "feature")
        .agg(counts)
    )
    word_counts = words.selectExpr("posexplode(counts) AS (lang, n)", "feature").where(
        "n > 0"
    )
    return words.union(
        word_counts.mapInArrow(_count_ngrams, COUNT_SCHEMA)
        .groupBy("level", "feature")
        .agg(counts)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batch.sort_by("lang") for batch in batches):
        words = tokenize_letters(chunk["text"])
        languages = chunk["lang"].to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            languages[words.owners] << 32 | words.codes, return_counts=True
        )
        columns = [
            (pairs >> 32).astype(np.int32),
            words.vocabulary.take(pairs & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(
            [*columns, np.zeros_like(counts)], names=["lang", "feature", "n", "level"]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derive n-gram counts from word counts. The space unigram is skipped because it carries no information."""
    for words in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["feature"])
    ):
        for level in range(1, MAX_NGRAM_LENGTH + 1):
            word_indices, features = character_ngrams(
                words["feature"], MAX_NGRAM_LENGTH + 1 - level
            )
            ngrams = pa.table(
                words.drop_columns("feature")
                .take(word_indices)
                .append_column("feature", features)
            )
            groups = ngrams.filter(pc.not_equal(features, " ")).group_by(
                ["lang", "feature"], use_threads=False
            )
            counts = groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            yield from counts.append_column(
                "level", pa.repeat(level, len(counts))
            ).to_batches()
