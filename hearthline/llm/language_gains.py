"""Sum a language model's gains over the words of each text, using the same query plan for any model size.

The most frequent words and n-grams, up to a fixed byte limit, are broadcast and summed map-side. The remaining
words are looked up in one join with the model. Out-of-vocabulary words are expanded into n-grams, and the
infrequent n-grams need a second join. Texts are never shuffled, and frequent words are never join keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from hearthline.llm.words import (
    to_list_array,
    character_ngrams,
    has_letter,
    tokenize_letters,
    iter_chunk_slices,
    with_text_columns,
)
from hearthline.operators.keys import first_per_key, lookup_join
from hearthline.sources.scratch import materialize

MAX_NGRAM_LENGTH = 4

# Per text or word: the summed gains of its broadcast features, their count, and the remaining features.
SPLIT_COLUMNS = {
    "gains": "array<bigint>",
    "known": "bigint",
    "rest": "array<struct<feature: string, uses: bigint>>",
}
BAG_COLUMNS = SPLIT_COLUMNS | {"n_words": "bigint", "has_letter": "boolean"}

# Identifies an out-of-vocabulary word in a text, along with its number of occurrences there.
UNKNOWN_WORD_KEY = ["bag", "word", "word_uses"]


def compute_text_gains(
    texts: DataFrame, entries: DataFrame, n_languages: int, common_bytes: int
) -> DataFrame:
    """For each row whose ``text`` has a letter, return its other columns, ``n_words`` and the summed word ``gains``."""
    words = entries.where("level = 0")
    ngrams = entries.where("level > 0")
    common_words, common_ngrams = (
        _broadcast_frequent_features(df, n_languages, common_bytes)
        for df in (words, ngrams)
    )
    tokenized = with_text_columns(
        texts, partial(_build_word_bags, common_words), BAG_COLUMNS
    ).where("has_letter")
    bags = materialize(
        tokenized.drop("text", "known", "has_letter").withColumn(
            "bag", monotonically_increasing_id()
        )
    )

    joined = lookup_join(
        bags.select("bag", inline("rest")),
        words.select("feature", "gains"),
        ["feature"],
    )
    rare_words = materialize(
        joined.withColumn("feature", expr("IF(gains IS NULL, feature, NULL)"))
    )
    backoff_gains = _compute_backoff_gains(
        rare_words.where("gains IS NULL"), ngrams, common_ngrams, n_languages
    )
    common_gains = bags.selectExpr("bag", "1L AS uses", "gains")
    terms = common_gains.unionByName(
        rare_words.where("gains IS NOT NULL").drop("feature")
    ).unionByName(backoff_gains)
    return (
        bags.drop("gains", "rest")
        .join(terms.groupBy("bag").agg(_sum_gains(n_languages)), "bag")
        .drop("bag")
    )


def _compute_backoff_gains(
    unknown_words: DataFrame, ngrams: DataFrame, common: Broadcast, n_languages: int
) -> DataFrame:
    """Return each out-of-vocabulary word's ``uses`` and mean ``gains`` over its longest known n-grams."""
    words = unknown_words.selectExpr(
        "bag", "xxhash64(feature) AS word", "uses AS word_uses", "feature"
    )
    columns = dict.fromkeys([*UNKNOWN_WORD_KEY, "level"], "bigint") | SPLIT_COLUMNS
    expanded = materialize(
        words.mapInArrow(
            partial(_expand_to_ngrams, common),
            ", ".join(map(" ".join, columns.items())),
        )
    )
    rare_ngrams = expanded.select(*UNKNOWN_WORD_KEY, "level", inline("rest"))
    matched = lookup_join(
        rare_ngrams, ngrams.drop("n"), ["level", "feature"], "inner"
    ).drop("feature")
    terms = (
        expanded.drop("rest")
        .withColumn("uses", lit(1))
        .unionByName(matched.withColumn("known", col("uses")))
    )
    levels = terms.groupBy(*UNKNOWN_WORD_KEY, "level").agg(
        _sum_gains(n_languages), F.sum("known").alias("known")
    )
    longest = first_per_key(levels.where("known > 0"), UNKNOWN_WORD_KEY, ["level"])
    mean_gains = "transform(gains, gain -> bigint(rint(gain / known))) AS gains"
    return materialize(longest.selectExpr("bag", "word_uses AS uses", mean_gains))


def _sum_gains(n_languages: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(uses * gains[{lang}])' for lang in range(n_languages))}) AS gains"
    )


def _broadcast_frequent_features(
    entries: DataFrame, n_languages: int, max_bytes: int
) -> Broadcast:
    """Broadcast the most frequent entries that fit in ``max_bytes``, as a feature array and gain matrix per level."""
    freq_bin = floor(4 * log2("n"))
    bin_sizes = dict(
        entries.groupBy(freq_bin)
        .agg(F.sum(octet_length("feature") + 4 * (1 + n_languages)))
        .collect()
    )
    top_bins = [
        cutoff
        for cutoff in bin_sizes
        if sum(size for bin_id, size in bin_sizes.items() if bin_id >= cutoff)
        <= max_bytes
    ]
    common = (
        entries.where(freq_bin.isin(top_bins))
        .select("level", "feature", col("gains").cast("array<int>"))
        .toArrow()
    )
    level_tables = (
        common.filter(pc.field("level") == level)
        for level in range(MAX_NGRAM_LENGTH + 1)
    )
    return entries.sparkSession.sparkContext.broadcast(
        [
            (
                table["feature"].combine_chunks(),
                pc.list_flatten(table["gains"]).to_numpy().reshape(-1, n_languages),
            )
            for table in level_tables
        ]
    )


def _build_word_bags(common: Broadcast, texts: pa.Array) -> list:
    words = tokenize_letters(texts)
    split_columns = _split(
        len(texts), words.owners, words.codes, words.vocabulary, *common.value[0]
    )
    return [*split_columns, np.diff(words.offsets), has_letter(texts)]


def _expand_to_ngrams(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per word and level, stopping after the first level at which the word has a broadcast n-gram."""
    for words in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["feature"])
    ):
        for level in range(1, MAX_NGRAM_LENGTH + 1):
            word_indices, ngrams = character_ngrams(
                words["feature"], MAX_NGRAM_LENGTH + 1 - level
            )
            encoded = ngrams.dictionary_encode()
            lookup = common.value[level]
            gains, n_known, remaining = _split(
                len(words),
                word_indices,
                encoded.indices.to_numpy(),
                encoded.dictionary,
                *lookup,
            )
            columns = [
                *words.select(UNKNOWN_WORD_KEY).columns,
                np.full(len(words), level),
                gains,
                n_known,
                remaining,
            ]
            yield pa.record_batch(
                columns, names=[*UNKNOWN_WORD_KEY, "level", *SPLIT_COLUMNS]
            )
            if n_known.all():
                break
            words = words.filter(n_known == 0)


def _split(
    n_rows: int,
    row_indices: np.ndarray,
    codes: np.ndarray,
    features: pa.Array,
    common: pa.Array,
    gains: np.ndarray,
) -> list:
    """Compute ``SPLIT_COLUMNS`` for a batch of texts or words, where row ``row_indices[i]`` has ``features[codes[i]]``."""
    positions = pc.index_in(features, common).fill_null(-1).to_numpy()[codes]
    is_common = positions >= 0
    matched_rows, positions = row_indices[is_common], positions[is_common]
    sums = np.array(
        [np.bincount(matched_rows, gain[positions], n_rows) for gain in gains.T],
        np.int64,
    ).T
    pairs, counts = np.unique(
        row_indices[~is_common] << 32 | codes[~is_common], return_counts=True
    )
    remaining = pa.StructArray.from_arrays(
        [features.take(pairs & 0xFFFFFFFF), counts], names=["feature", "uses"]
    )
    row_bounds = np.arange(n_rows + 1)
    row_gains = to_list_array(row_bounds * gains.shape[1], sums.ravel())
    return [
        row_gains,
        np.bincount(matched_rows, minlength=n_rows),
        to_list_array(np.searchsorted(pairs >> 32, row_bounds), remaining),
    ]
