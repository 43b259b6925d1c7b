"""Word counts, sentiment analysis and price prediction from listing descriptions.

The lexicon is a fixed word list below Spark's auto-broadcast threshold, so joining to it never shuffles
the words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, length, lit

from hearthline.functions.text import tokens, word_count
from hearthline.operators.keys import first_per_key, deduplicate_stored, lookup_join
from hearthline.operators.quantiles import join_group_stats
from hearthline.operators.regression import Term, fit_least_squares
from hearthline.plans import market
from hearthline.sources.scratch import materialize
from hearthline.vocabulary import REST_OF_PROVINCE

# Default sentiment for words that are not in the lexicon.
FILLER = "filler"
SENTIMENTS = "positive negative joy sadness anger fear trust surprise disgust anticipation".split() + [
    FILLER
]
PRICE_FEATURES = ["words", "positive", "negative", FILLER, "joy", "sadness", "anger"]

# Descriptions up to this length are treated as placeholders.
MAX_STUB_LENGTH = 20

# Scores whose standard deviation is below this fraction of their absolute mean differ only by floating-point noise.
MIN_STDDEV = 1e-9


def _filter_eligible(listings: DataFrame) -> DataFrame:
    homes = market.filter_homes(listings).where("price < 1000000 AND sqft_mla > 400")
    return homes.where(col("loc_bin") != REST_OF_PROVINCE)


def _filter_has_description(df: DataFrame) -> DataFrame:
    return df.where(length("description") > MAX_STUB_LENGTH)


def _explode_words(df: DataFrame, key: str) -> DataFrame:
    return _filter_has_description(df).select(
        key, explode(tokens("description")).alias("word")
    )


def sentiment_counts(listings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the words per sentiment in each parcel's first description. A word may have several sentiments."""
    words = _explode_words(
        first_per_key(_filter_eligible(listings), ["pid"], ["row_no"]), "pid"
    )
    return (
        words.join(lexicon.distinct(), "word", "left")
        .groupBy("pid", coalesce("sentiment", lit(FILLER)).alias("sentiment"))
        .agg(expr("count(*) AS sent_words"))
    )


def sentiment_shares(listings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return sentiment counts divided by word count, with one row per parcel, price and description length."""
    agg_exprs = (
        expr(f"sum(IF(sentiment = '{name}', sent_words, 0)) AS {name}")
        for name in SENTIMENTS
    )
    pivoted = sentiment_counts(listings, lexicon).groupBy("pid").agg(*agg_exprs)
    versions = (
        _filter_eligible(listings)
        .groupBy("pid", "price", word_count("description").alias("words"))
        .agg(F.min("row_no").alias("row_no"))
        .where("words > 0")
    )
    return lookup_join(
        versions, pivoted, ["pid"], "inner", nulls_match=True
    ).selectExpr(
        "row_no",
        "pid",
        "price",
        "words",
        *(f"{name} / words AS {name}" for name in SENTIMENTS),
    )


def price_scores(shares: DataFrame) -> DataFrame:
    """Predict price from description length and sentiment, returning the prediction and its z-score."""
    features = materialize(shares.select("row_no", "pid", "price", *PRICE_FEATURES))
    scored = fit_least_squares(
        features, "price", [Term(), *map(Term, PRICE_FEATURES)]
    ).score(features, "desc_score")
    stats = scored.selectExpr(
        "avg(desc_score) AS mean", "stddev_samp(desc_score) AS spread"
    )
    z_score_expr = f"IF(spread > {MIN_STDDEV} * abs(mean), (desc_score - mean) / spread, NULL) AS desc_score_z"
    return join_group_stats(scored, stats, []).selectExpr(
        "row_no", "pid", "price", "words", "desc_score", z_score_expr
    )


def vocabulary(properties: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the term frequency, document frequency and sentiments of every word in the stored descriptions.

    Each listing is one row, exploded into all its words (for ``n_uses``) followed by its distinct words (for
    ``n_listings``). A task therefore holds two counters per word and no state per (listing, word) pair.
    """
    tokenized = _filter_has_description(
        deduplicate_stored(properties, "prop_id")
    ).select(tokens("description").alias("words"))
    frequencies = (
        tokenized.selectExpr("words", "size(words) AS n_words")
        .selectExpr(
            "n_words",
            "posexplode(concat(words, array_distinct(words))) AS (place, word)",
        )
        .groupBy("word")
        .agg(
            expr("count_if(place < n_words) AS n_uses"),
            expr("count_if(place >= n_words) AS n_listings"),
        )
    )
    word_sentiments = lexicon.groupBy("word").agg(
        expr("array_join(array_sort(collect_set(sentiment)), ',') AS sentiments")
    )
    return frequencies.join(word_sentiments, "word", "left").fillna(
        {"sentiments": FILLER}
    )
