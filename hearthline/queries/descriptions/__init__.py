"""Vocabulary and sentiment analysis of listing descriptions."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.plans import descriptions
from hearthline.sources.snapshot import Snapshot


def description_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each parcel's description by sentiment."""
    snapshot = Snapshot(spark, data_dir)
    return descriptions.sentiment_counts(
        snapshot["legacy_listings"], snapshot["sentiment_lexicon"]
    )


def description_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment shares in wide format, with one row per parcel, price and description length."""
    snapshot = Snapshot(spark, data_dir)
    return descriptions.sentiment_shares(
        snapshot["legacy_listings"], snapshot["sentiment_lexicon"]
    )


def description_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score descriptions by the price predicted from their length and sentiment."""
    return descriptions.price_scores(description_sentiment_shares(spark, data_dir))


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used in stored descriptions, and whether the sentiment lexicon covers each one."""
    snapshot = Snapshot(spark, data_dir)
    return descriptions.vocabulary(
        snapshot["listing_properties"], snapshot["sentiment_lexicon"]
    )
