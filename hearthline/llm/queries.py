"""Queries that run each operator with its production parameters, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` tables. ``held_out`` documents are
excluded from training and reserved for evaluation. Tokenizer files are read from ``tokenizer_dir``, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthline.llm import byte_bpe, fingerprints, word_bpe
from hearthline.llm.corpus import held_out, read_documents, read_table
from hearthline.llm.fill_in_middle import fill_in_middle, restore
from hearthline.llm.language import identify_languages, train_language_model
from hearthline.llm.line_dedup import drop_repeated_lines
from hearthline.llm.max_score import quantise, top_k
from hearthline.llm.mixing import draw_mixture
from hearthline.llm.near_duplicates import cluster_near_duplicates
from hearthline.llm.quality import score_quality, train_quality_model
from hearthline.llm.token_store import read_token_store, write_token_store
from hearthline.llm.toxicity import score_toxicity, train_toxicity_chain
from hearthline.sources.scratch import scratch_location

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's URI. ``TOKENIZER_DIR`` is a local path, regardless of Spark's default filesystem."""
    return f"{tokenizer_dir or 'file:' + str(Path(os.environ['TOKENIZER_DIR']).absolute())}/{name}"


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge document sketches by source and return each source's fingerprint and estimated distinct shingle count."""
    sketches = read_documents(spark, data_dir).select(
        "source", fingerprints.sketch(col("text")).alias("sketch")
    )
    return fingerprints.merge_sketches_by_key(sketches, ["source"]).select(
        "source",
        fingerprints.to_hex(col("sketch")).alias("fingerprint"),
        fingerprints.distinct_shingles(col("sketch")).alias("distinct_shingles"),
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training set that is roughly balanced across sources, with one row per document draw."""
    return draw_mixture(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label, which is 1 if the score is at least 0.3."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a scratch token store, then read back each one's offset, token count and checksum."""
    store_path = scratch_location(spark, "tokens").path
    tokenizer_path = tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return read_token_store(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_bytes) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag, the underlying ``score``, and the probability of each toxicity category."""
    docs = read_documents(spark, data_dir)
    chain = train_toxicity_chain(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    category_columns = [f"p_{category}" for category in chain.categories[:-1]]
    prediction_columns = [expr("p_toxic > 0.5 AS toxic"), expr("p_toxic AS score")]
    return score_toxicity(docs, chain).select(
        "doc_id", *prediction_columns, *category_columns, held_out().alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose four-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), width=4, threshold=0.8
    )


def deduplicated_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and return each document's line counts and cleaned-text digest."""
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.encode(
        read_documents(spark, data_dir), ranks, ["token_bytes", "decoded"]
    ).selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, return the top 10 other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("weights")
    )
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def word_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = word_bpe.read_vocabulary(
        spark, tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return word_bpe.encode(
        read_documents(spark, data_dir), vocabulary, ["token_ids", "decoded"]
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids::array<string>, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the text restored from it."""
    examples = fill_in_middle(read_documents(spark, data_dir))
    return examples.withColumn(
        "restored", restore(col("output"), col("form"))
    ).selectExpr(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )
