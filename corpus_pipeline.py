"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage is a function of (spark, docs, sf_dir) that consumes the previous stage's output. All but the
last return the ``documents`` schema. Every stage drops extra columns, processes texts of any length
without truncation, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from hearthline.llm import byte_bpe
from hearthline.llm.corpus import (
    DOCUMENT_COLUMNS,
    materialize_and_clean_up,
    read_documents,
)
from hearthline.llm.language import identify_languages, train_language_model
from hearthline.llm.line_dedup import drop_repeated_lines
from hearthline.llm.mixing import mix_documents
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.queries import BYTE_RANKS_FILE, tokenizer_file

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang``, and a null ``lang`` is filled with the prediction.
    If the model learns no languages, all documents are kept. Null and empty texts count as having no
    letters. A two-way tie just meets the threshold, and duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.select(*DOCUMENT_COLUMNS)
    identified_df = identify_languages(docs, model).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last document.

    Documents left blank by this are dropped, while null and empty texts pass through. Duplicate rows count
    as one document and are cleaned identically.
    """
    cleaned_df = drop_repeated_lines(docs).where(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8).

    Null texts, empty texts and rows without an id are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and possibly upsampling small ones.

    A null source is its own group, and null texts have zero tokens. Duplicate rows are sampled together.
    A text that exceeds its source's remaining budget is skipped in favour of texts that fit.
    """
    return mix_documents(docs).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE ``token_ids``, and flag whether they round-trip to the text.

    Null and empty texts produce no ids. Every row is encoded, including duplicates.
    """
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS_FILE))
    encoded_df = byte_bpe.encode(docs, ranks, ["token_ids", "decoded"])
    metric_exprs = [
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    ]
    return encoded_df.selectExpr("doc_id", "lang", "source", "token_ids", *metric_exprs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to scratch space for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
