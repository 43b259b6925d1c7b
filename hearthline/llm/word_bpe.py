"""Word-level BPE encoding and decoding using a tokenizer file in the ``tokenizers`` library format.

A word-level tokenizer drops whitespace and may add an end-of-word suffix, so a text's token IDs are the
concatenated IDs of its words. Each worker encodes a distinct word once, and no shuffle is needed.
Normalisation and pre-tokenization are delegated to ``tokenizers`` because they depend on its Unicode
tables. Merges are applied by ``rank_array``.
"""

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from hearthline.llm.rank_array import MergeTable, merge_words
from hearthline.llm.words import (
    to_list_array,
    encode_words,
    from_utf8_buffers,
    map_chunks,
    lengths_to_offsets,
    to_utf8_buffers,
    tokenize_whitespace,
    with_text_columns,
)
from hearthline.sources.location import Location

OUTPUT_TYPES = {"token_ids": "array<int>", "decoded": "string"}

# Unsupported tokenizer options. They would change token IDs or decoded text, so they must be disabled.
MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "normalized")

UNKNOWN_TOKEN_ID = -1


class WordVocabulary(NamedTuple):
    """A parsed tokenizer file, ready for use on executors.

    ``tokens`` maps each ID to its text and ends with a null sentinel. ``symbols`` has one row per code point,
    holding its word-internal and word-final IDs, plus a final fallback row for all other code points.
    ``merges`` holds the fields of a ``MergeTable``.
    """

    tokens: pa.Array
    symbols: np.ndarray
    merges: tuple
    added: dict[str, int]
    normaliser: Normalizer | None
    splitter: PreTokenizer

    def pre_tokens(self, text: str) -> list[str]:
        normalised = self.normaliser.normalize_str(text) if self.normaliser else text
        return [
            pre_token for pre_token, _ in self.splitter.pre_tokenize_str(normalised)
        ]


def read_vocabulary(spark: SparkSession, tokenizer_file: str) -> WordVocabulary:
    """Load a tokenizer file, ignoring its truncation, padding and template settings.

    Raises ``ValueError`` if it is not a supported word-level BPE tokenizer.
    """
    tokenizer = Tokenizer.from_str(Location(spark, tokenizer_file).read_text())
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or config["decoder"] or not config["pre_tokenizer"]:
        raise ValueError(
            f"{tokenizer_file} is no word-level BPE with a pre-tokenizer and without a decoder"
        )
    unsupported = [name for name in MODEL_OPTIONS if model.get(name)]
    if unsupported := unsupported + [
        name
        for name in ADDED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]:
        raise ValueError(
            f"{tokenizer_file} uses {', '.join(unsupported)}, which word-level BPE does not support"
        )

    ids = model["vocab"]
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token for token, token_id in [*ids.items(), *added_ids.items()]
    }
    vocabulary = WordVocabulary(
        pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        ),
        _build_symbol_table(ids, model["end_of_word_suffix"] or ""),
        tuple(
            MergeTable.of(
                [
                    (ids[left], ids[right], ids[left + right])
                    for left, right in model["merges"]
                ]
            )
        ),
        added_ids,
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    expected = vocabulary.pre_tokens("a") + vocabulary.pre_tokens("b")
    if vocabulary.pre_tokens(" a \t\n\v\f\r b ") != expected or any(
        regex.search(r"\s", token) for token in added_ids
    ):
        raise ValueError(
            f"{tokenizer_file} is no word-level BPE: white space is part of its tokens"
        )
    return vocabulary


def encode(
    docs_df: DataFrame,
    vocabulary: WordVocabulary,
    output_cols: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each full ``text`` and add ``output_cols``: ``token_ids`` and/or the round-tripped ``decoded`` text.

    No special tokens are added, but any that appear literally in a text map to their IDs. Equal-rank pairs
    merge leftmost first, and out-of-vocabulary characters are dropped. Null and blank texts produce no
    tokens, duplicate rows get the same IDs, and empty input returns no rows. Memory use is linear in
    text length, and a very long word is scanned once per applicable merge rank.
    """
    # Each Python worker loads a broadcast once, so the list caches encoded words across tasks.
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), [])
    )

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        fields, cache = vocab_broadcast.value
        vocab = WordVocabulary(*fields)
        data, offsets = to_utf8_buffers(
            encode_words(
                tokenize_whitespace(texts), cache, partial(_encode_new_words, vocab)
            )
        )
        ids = to_list_array(offsets // 4, data.view(np.int32))
        return [
            _join_tokens(ids, vocab.tokens) if name == "decoded" else ids
            for name in output_cols
        ]

    return with_text_columns(
        docs_df, encode_texts, {name: OUTPUT_TYPES[name] for name in output_cols}
    )


def decode(token_ids: Column, vocabulary: WordVocabulary) -> Column:
    """Decode ID arrays into space-separated tokens. Null and unknown IDs are skipped; a null array returns null."""
    return map_chunks(
        token_ids, partial(_join_tokens, tokens=vocabulary.tokens), "string"
    )


def _build_symbol_table(ids: dict[str, int], end_suffix: str) -> np.ndarray:
    characters = {token[0] for token in ids if token and token[1:] in ("", end_suffix)}
    table = np.full(
        (max(map(ord, characters), default=0) + 2, 2), UNKNOWN_TOKEN_ID, np.int32
    )
    for character in characters:
        table[ord(character)] = ids.get(character, UNKNOWN_TOKEN_ID), ids.get(
            character + end_suffix, UNKNOWN_TOKEN_ID
        )
    return table


def _encode_new_words(vocabulary: WordVocabulary, words: list[str]) -> pa.Array:
    """Encode each whitespace-delimited word and return its token IDs as packed bytes."""
    longest_first = sorted(vocabulary.added, key=len, reverse=True)
    added_token_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    pre_tokens = []
    word_offsets = [0]
    added_id_by_index = {}
    for word in words:
        for i, part in enumerate(added_token_pattern.split(word)):
            if i % 2:
                # Represent an added token as a single-symbol placeholder pre-token so it cannot be merged.
                added_id_by_index[len(pre_tokens)] = vocabulary.added[part]
            pre_tokens += [" "] if i % 2 else vocabulary.pre_tokens(part)
        word_offsets.append(len(pre_tokens))

    offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
    code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4").clip(
        max=len(vocabulary.symbols) - 1
    )
    symbols = vocabulary.symbols[code_points, 0]
    symbols[offsets[1:] - 1] = vocabulary.symbols[code_points[offsets[1:] - 1], 1]
    symbols[offsets[list(added_id_by_index)]] = list(added_id_by_index.values())
    known_idx = np.flatnonzero(symbols != UNKNOWN_TOKEN_ID)
    offsets, ids = merge_words(
        known_idx.searchsorted(offsets),
        symbols[known_idx],
        MergeTable(*vocabulary.merges),
    )
    return from_utf8_buffers(ids.tobytes(), offsets[word_offsets] * 4).view(pa.binary())


def _join_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    sentinel_id = len(tokens) - 1
    ids = lists.flatten().fill_null(sentinel_id).to_numpy()
    parts = tokens.take(np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids))
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    offsets -= np.flatnonzero(parts.is_null()).searchsorted(offsets)
    return pc.if_else(
        lists.is_valid(),
        pc.binary_join(to_list_array(offsets, parts.drop_null()), " "),
        None,
    )
