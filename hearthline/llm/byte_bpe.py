"""Byte-level BPE encoding and decoding, using a rank file in tiktoken format."""

import struct
import sys
from base64 import b64decode
from collections.abc import Mapping, Sequence
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from hearthline.llm.rank_queue import merge_pairs
from hearthline.llm.words import (
    to_list_array,
    encode_words,
    dictionary_encode_words,
    map_chunks,
    lengths_to_offsets,
    to_utf8_buffers,
    with_text_columns,
)
from hearthline.sources.location import Location

# GPT-2's pre-tokens: contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will ever assign.
NONCHARACTER = "\uffff"

# Pre-tokens per merge queue batch, sized to keep the queue's buckets well used and its memory in the CPU cache.
QUEUE_PRE_TOKENS = 4096

OUTPUT_TYPES = {"token_ids": "array<int>", "token_bytes": "binary", "decoded": "binary"}


def read_ranks(spark: SparkSession, rank_file: str) -> dict[bytes, int]:
    """Read a file with one Base64 token and its rank (the token id) per line. All 256 single bytes must be tokens."""
    lines = map(str.split, Location(spark, rank_file).read_text().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    outputs: Sequence[str] = ("token_ids",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each match of ``pattern`` in ``text``, without special tokens, and add the ``outputs`` columns.

    Supported outputs are ``token_ids``, ``token_bytes`` (the ids packed as little-endian uint32) and ``decoded``
    (the ids decoded back to bytes). Null and empty texts produce no ids. On ties, the leftmost pair merges first.
    Letters and numbers follow Arrow's Unicode version: Unicode 16 in PyArrow 23, matching tiktoken 0.14.
    """
    # Each Python worker loads a broadcast once, so the list acts as a per-worker cache across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), _tokens_by_id(ranks), [])
    )
    unsupported_chars = _arrow_unsupported_char_class()

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        token_ranks, tokens, worker_cache = broadcast_state.value
        matches = _pre_tokenize(texts.fill_null(""), pattern, unsupported_chars)
        packed = encode_words(
            dictionary_encode_words(matches),
            worker_cache,
            partial(_encode_pre_tokens, ranks=token_ranks),
        )
        data, offsets = to_utf8_buffers(packed)
        ids = to_list_array(offsets // 4, data.view("<i4"))
        encoded = {"token_ids": ids, "token_bytes": packed}
        return [
            _join_tokens(ids, tokens) if name == "decoded" else encoded[name]
            for name in outputs
        ]

    return with_text_columns(
        docs, encode_texts, {name: OUTPUT_TYPES[name] for name in outputs}
    )


def decode(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    return map_chunks(
        token_ids, partial(_join_tokens, tokens=_tokens_by_id(ranks)), "binary"
    )


@cache
def _arrow_unsupported_char_class() -> str:
    """Build a character class of code points that ``regex`` classifies as letters or numbers but Arrow does not."""
    alphanumerics = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    unsupported = alphanumerics.filter(
        pc.invert(
            pc.or_(pc.utf8_is_alpha(alphanumerics), pc.utf8_is_numeric(alphanumerics))
        )
    )
    code_points = np.sort(
        [ord(character) for character in [NONCHARACTER, *unsupported.to_pylist()]]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _pre_tokenize(texts: pa.Array, pattern: str, unsupported_chars: str) -> pa.Array:
    """Return the matches of ``pattern`` in each text, treating ``unsupported_chars`` as unassigned code points."""
    splitter = regex.compile(pattern)

    def split(text: str, needs_mask: bool) -> list[str]:
        if not needs_mask:
            return splitter.findall(text)
        return [
            text[slice(*match.span())]
            for match in splitter.finditer(
                regex.sub(unsupported_chars, NONCHARACTER, text)
            )
        ]

    has_unsupported = pc.match_substring_regex(texts, unsupported_chars)
    return pa.array(
        map(split, texts.to_pylist(), has_unsupported.to_pylist()),
        pa.list_(pa.string()),
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with a trailing null sentinel for unknown ids."""
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 2)], pa.binary())


def _join_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    unknown_id = len(tokens) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    parts = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return pc.if_else(
        lists.is_valid(), pc.binary_join(to_list_array(offsets, parts), b""), None
    )


def _encode_pre_tokens(pre_tokens: list[str], ranks: dict[bytes, int]) -> list[bytes]:
    pieces = [pre_token.encode() for pre_token in pre_tokens]
    n_ranks = max(ranks.values()) + 1
    batches = (
        pieces[start : start + QUEUE_PRE_TOKENS]
        for start in range(0, len(pieces), QUEUE_PRE_TOKENS)
    )
    merged = chain.from_iterable(
        merge_pairs(batch, ranks, n_ranks) for batch in batches
    )
    # A pre-token found in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
    id_lists = (
        [ranks[piece]] if piece in ranks else ids
        for piece, ids in zip(pieces, merged, strict=True)
    )
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
