"""Test rank-queue BPE merging against a brute-force reference, and encoding against tiktoken."""

import struct
import sys
from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hearthline.llm import byte_bpe
from hearthline.llm.queries import BYTE_RANKS_FILE, byte_bpe_round_trip, tokenizer_file
from hearthline.llm.rank_queue import RankQueue, merge_pairs
from tests.builders import frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.samples import documents

# Synthetic fragments covering each branch of the split pattern, including whitespace that regex engines treat differently.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\x85  ​́",
    "  ",
    "'s",
    "'LL",
    "the",
    "é",
    "東京",
    "٣",
    "½",
    "42",
    "🏡",
    "!?",
]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_queue_orders_by_rank_and_position_across_levels():
    rng, queue = Random(1), RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)]), -n)
        for n in range(2000)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=16),
    st.lists(st.text("ab", max_size=24), max_size=4),
)
@settings(max_examples=400, deadline=None, database=None)
def test_merges_match_reference_when_merge_creates_lower_rank_pair(tokens, texts):
    ranks = {
        token.encode(): 40 * index for index, token in enumerate(["a", "b", *tokens])
    }
    pieces = [text.encode() for text in texts]
    assert list(merge_pairs(pieces, ranks, 1000)) == [
        brute_force.merge_pairs(piece, ranks) for piece in pieces
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, odd_docs, ranks, library
):
    rng = Random(2)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(300)]
    texts += [
        "a" * 200_001,
        "".join(rng.choices("etaoinshr", k=100_000)),
        " " * 5000,
        "<|endoftext|>",
    ]
    docs_df = odd_docs.unionByName(
        documents(spark, list(enumerate(texts))), allowMissingColumns=True
    )
    encoded_df = byte_bpe.encode(docs_df, ranks)
    assert sorted(encoded_df.columns) == sorted(odd_docs.columns)
    rows = collect_dicts(
        encoded_df.withColumn("decoded", byte_bpe.decode(col("token_ids"), ranks))
    )
    assert len(rows) == 314
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_character_classes_match_tiktoken_for_every_code_point(spark):
    # In this synthetic vocabulary, a character merges with a preceding "a", "1" or "!" if they share a pre-token.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "leads",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]|\uffff", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"a{c}\n1{c}\n!{c}\n" for c in characters[start::64])
        for start in range(64)
    ]
    actual = collect_tuples(
        byte_bpe.encode(documents(spark, list(enumerate(texts))), ranks),
        "doc_id",
        "token_ids",
    )
    assert [
        doc_id
        for doc_id, ids in actual
        if list(ids) == reference_encoding.encode_ordinary(texts[doc_id])
    ] == list(range(64))


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [None],
        [len(ranks)],
        [10**9],
        [-1],
    ]
    ids_df = frame(spark, "n int, ids array<int>", list(enumerate(token_id_lists)))
    decoded = collect_tuples(ids_df.select("n", byte_bpe.decode(col("ids"), ranks)))
    assert [text for _, text in decoded] == [b"a\xff", b"", *[None] * 5]


def test_encoding_empty_input_returns_no_rows(no_docs, ranks):
    assert byte_bpe.encode(no_docs, ranks).isEmpty()


def test_ranks_must_cover_every_byte(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        byte_bpe.read_ranks(spark, str(tmp_path / "ranks"))


def test_corpus_round_trip_digests_match_reference(spark, corpus_dir, run_sql, library):
    expected = []
    for row in run_sql("FROM documents ORDER BY doc_id").to_pylist():
        ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(byte_bpe_round_trip(spark, corpus_dir)) == expected
