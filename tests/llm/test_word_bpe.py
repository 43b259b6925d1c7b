"""Compare rank-array merging with naive BPE merging, and encoding with the tokenizers library."""

import json
import sys
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hearthline.llm import word_bpe
from hearthline.llm.queries import (
    WORD_TOKENIZER_FILE,
    tokenizer_file,
    word_bpe_round_trip,
)
from hearthline.llm.rank_array import MergeTable, merge_words
from hearthline.llm.words import lengths_to_offsets
from tests.builders import frame
from tests.helpers import final_plan, collect_dicts, collect_tuples
from tests.llm.samples import documents

# Synthetic fragments for each tokenizer stage: special tokens, combining marks, casing, digits and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\x85  ​̧́'<|>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_FRAGMENTS += [
    "'s",
    "'LL",
    "The",
    "e",
    "İ",
    "ΟΔΟΣ",
    "ẞ",
    "ᄒ",
    "ᅡ",
    "東京",
    "٣",
    "½",
    "42",
    "🏡",
    "</w>",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return word_bpe.read_vocabulary(spark, tokenizer_file(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        tokenizer_file(WORD_TOKENIZER_FILE).removeprefix("file:")
    )


def assert_matches_reference_tokenizer(tokenizer, docs, vocabulary) -> None:
    encoded_df = word_bpe.encode(docs, vocabulary, ["token_ids", "decoded"])
    rows = collect_dicts(encoded_df.select("text", "token_ids", "decoded"))
    assert len(rows) == docs.count() and set(encoded_df.columns) == {
        *docs.columns,
        "token_ids",
        "decoded",
    }
    expected_encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    for row, expected in zip(rows, expected_encodings, strict=True):
        assert row["token_ids"] == expected.ids
        assert row["decoded"] == tokenizer.decode(
            expected.ids, skip_special_tokens=False
        )


@settings(deadline=None, max_examples=150)
@given(st.randoms(use_true_random=True), st.booleans())
def test_rank_array_merging_matches_naive_bpe(rng, shuffled):
    merges = [(rng.randrange(n), rng.randrange(n), n) for n in [*range(2, 7)] * 3]
    merges = (
        rng.sample(merges, 15)
        if shuffled
        else sorted(merges, key=lambda merge: merge[2])
    )
    words = [
        rng.choices([0, 1], k=length) for length in (0, 1, 2, 5, 5, 17, 64, 65, 150)
    ]
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}

    offsets, ids = merge_words(
        lengths_to_offsets([*map(len, words)]),
        np.array(sum(words, [])),
        MergeTable.of(merges),
    )
    for word, (start, stop) in zip(words, pairwise(offsets), strict=True):
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [merges[rank][2]]
        assert ids[start:stop].tolist() == word


def test_edge_case_documents_match_reference(
    spark, vocabulary, library, odd_docs, no_docs
):
    rng = Random(1)
    fuzzed_docs = documents(
        spark,
        [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 40))) for n in range(2000)],
    )
    for docs in (fuzzed_docs, odd_docs, no_docs):
        assert_matches_reference_tokenizer(library, docs, vocabulary)


def test_all_code_points_match_reference(spark, vocabulary, library):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "a".join(characters[start : start + 8])
        for start in range(0, len(characters), 8)
    ]
    rows = [
        (start, " ".join(texts[start : start + 500]))
        for start in range(0, len(texts), 500)
    ]
    assert_matches_reference_tokenizer(library, documents(spark, rows), vocabulary)


def test_very_long_words_match_reference(spark, vocabulary, library):
    texts = [
        "a" * 1_000_001,
        "ha" * 200_000,
        "".join(Random(2).choices("etaoinshrdlu", k=200_000)),
        "!?" * 100_000,
    ]
    assert_matches_reference_tokenizer(
        library, documents(spark, list(enumerate(texts))), vocabulary
    )


def test_drops_out_of_vocabulary_characters(spark, folder):
    # A minimal tokenizer with no normaliser, end-of-word suffix or special tokens.
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "b": 1, "ab": 2, "abab": 3},
        "merges": [["a", "b"], ["ab", "ab"]],
    }
    content = json.dumps({"model": model, "pre_tokenizer": {"type": "WhitespaceSplit"}})
    (folder / "tiny.json").write_text(content)
    vocabulary = word_bpe.read_vocabulary(spark, (folder / "tiny.json").path)
    assert_matches_reference_tokenizer(
        Tokenizer.from_str(content),
        documents(spark, [(1, "axbab 東 ba"), (2, "x")]),
        vocabulary,
    )


def test_rejects_unsupported_tokenizers(spark, folder):
    with pytest.raises(ValueError, match="no word-level BPE"):
        word_bpe.read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json"))
    model = {"type": "BPE", "vocab": {"a": 0}, "merges": [], "dropout": 0.1}
    (folder / "random.json").write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "WhitespaceSplit"}})
    )
    with pytest.raises(ValueError, match="dropout"):
        word_bpe.read_vocabulary(spark, (folder / "random.json").path)


def test_decoding_skips_unknown_ids(spark, vocabulary, library):
    ids_df = frame(
        spark,
        "n int, ids array<int>",
        [(1, [320, 49407, 99_999, -1, None, 2]), (2, []), (3, None)],
    )
    decoded = collect_tuples(
        ids_df.select("n", word_bpe.decode(col("ids"), vocabulary))
    )
    assert decoded == [
        (1, library.decode([320, 49407, 99_999, 2], skip_special_tokens=False)),
        (2, ""),
        (3, None),
    ]


def test_encoding_plan_has_one_python_udf_and_no_shuffle(odd_docs, vocabulary):
    plan = final_plan(
        word_bpe.encode(odd_docs, vocabulary, ["token_ids", "decoded"]).where(
            "size(token_ids) > 1"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_corpus_digests_match_reference(spark, corpus_dir, run_sql, library):
    expected = []
    for doc in run_sql("FROM documents ORDER BY doc_id").to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_tuples(word_bpe_round_trip(spark, corpus_dir)) == expected
