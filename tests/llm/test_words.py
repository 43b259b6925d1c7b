"""Splitting texts inside tasks."""

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import words

TEXTS = st.lists(
    st.none() | st.text("aBé東 \t\n\v\f\r\x1c ́.7🏡", max_size=12), max_size=6
)


def decode_words(found: words.TokenizedTexts) -> list[list[str]]:
    return [
        found.vocabulary.take(found.codes[start:stop]).to_pylist()
        for start, stop in pairwise(found.offsets)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_end_at_ascii_white_space_and_letter_words_at_any_other_character(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert decode_words(words.tokenize_whitespace(sliced)) == [
        regex.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    assert decode_words(words.tokenize_letters(sliced)) == [
        regex.findall(r"[\pL\pM]+", (t or "").lower()) for t in texts
    ]


def test_pieces_cover_all_rows_in_order_and_stay_small():
    texts = pa.array([None, "x" * 50_000, *["y" * 900] * 40, ""])
    pieces = [texts[rows] for rows in words.iter_chunk_slices(texts, limit=5000)]
    assert pa.concat_arrays(pieces) == texts
    assert max(map(len, pieces)) <= 5


def test_the_memo_is_bounded_and_keeps_the_strings_that_came_first(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 40)
    memo, asked = [], []

    def encode(strings: list[str]) -> list[bytes]:
        asked.extend(strings)
        return [string.upper().encode() for string in strings]

    for texts, expected in [
        (["a b a"], [b"ABA"]),
        (["b c", None, "d e a"], [b"BC", b"", b"DEA"]),
        (["a"], [b"A"]),
    ]:
        assert (
            words.encode_words(
                words.tokenize_whitespace(pa.array(texts)), memo, encode
            ).to_pylist()
            == expected
        )
    assert (asked, pa.Table.from_batches(memo)["word"].to_pylist()) == (
        list("abcde"),
        ["a", "b"],
    )
