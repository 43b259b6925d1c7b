"""Vectorised tokenization on executors, in chunks of a few megabytes and without per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from xxhash import xxh3_64_intdigest

# Target chunk size. Working memory is tens of times larger. A text above this size gets its own chunk.
CHUNK_BYTES = 2 * 2**20

# Per-row overhead added to the text size, which bounds the row count of a chunk of short texts.
ROW_BYTES = 512

# Size limit of each Python worker's cache of encoded words (about one million entries).
MEMO_BYTES = 32 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks. Null texts produce no words."""
    lowercased = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    # Regex matches are slow, so use the regex for the rare non-ASCII separators and a lookup table for ASCII ones.
    data, offsets = to_utf8_buffers(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM]", " ")
    )
    cleaned = data.tobytes().translate(
        bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))
    )
    return tokenize_whitespace(from_utf8_buffers(cleaned, offsets))


def has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def character_ngrams(words: pa.Array, width: int) -> tuple[np.ndarray, pa.Array]:
    """Return (word indices, n-grams) for all ``width``-character n-grams, padding each word with a space per side."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    data, _ = to_utf8_buffers(padded)
    # In UTF-8, every byte that is not of the form 10xxxxxx starts a character.
    characters = from_utf8_buffers(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    )
    lengths = pc.utf8_length(padded).to_numpy()
    word_idx = np.repeat(np.arange(len(words)), lengths)
    starts = np.flatnonzero(
        np.arange(len(word_idx)) + width <= lengths_to_offsets(lengths)[word_idx + 1]
    )
    return word_idx[starts], pc.binary_join_element_wise(
        *(characters.take(starts + i) for i in range(width)), ""
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return). Null texts produce no words."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def dictionary_encode_words(word_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of words, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return TokenizedTexts(offsets, codes, encoded.dictionary)
    empty_idx = np.flatnonzero(codes == empty_code)
    codes = np.delete(codes, empty_idx)
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_code], encoded.dictionary[empty_code + 1 :]]
    )
    return TokenizedTexts(
        offsets - np.searchsorted(empty_idx, offsets),
        codes - (codes > empty_code),
        vocabulary,
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes and their offsets. The input must not contain nulls."""
    raw = strings.cast(pa.binary())
    joined = pc.binary_join(to_list_array(np.array([0, len(raw)]), raw), b"")[0].as_py()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(raw).to_numpy()
    )


def from_utf8_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each covering about ``limit`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if start < stop
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


def map_chunks(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to each chunk of a string or array column using an Arrow UDF."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values):
                yield func(values[chunk_slice])

    return arrow_udf(apply_to_chunks, result_type)(column)


def with_text_columns(
    docs_df: DataFrame, func: Callable[[pa.Array], Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Add columns computed by applying ``func`` to each chunk of ``text``. ``schema`` maps their names to types."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(texts), names=list(schema))

    struct_col = map_chunks(
        "text",
        compute_struct,
        ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items()),
    )
    # A generator blocks predicate pushdown, so filtering on a new column does not evaluate the UDF twice.
    return docs_df.drop(*schema).select("*", inline(array(struct_col)))


def encode_words(
    words: TokenizedTexts,
    cache: list[pa.RecordBatch],
    encode: Callable[[list[str]], list[bytes]],
) -> pa.Array:
    """Encode and concatenate each text's words, calling ``encode`` only on distinct words missing from ``cache``.

    When the cache is full, its newer half is evicted: frequent words appear early, so they stay cached.
    """
    cached = pa.Table.from_batches(
        cache, pa.schema({"word": words.vocabulary.type, "encoded": pa.binary()})
    )
    vocab_idx = pc.index_in(cached["word"], words.vocabulary)
    hit_idx = vocab_idx.drop_null().to_numpy()
    miss_idx = np.delete(np.arange(len(words.vocabulary)), hit_idx)
    new_words = words.vocabulary.take(miss_idx)
    new_entries = pa.record_batch(
        [new_words, encode(new_words.to_pylist())], cached.schema
    )
    encoded = pa.concat_arrays(
        [*cached["encoded"].filter(vocab_idx.is_valid()).chunks, new_entries["encoded"]]
    )
    if len(new_entries):
        cache.append(new_entries)
    if cached.nbytes + new_entries.nbytes > MEMO_BYTES:
        del cache[len(cache) // 2 :]
    ordered_encodings = encoded.take(
        np.argsort(np.concatenate([hit_idx, miss_idx]))[words.codes]
    )
    return pc.binary_join(to_list_array(words.offsets, ordered_encodings), b"")
