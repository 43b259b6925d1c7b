"""Binary storage for token IDs with random access by document.

A store is a directory of seekable Zstandard files, each covering one ``doc_id`` range with one frame
per document. Token IDs are little-endian: two bytes if the vocabulary fits, otherwise four. Each file's
metadata lists its document IDs. The ``manifest`` table is written last and lists the committed files,
so orphaned files from failed or retried tasks are never read.

Tasks open the files through PyArrow, so the directory must be accessible to PyArrow on every executor.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from hearthline.llm.seekable import FrameReader, FrameWriter
from hearthline.llm.words import (
    CHUNK_BYTES,
    ROW_BYTES,
    encode_words,
    from_utf8_buffers,
    to_utf8_buffers,
    tokenize_whitespace,
    iter_text_chunks,
)
from hearthline.operators.ordering import bucket_index
from hearthline.sources.literal import create_local_df
from hearthline.sources.location import Location

MANIFEST_SCHEMA = (
    "first_id bigint, file string, id_bytes int, n_docs bigint, n_tokens bigint"
)
STORED_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"
)

# Target input text size per file. Each row adds ``ROW_BYTES`` of overhead, which also bounds the seek table.
FILE_TEXT_BYTES = 2**30

# Words are tokenized in batches of this size, joined by a separator that cannot occur in a word.
WORDS_PER_CALL = 256
WORD_SEPARATOR = "\t"

# Maps an array of texts to the packed token IDs of each text.
Encoder = Callable[[pa.Array], list[bytes]]


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the token IDs in ``doc_id`` order.

    No other special token is added. ``by_word`` encodes each distinct word only once, which is several times
    faster. The output is identical if the tokenizer lowercases, drops whitespace, and never merges across
    whitespace or from a letter to a punctuation mark. Tasks roll over to a new file after about ``file_text_bytes``.

    Null texts are treated as empty. Rows with a null ``doc_id`` cannot be looked up and are dropped. Rows with
    duplicate IDs are all stored, sorted by text. Empty input produces an empty store. Raises ``FileExistsError``
    if the store exists. Each text is a single frame however long it is, so memory use is linear in text length.
    """
    spark = docs_df.sparkSession
    store = Location(spark, folder)
    if (store / "manifest").exists():
        raise FileExistsError(folder)
    # Each Python worker loads a broadcast once, so the dict caches the encoder across tasks.
    shared = spark.sparkContext.broadcast(
        (Location(spark, tokenizer_file).read_text(), {})
    )
    uri = _resolve_uri(store.make_folder())
    write_fn = partial(
        _write_files,
        uri=uri,
        shared=shared,
        end_id=end_id,
        by_word=by_word,
        limit=file_text_bytes,
    )
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).where("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    # Only one row per file is collected to the driver.
    files = sorted(sorted_df.mapInArrow(write_fn, MANIFEST_SCHEMA).collect())
    token_offsets = accumulate((file.n_tokens for file in files), initial=0)
    entries = [
        (*file, offset) for file, offset in zip(files, token_offsets, strict=False)
    ]
    manifest_df = create_local_df(
        spark, entries, StructType.fromDDL(f"{MANIFEST_SCHEMA}, start bigint")
    )
    manifest_df.coalesce(1).write.parquet((store / "manifest").path)


def read_token_store(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``wanted``. Other frames are skipped.

    ``start`` is the document's global token offset. ``token_bytes`` holds its token IDs as little-endian
    uint32. Unknown, null and duplicate IDs in ``wanted`` are ignored. A corrupt frame fails the job.
    """
    store = Location(spark, folder)
    files = (
        spark.read.parquet((store / "manifest").path)
        .toArrow()
        .sort_by("first_id")
        .to_pylist()
    )
    if wanted is None:
        requests_df = spark.range(0, len(files), numPartitions=max(len(files), 1)).toDF(
            "file_no"
        )
    else:
        file_no = bucket_index([file["first_id"] for file in files], col("doc_id")) - 1
        doc_files_df = (
            wanted.select("doc_id")
            .distinct()
            .withColumn("file_no", file_no)
            .where("file_no >= 0")
        )
        requests_df = doc_files_df.repartition("file_no").sortWithinPartitions("doc_id")
    return requests_df.mapInArrow(
        partial(_read_requested_documents, uri=_resolve_uri(store), files=files),
        STORED_DOCUMENT_SCHEMA,
    )


def _resolve_uri(folder: Location) -> str:
    """Return the directory's fully qualified URI in a PyArrow-compatible form."""
    return (
        folder.file_system.makeQualified(folder.hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    shared: Broadcast,
    end_id: int,
    by_word: bool,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    for _, file_chunks in groupby(
        _assign_file_numbers(iter_text_chunks(batches), limit), itemgetter(0)
    ):
        tokenizer_json, cache = shared.value
        if not cache:
            cache["encoder"] = _load_encoder(tokenizer_json, end_id, by_word)
        yield _write_file(
            map(itemgetter(1), file_chunks), uri, end_id, *cache["encoder"]
        )


def _assign_file_numbers(
    chunks: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign file numbers to sorted chunks. Rows sharing a ``doc_id`` stay in one file, even past ``limit``."""
    file_no, file_bytes, last_id = 0, 0, None
    for chunk in chunks:
        if file_bytes and file_bytes >= limit:
            n_duplicates = int(
                chunk["doc_id"].to_numpy().searchsorted(last_id, side="right")
            )
            if n_duplicates:
                yield file_no, chunk[:n_duplicates]
            if n_duplicates == len(chunk):
                continue
            file_no = file_no + 1
            file_bytes = 0
            chunk = chunk[n_duplicates:]
        yield file_no, chunk
        file_bytes += pc.sum(pc.binary_length(chunk["text"])).as_py() + ROW_BYTES * len(
            chunk
        )
        last_id = chunk["doc_id"][-1].as_py()


def _write_file(
    chunks: Iterable[pa.RecordBatch],
    uri: str,
    end_id: int,
    encode: Encoder,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Write one token file and return its manifest entry."""
    end_token_bytes = np.array([end_id], id_type).tobytes()
    filename = f"tokens-{uuid4().hex}.zst"
    doc_ids = []
    n_bytes = 0
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        writer = FrameWriter(stream)
        for chunk in chunks:
            doc_ids += chunk["doc_id"].to_pylist()
            for token_bytes in encode(chunk["text"]):
                writer.add(token_bytes + end_token_bytes)
                n_bytes += len(token_bytes) + len(end_token_bytes)
        writer.finish(np.array(doc_ids, "<i8").tobytes())
    entry = [
        doc_ids[0],
        filename,
        np.int32(id_type.itemsize),
        len(doc_ids),
        n_bytes // id_type.itemsize,
    ]
    return pa.record_batch(
        [[value] for value in entry],
        names=["first_id", "file", "id_bytes", "n_docs", "n_tokens"],
    )


def _load_encoder(
    tokenizer_json: str, end_id: int, by_word: bool
) -> tuple[Encoder, np.dtype]:
    # Disable parallelism: a task has one core, and each tokenizer thread would hold its own memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    return (_make_word_encoder if by_word else _make_text_encoder)(
        tokenizer, id_type
    ), id_type


def _make_text_encoder(tokenizer: Tokenizer, id_type: np.dtype) -> Encoder:
    def encode(texts: pa.Array) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, id_type).tobytes() for encoding in encodings]

    return encode


def _make_word_encoder(tokenizer: Tokenizer, id_type: np.dtype) -> Encoder:
    # Don't normalise texts with added tokens or combining marks: case affects token matching and Unicode composition.
    added_patterns = (
        rf"|(?i:\Q{token.content}\E)"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    skip_pattern = r"\pM" + "".join(added_patterns)
    cache = []
    tokenizer.add_tokens([AddedToken(WORD_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(WORD_SEPARATOR)

    def encode_uncached(words: list[str]) -> list[bytes]:
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        joined = [WORD_SEPARATOR.join([*batch, ""]) for batch in batches]
        encodings = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        token_bytes = ids.astype(id_type).tobytes()
        id_bytes = id_type.itemsize
        end_offsets = (np.flatnonzero(ids == separator_id) * id_bytes).tolist()
        return [
            token_bytes[prev_end + id_bytes : end]
            for prev_end, end in pairwise([-id_bytes, *end_offsets])
        ]

    def encode(texts: pa.Array) -> list[bytes]:
        normalised = pc.if_else(
            pc.match_substring_regex(texts, skip_pattern),
            texts,
            _normalise_texts(texts),
        )
        return encode_words(
            tokenize_whitespace(normalised), cache, encode_uncached
        ).to_pylist()

    return encode


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space between them and a following full stop or comma.

    This halves the number of distinct words.
    """
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    return from_utf8_buffers(
        np.insert(data, split_idx, ord(" ")),
        offsets + np.searchsorted(split_idx, offsets),
    )


def _read_requested_documents(
    requests: Iterator[pa.RecordBatch], uri: str, files: list[dict]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    for batch in requests:
        file_nos = batch["file_no"].to_numpy()
        for file_no in np.unique(file_nos):
            requested_ids = (
                batch["doc_id"].to_numpy()[file_nos == file_no]
                if "doc_id" in batch.column_names
                else None
            )
            with file_system.open_input_file(
                f"{path}/{files[file_no]['file']}"
            ) as stream:
                yield from _read_frames(
                    FrameReader(stream), files[file_no], requested_ids
                )


def _read_frames(
    reader: FrameReader, entry: dict, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = np.frombuffer(reader.metadata, "<i8")
    id_type = np.dtype(f"<u{entry['id_bytes']}")
    token_offsets = entry["start"] + reader.content_starts // id_type.itemsize
    token_counts = np.diff(token_offsets)
    selected = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    )
    for indices in np.split(
        selected,
        np.flatnonzero(np.diff(np.cumsum(token_counts[selected]) // CHUNK_BYTES)) + 1,
    ):
        token_bytes = [
            np.frombuffer(reader[i], id_type).astype("<u4").tobytes()
            for i in indices.tolist()
        ]
        columns = [
            doc_ids[indices],
            token_offsets[indices],
            token_counts[indices],
            pa.array(token_bytes, pa.binary()),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "n_tokens", "token_bytes"]
        )
