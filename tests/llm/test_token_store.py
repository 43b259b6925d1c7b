"""Round-trip tests for the seekable token store, checked against tokenizing each full text directly."""

import io
import struct
import zlib
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from hearthline.llm import token_store
from hearthline.llm.queries import (
    WORD_TOKENIZER_FILE,
    stored_token_digests,
    tokenizer_file,
)
from hearthline.llm.seekable import FrameReader, FrameWriter
from hearthline.llm.token_store import read_token_store, write_token_store
from tests.builders import frame
from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_random_text

# Synthetic fragments that a tokenizer might merge across whitespace or treat as special cases.
EDGE_CASE_FRAGMENTS = [
    " ",
    "\t",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "e",
    "Σ",
    "İ",
    "'s",
    "'",
    "7",
    "!",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "J",
    "\u030c",
    "<|ENDOFTEXT|>",
    *["A", "'LL", "word", "É", ".", ",", " "] * 4,
]


def expected_rows(
    rows: list[tuple], tokenizer_name: str = WORD_TOKENIZER_FILE, end_id: int = 2
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        tokenizer_file(tokenizer_name).removeprefix("file:")
    )
    results, offset = [], 0
    for doc_id, text in sorted(
        (row[0], row[1] or "") for row in rows if row[0] is not None
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        results.append(
            (
                doc_id,
                offset,
                len(token_ids),
                struct.pack(f"<{len(token_ids)}I", *token_ids),
            )
        )
        offset += len(token_ids)
    return results


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "token store")


@pytest.fixture
def rows() -> list[tuple]:
    rng = Random(3)
    return [
        (doc_id, make_random_text(rng, 200))
        for doc_id in rng.sample(range(0, 400, 2), 200)
    ]


def test_file_is_valid_zstandard_and_checksums_detect_corruption():
    payloads = [b"first" * 50, b"", Random(0).randbytes(300)]
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"about")
    data = stream.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)
    assert data[-9:] == bytes.fromhex("04000000 80 b1ea928f")

    # Corrupt the random payload. It is stored uncompressed, so only the checksum can detect the change.
    reader = FrameReader(io.BytesIO(data.replace(payloads[2][:4], b"oops")))
    assert (reader[0], reader[1], reader.metadata) == (payloads[0], b"", b"about")
    with pytest.raises(ValueError, match="checksum"):
        reader[2]
    for truncated in (data[:-1], data[:3]):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


def test_file_rollover_never_splits_rows_with_same_doc_id(
    spark, configure, rows, store
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = [(doc_id // 20, text) for doc_id, text in rows]
    write_token_store(
        documents(spark, rows),
        store,
        tokenizer_file(WORD_TOKENIZER_FILE),
        2,
        file_text_bytes=20_000,
    )
    assert 5 < len(list(Path(store).glob("*.zst"))) <= 20
    assert collect_tuples(read_token_store(spark, store)) == expected_rows(rows)
    assert collect_tuples(
        read_token_store(spark, store, spark.range(20).toDF("doc_id"))
    ) == expected_rows(rows)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name, end_id, by_word",
    [(WORD_TOKENIZER_FILE, 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, store, name, end_id, by_word
):
    rng = Random(4)
    fuzzed_rows = [
        (100 + n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12))) for n in range(300)
    ]
    docs = odd_docs.unionByName(documents(spark, fuzzed_rows), allowMissingColumns=True)
    write_token_store(docs, store, tokenizer_file(name), end_id, by_word)
    assert len(list(Path(store).glob("*.zst"))) > 1
    assert collect_tuples(read_token_store(spark, store)) == expected_rows(
        EDGE_CASE_ROWS + fuzzed_rows, name, end_id
    )


@pytest.mark.usefixtures("many_partitions")
def test_reads_only_requested_frames(spark, rows, store):
    write_token_store(
        documents(spark, rows),
        store,
        tokenizer_file(WORD_TOKENIZER_FILE),
        2,
        by_word=True,
    )
    # Corrupt the first frame of the first file so that reading it fails.
    first_file = (
        Path(store)
        / collect_tuples(spark.read.parquet(f"{store}/manifest"), "first_id", "file")[
            0
        ][1]
    )
    first_file.write_bytes(bytes(40) + first_file.read_bytes()[40:])

    requested_ids = frame(
        spark,
        "doc_id bigint",
        [(doc_id,) for doc_id in (2, 2, 3, 200, 398, -5, 999, None)],
    )
    assert collect_tuples(read_token_store(spark, store, requested_ids)) == [
        r for r in expected_rows(rows) if r[0] in (2, 200, 398)
    ]
    with pytest.raises(Exception, match="frame 0 is damaged"):
        read_token_store(spark, store).collect()


def test_ignores_orphan_files_from_failed_task_attempts(
    spark, rows, store, monkeypatch
):
    original_write_files = token_store._write_files

    def fail_first_attempt(batches, **kwargs):
        yield from original_write_files(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    monkeypatch.setattr(token_store, "_write_files", fail_first_attempt)
    write_token_store(
        documents(spark, rows),
        store,
        tokenizer_file(WORD_TOKENIZER_FILE),
        2,
        by_word=True,
    )
    assert (
        len(list(Path(store).glob("*.zst")))
        == 2 * spark.read.parquet(f"{store}/manifest").count()
    )
    assert collect_tuples(read_token_store(spark, store)) == expected_rows(rows)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, no_docs, odd_docs, store
):
    write_token_store(no_docs, store, tokenizer_file(WORD_TOKENIZER_FILE), 2)
    assert (
        read_token_store(spark, store).isEmpty()
        and read_token_store(spark, store, odd_docs).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store, tokenizer_file(WORD_TOKENIZER_FILE), 2)


def test_corpus_digests_match_direct_tokenization(spark, corpus_dir, run_sql):
    rows = [
        tuple(row.values())
        for row in run_sql("SELECT doc_id, text FROM documents").to_pylist()
    ]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(rows)]
    assert collect_tuples(stored_token_digests(spark, corpus_dir)) == expected
