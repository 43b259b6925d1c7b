"""Tests for the cuckoo filter and for incremental line deduplication against a full recount."""

from random import Random

import numpy as np
import pytest

from hearthline.llm import cross_check
from hearthline.llm.cuckoo import CuckooFilter
from hearthline.llm.line_dedup import LineIndex, drop_repeated_lines
from hearthline.llm.queries import deduplicated_line_digests
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.brute_force import deduplicate_lines
from tests.llm.samples import LONG_TEXT, documents

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def count_fingerprints(index: LineIndex) -> int:
    return sum(
        np.count_nonzero(CuckooFilter(slots).slots)
        for (slots,) in collect_tuples(index.filters, "slots")
    )


def test_cuckoo_filter_supports_lookup_and_removal():
    retained_keys, removed_keys, absent_keys = np.split(
        np.random.default_rng(1).integers(-(2**63), 2**63, 200_000), [6000, 11_000]
    )
    cuckoo = CuckooFilter(
        bytes(CuckooFilter.holding(np.concatenate([retained_keys, removed_keys])))
    )
    assert (
        cuckoo.contains(removed_keys).all()
        and cuckoo.contains(absent_keys).mean() < 3e-4
    )
    cuckoo.remove(removed_keys)
    assert (
        cuckoo.contains(retained_keys).all()
        and cuckoo.contains(removed_keys).mean() < 2e-3
    )


def test_cuckoo_filter_reaches_high_load_factor_before_insert_fails():
    cuckoo = CuckooFilter(bytes(2 * 1024))
    keys = np.arange(1100) * 211
    assert cuckoo.add(keys[:940]) and cuckoo.contains(keys[:940]).all()
    assert not cuckoo.add(keys[940:])


def test_key_normalisation_thresholds_and_retained_occurrences(spark):
    long_line = "exactly twenty chars"
    short_line = "ñineteen characters"
    accented_line = "É is not lower-cased here"
    rows = [
        (1, f" \t{long_line.upper()}\r\n{short_line}\n{accented_line}\n{long_line}\n"),
        (2, f"{long_line}\v"),
        (3, f"{short_line}\n{accented_line}\n{accented_line}\n{accented_line}"),
        (4, f"{long_line}\n{short_line}\n\n{accented_line.lower()}\n{long_line}"),
        (5, f" {long_line}"),
    ]
    actual = collect_tuples(
        drop_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert actual[:2] == [(1, f"{short_line}\n{accented_line}\n", 5, 2), (2, "", 1, 1)]
    assert [row[:2] for row in actual[2:]] == rows[2:]


@pytest.mark.usefixtures("many_partitions")
def test_incremental_inserts_and_deletes_match_full_recount(spark, tmp_path):
    rng = Random(2)
    lines = [f"This is line number {number} of the pool" for number in range(400)]
    rows = [
        (n, "\n".join(["A footer that every page shows", *rng.choices(lines, k=6)]))
        for n in range(240)
    ]
    first_batch = rows[:40]
    second_batch = rows[30:]
    deleted_rows = rows[100:]
    all_docs = documents(spark, rows)

    initial_index = LineIndex.empty(spark, shards=3).insert(
        documents(spark, first_batch)
    )
    initial_index.insert(documents(spark, second_batch)).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    reduced_index = full_index.delete(
        documents(spark, [*deleted_rows, (999, None)]).select("doc_id")
    )
    for index, indexed_rows in [
        (initial_index, first_batch),
        (full_index, rows),
        (reduced_index, rows[:100]),
    ]:
        assert collect_tuples(
            index.apply(all_docs), *RESULT_COLUMNS
        ) == deduplicate_lines(rows, indexed_rows)
        assert count_fingerprints(index) == index.counts.where("n_docs >= 3").count()

    empty_index = reduced_index.delete(all_docs)
    assert (
        empty_index.counts.isEmpty()
        and empty_index.references.isEmpty()
        and count_fingerprints(empty_index) == 0
    )


def test_shard_count_doubles_with_frequent_keys_and_delete_works_after_resharding(
    spark,
):
    rows = [
        (n, "\n".join(f"Line {line} of the chapter {n // 3}" for line in range(10)))
        for n in range(90)
    ]
    all_docs = documents(spark, rows)
    new_docs = documents(spark, rows[9:])
    initial_index = LineIndex.empty(spark, shards=1, shard_keys=50).insert(
        documents(spark, rows[:9])
    )
    resharded_index = initial_index.insert(new_docs)
    assert (
        initial_index.rule.shards,
        resharded_index.rule.shards,
        resharded_index.filters.count(),
        count_fingerprints(resharded_index),
    ) == (1, 8, 8, 300)
    assert collect_tuples(
        resharded_index.apply(all_docs), *RESULT_COLUMNS
    ) == deduplicate_lines(rows, rows)
    assert (
        count_fingerprints(resharded_index.delete(new_docs))
        == count_fingerprints(initial_index)
        == 30
    )


def test_deduplicates_batch_against_index_and_itself_without_updating_index(spark):
    rows = [
        (
            n,
            f"A footer that every page shows\nThe heading of chapter {n // 3}\npage {n}",
        )
        for n in range(7)
    ]
    index = LineIndex.empty(spark).insert(documents(spark, rows[:2]))
    assert collect_tuples(
        index.deduplicate(documents(spark, rows[1:])), *RESULT_COLUMNS
    ) == deduplicate_lines(rows[1:], rows)
    assert index.references.count() == 4


def test_edge_case_rows_preserve_columns_and_duplicates_count_as_one_document(
    spark, odd_docs
):
    duplicate_text = "The same row comes twice, word for word"
    extra_docs = documents(
        spark,
        [
            (7, f"{LONG_TEXT}\n{duplicate_text}"),
            (8, LONG_TEXT),
            (None, LONG_TEXT),
            (7, "other\ntext"),
        ],
    )
    result_df = drop_repeated_lines(
        odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    )
    assert result_df.columns == odd_docs.columns
    rows = collect_tuples(result_df, *RESULT_COLUMNS)
    assert [row for row in rows if row[3]] == [
        (6, "", 1, 1),
        (7, duplicate_text, 2, 1),
        (None, "", 1, 1),
    ]
    assert len(rows) == 14 and rows[1:3] == [(1, None, 1, 0), (2, "", 1, 0)]


def test_document_with_many_lines_takes_linear_time_with_downstream_filter(spark):
    footer = "A footer that every page shows"
    rows = [(1, f"kept\n{footer}\n" * 100_000), (2, footer), (3, footer)]
    result_df = drop_repeated_lines(documents(spark, rows)).where("text != ''")
    assert collect_tuples(result_df, *RESULT_COLUMNS) == [
        (1, "kept\n" * 100_000, 200_001, 100_000),
        (3, footer, 1, 0),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert drop_repeated_lines(no_docs).isEmpty()


def test_corpus_digests_match_reference_sql(spark, corpus_dir, run_sql):
    assert_same_rows(
        deduplicated_line_digests(spark, corpus_dir),
        run_sql(cross_check.DEDUPLICATED_LINE_DIGESTS_SQL),
    )
