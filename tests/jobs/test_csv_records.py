"""Tests comparing split reads of large CSV files with Spark's whole-file reader. All data is synthetic."""

import csv
import gzip
from random import Random

import pytest

from hearthline.schemas import LONG, STRING, struct
from hearthline.sources.csv_files import read_csv
from tests.helpers import collect_tuples

SCHEMA = struct(row_no=LONG, text=STRING, note=STRING)
CELL_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    '"',
    '""',
    ",",
    '","',
    " ",
    "airy",
    "🏡",
    "\\",
    "7,a,b\n",
]


@pytest.fixture(autouse=True)
def tiny_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        }
    )


def write_csv_file(file, rows: list[tuple], line_terminator: str = "\n") -> None:
    with file.open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator=line_terminator).writerows(
            [("Row No", "Text", "Note"), *rows]
        )


def make_random_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (n, *("".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(1, 9))) for _ in "ab"))
        for n in range(count)
    ]


def test_parallel_read_handles_multiline_fields_spanning_splits(spark, tmp_path):
    rows = make_random_rows(1, 2000)
    rows[700] = (700, "7,looks like,a record\n" * 1000, "end")
    write_csv_file(tmp_path / "large.csv", rows)
    split_df = read_csv(spark, str(tmp_path / "large.csv"), SCHEMA, split_above=0)
    assert collect_tuples(split_df) == rows and len(split_df.inputFiles()) > 15


def test_split_and_unsplit_reads_return_same_rows(spark, tmp_path):
    write_csv_file(tmp_path / "unix.csv", make_random_rows(2, 400))
    write_csv_file(tmp_path / "dos.csv", make_random_rows(3, 400), "\r\n")
    edge_case_lines = [
        "",
        "Row No,Text,Note",
        '1,a 5" pipe,x',
        "",
        '2,"",',
        '3,6" and 7","two\n\nlines"',
        '4, "pad,"cr\r"',
    ]
    (tmp_path / "odd.csv").write_text("\n".join(edge_case_lines), newline="")
    (tmp_path / "marked.csv").write_text(
        '﻿"Row No",Text,Note\n5,"a\nb",c\n', encoding="utf-8"
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'Row No,Text,Note\n6,"a\nb",c\n')
    )
    (tmp_path / "bare.csv").write_text("Row No,Text,Note\n")
    unsplit_rows, split_rows = (
        collect_tuples(read_csv(spark, str(tmp_path), SCHEMA, split_above=size))
        for size in (10**9, 0)
    )
    assert split_rows == unsplit_rows and len(unsplit_rows) == 806


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('row_no,text,note\n1,a,"never closed\n2,b,c\n', "ends inside a quoted cell"),
        ("row_no,text,note\r1,a,b\r2,b,c\r", "do not end in line feeds"),
        ("row_no,text,note\nfirst,a,b\n", "MALFORMED_RECORD"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, text, complaint):
    (tmp_path / "broken.csv").write_text(text, newline="")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path / "broken.csv"), SCHEMA, split_above=0).collect()
