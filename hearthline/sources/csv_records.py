"""Parallel record splitting for large CSV files with multiline quoted fields.

A task that starts in the middle of a file cannot know whether it is inside a quoted field, so it speculatively
parses each *block* of a few thousand lines for both initial states. A window over one narrow summary row per
block then resolves the actual state. Only the lines of multiline records are grouped; single-line records
pass through.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    max_by,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hearthline.sources.scratch import materialize

# A quote opens a field only as its first character. Inside a quoted field, quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
UNQUOTED_FIELD_PATTERN = r'(?:[^",][^,]*)?'
UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{QUOTED_TEXT_PATTERN}")?{UNQUOTED_FIELD_PATTERN},)*"{QUOTED_TEXT_PATTERN}'
)

# Match lines that end inside a quoted field, when starting outside and inside one respectively.
OPENS_QUOTE_PATTERN = rf"\A{UNCLOSED_QUOTE_PATTERN}\z"
STAYS_IN_QUOTE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:"{UNQUOTED_FIELD_PATTERN},{UNCLOSED_QUOTE_PATTERN})?\z'
)

# Whether the record continues on the next line, and the row ID of its first line (null if in an earlier block).
PARSE_STATE_TYPE = "struct<goes_on: boolean, start: bigint>"
SPECULATIVE_LINES_SCHEMA = f"""file bigint, split bigint, slot bigint, line binary, block bigint,
    if_outside {PARSE_STATE_TYPE}, if_inside {PARSE_STATE_TYPE}"""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of each ``record``, unordered. Headers and blank lines between records are skipped.

    If a file's first line ends in CRLF, all of its CRLFs are normalized to LF, matching Spark's CSV reader.
    A file with an unterminated quoted field or CR-only line endings raises an error.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS slot",
        "binary(value) AS line",
    )
    # Materialize, because a second scan could produce different splits after executors are added or removed.
    speculative_lines = materialize(
        lines.mapInArrow(
            _parse_blocks_speculatively, SPECULATIVE_LINES_SCHEMA
        ).withColumn("line", expr("string(line)"))
    )
    resolved_lines = (
        speculative_lines.join(
            materialize(_resolve_block_states(speculative_lines)), "block"
        )
        .withColumn("guess", expr("IF(carried IS NULL, if_outside, if_inside)"))
        .withColumn("start", coalesce("guess.start", "carried"))
        .withColumn(
            "line",
            expr(
                r"IF(has_crlf AND endswith(line, '\r'), left(line, length(line) - 1), line)"
            ),
        )
        .where("start != header")
    )
    is_single_line = expr("start = slot AND NOT guess.goes_on")
    record_text = array_join(
        sort_array(collect_list(struct("split", "slot", "line")))["line"], "\n"
    )
    multiline_records = (
        resolved_lines.where(~is_single_line)
        .groupBy("start")
        .agg(record_text.alias("record"))
        .select("record")
    )
    return multiline_records.union(
        resolved_lines.where(is_single_line & (col("line") != "")).select("line")
    )


def _resolve_block_states(speculative_lines: DataFrame) -> DataFrame:
    """Return each block's initial parse state, along with its file's ``header`` row ID and ``has_crlf`` flag.

    ``carried`` is the first row ID of the record that continues into the block, or null if there is none.
    """

    def end_state(state_col: str) -> Column:
        # Aggregating the whole struct would force a sort-based aggregation over all lines.
        continues = max_by(f"{state_col}.goes_on", "slot")
        start = F.max(f"{state_col}.start")
        return struct(continues.alias("goes_on"), start.alias("start")).alias(state_col)

    blocks = speculative_lines.groupBy("file", "split", "block").agg(
        end_state("if_outside"),
        end_state("if_inside"),
        expr(r"min(slot) FILTER (WHERE line NOT IN ('', '\r')) AS first_text"),
        expr(r"bool_or(slot = block AND endswith(line, '\r')) AS has_crlf"),
        expr(
            r"bool_or(slot = block AND instr(line, '\r') BETWEEN 1 AND length(line) - 1) AS has_bare_cr"
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("if_outside.goes_on")
    stays_in_quote = col("if_inside.goes_on")
    parity_offset = last(
        when(opens_quote == stays_in_quote, opens_quote.cast("int") + col("flips")),
        ignorenulls=True,
    ).over(file_window)
    last_start = expr("IF(inside, if_inside.start, if_outside.start)")
    has_unclosed_quote = col("goes_on") & isnull(lead("block").over(file_window))
    validated_block = (
        when(
            first("has_bare_cr").over(file_window),
            raise_error("a CSV file's lines do not end in line feeds"),
        )
        .when(has_unclosed_quote, raise_error("a CSV file ends inside a quoted cell"))
        .otherwise(col("block"))
    )
    return (
        blocks.withColumn(
            "flips",
            F.sum((opens_quote & ~stays_in_quote).cast("int")).over(file_window),
        )
        .withColumn("goes_on", (zeroifnull(parity_offset) + col("flips")) % 2 == 1)
        .withColumn("inside", lag("goes_on", default=False).over(file_window))
        .select(
            validated_block.alias("block"),
            when(
                col("inside"), last(last_start, ignorenulls=True).over(preceding_window)
            ).alias("carried"),
            first("first_text", ignorenulls=True).over(file_window).alias("header"),
            first("has_crlf").over(file_window).alias("has_crlf"),
        )
    )


def _parse_blocks_speculatively(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks at file split boundaries and parse each block for both initial states.

    A block is identified by its first row ID (``slot``).
    """
    for batch in filter(len, batches):
        is_boundary = (np.diff(batch["file"].to_numpy()) != 0) | (
            np.diff(batch["split"].to_numpy()) != 0
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            block = batch[start:end]
            row_ids = block["slot"].to_numpy()
            opens_quote, stays_in_quote = (
                np.array(pc.match_substring_regex(block["line"], pattern))
                for pattern in (OPENS_QUOTE_PATTERN, STAYS_IN_QUOTE_PATTERN)
            )
            new_columns = [
                np.full(len(block), row_ids[0]),
                *(
                    _compute_parse_states(
                        row_ids, opens_quote, stays_in_quote, starts_in_quote
                    )
                    for starts_in_quote in (False, True)
                ),
            ]
            names = [*block.schema.names, "block", "if_outside", "if_inside"]
            yield pa.record_batch([*block.columns, *new_columns], names=names)


def _compute_parse_states(
    row_ids: np.ndarray,
    opens_quote: np.ndarray,
    stays_in_quote: np.ndarray,
    starts_in_quote: bool,
) -> pa.StructArray:
    """Compute each line's parse state from the block's initial quote state.

    A line preserves the state, toggles it, or resets it to a fixed value, so only toggles since the last reset matter.
    """
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_in_quote)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_in_quote, np.arange(1, len(row_ids) + 1), 0)
    )
    continues = (
        np.append(starts_in_quote, opens_quote ^ toggle_parity)[last_reset]
        ^ toggle_parity
    )
    record_starts = np.maximum.accumulate(
        np.where(np.append(starts_in_quote, continues[:-1]), -1, row_ids)
    )
    return pa.StructArray.from_arrays(
        [pa.array(continues), pa.array(record_starts, mask=record_starts < 0)],
        ["goes_on", "start"],
    )
