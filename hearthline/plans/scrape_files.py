"""File load state, data quality metrics and unknown field labels, derived from a table of scrape lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    regexp_extract,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from hearthline.functions.fields import has_known_label
from hearthline.operators.keys import lookup_join
from hearthline.operators.ordering import with_row_number_per_key
from hearthline.plans import parsing
from hearthline.sources.drop_folder import (
    DONE,
    IGNORED,
    PENDING,
    SCRAPE_FILE_PATTERN,
    SUPERSEDED,
)

MAX_LISTED_FILES = 1000


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its date, run number and load state."""
    date_part, run_part, suffix = (
        regexp_extract("source_file", rf"\A{SCRAPE_FILE_PATTERN}\z", group)
        for group in (1, 2, 3)
    )
    stem = when(suffix != "", concat(date_part, run_part)).otherwise(col("source_file"))
    state = (
        when(suffix == "", IGNORED)
        .when(suffix == "done", DONE)
        .when(bool_or(suffix == "done").over(Window.partitionBy(stem)), SUPERSEDED)
        .otherwise(PENDING)
    )
    files = lines.groupBy("source_file").agg(expr("count(*) AS n_lines"))
    return files.select(
        "source_file",
        state.alias("file_state"),
        regexp_replace(date_part, r"\A(?!0000)(....)(..)(..)|.+", "$1-$2-$3")
        .try_cast("date")
        .alias("file_date"),
        run_part.try_cast("int").alias("run_no"),
        "n_lines",
    )


def filter_pending_lines(
    lines: DataFrame, manifest: DataFrame, max_listed_files: int = MAX_LISTED_FILES
) -> DataFrame:
    """Return the lines of the files that still need loading.

    Usually few files are pending, so an IN filter is pushed down to the scan. A large backlog uses a semi join.
    """
    pending_files = manifest.where(col("file_state") == PENDING).select("source_file")
    file_names = [row.source_file for row in pending_files.take(max_listed_files + 1)]
    if len(file_names) <= max_listed_files:
        return lines.where(col("source_file").isin(file_names))
    return lookup_join(lines, pending_files, ["source_file"], "left_semi")


def with_archive_ids(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the per-file line numbers of rows read from text files with the matching ``line_id`` in ``lines``."""
    line_id_lookup = with_row_number_per_key(
        lines.select("source_file", "line_id"), ["source_file"], ["line_id"], "line_no"
    )
    return df.withColumnRenamed("line_id", "line_no").join(
        line_id_lookup, ["source_file", "line_no"]
    )


def file_quality_metrics(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that are duplicated, rejected, or missing a required field."""
    verdicts = [parsing.OK, parsing.NO_LETTERS, parsing.BAD_TIME, parsing.NO_TITLE]
    required_columns = {
        "mls": "mls_no",
        "status": "status",
        "price": "price",
        "postal": "postal",
    }
    conditions = {f"n_{verdict}": f"verdict = '{verdict}'" for verdict in verdicts}
    conditions |= {
        f"n_no_{name}": f"verdict = '{parsing.OK}' AND {column} IS NULL"
        for name, column in required_columns.items()
    }
    # Detect duplicates with a collision-resistant hash to avoid shuffling the raw text.
    return (
        parsing.parse_lines(
            lines.withColumn("digest", unhex(sha2("raw_line", 256))), ["status"]
        )
        .groupBy("source_file")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(*) - count(DISTINCT digest) AS n_repeated"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )


def find_unknown_labels(lines: DataFrame) -> DataFrame:
    """Summarise the fields that match no known label, grouped by the text before their colon."""
    unknown_fields = F.filter("field_texts", lambda field: ~has_known_label(field))
    label = expr(
        "IF(contains(field, ':'), trim(substring_index(field, ':', 1)), '(none)') AS field_label"
    )
    counts_per_line = (
        parsing.filter_accepted(parsing.split_lines(lines))
        .withColumn("field", explode(unknown_fields))
        .groupBy(label, "source_file", "line_id", "datetime")
        .agg(expr("count(*) AS n_fields"), F.min("field").alias("example"))
    )
    return counts_per_line.groupBy("field_label").agg(
        F.sum("n_fields").alias("n_fields"),
        expr("count(*) AS n_lines"),
        count_distinct("source_file").alias("n_files"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.min("example").alias("example"),
    )
