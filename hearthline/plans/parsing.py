"""Parse raw scrape lines into typed listing rows.

Each ``with_...`` step adds columns and keeps the existing ones, and Spark prunes the steps whose columns a
query does not use. Rejected lines pass through with nulls. Only the postal lookup requires a join.
"""

from collections.abc import Collection, Iterable
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    datediff,
    get,
    inline,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from hearthline.functions import addresses, fields
from hearthline.functions.dates import parse_scrape_time, utc_date
from hearthline.functions.numbers import money_in, number_in, repair_price, update_id
from hearthline.functions.text import first_match, category_rank, bind_once
from hearthline.operators.keys import lookup_join
from hearthline.vocabulary import LOCATION_BINS

OK = "ok"
NO_LETTERS = "no_letters"
BAD_TIME = "bad_time"
NO_TITLE = "no_title"

# Legacy files are comma-delimited. A comma is a delimiter after the timestamp, before a URL, or before
# an uppercase letter or a second comma. That second comma is only a delimiter if a URL follows it.
# Scanning a line is the expensive part of repairing it, so one pattern covers all three cases.
LEGACY_DELIMITER_PATTERN = r",(?:(?<=[0-9]{2}\.[0-9]{6},)|(?=https)|([A-Z]|,(?!https)))"

# Each line starts with the timestamp, title, URL and description, followed by labelled fields.
NUM_FIXED_CELLS = 4

TEXT_COLUMNS = tuple(fields.TEXT_LABELS.values())

# Text columns required for a reading. The rest are property attributes.
READING_TEXT_COLUMNS = ("status", "mls_no")


def split_lines(lines: DataFrame) -> DataFrame:
    """Repair and split each ``raw_line``, adding its validation status (``verdict``) and, if 'ok', its cells."""
    # The single-row generator stops Spark from inlining the repair expressions into every downstream filter.
    return lines.select("*", inline(array(_split_line_expr()))).selectExpr(
        "* EXCEPT (_parts)", "_parts.*"
    )


@cache
def _split_line_expr() -> Column:
    """Return a struct of the validation status and cells. Cached because the large expression is slow to build."""
    raw_line = col("raw_line")

    def validate_line(cells: Column, timestamp: Column) -> Column:
        title, url, description = (
            get(cells, index) for index in range(1, NUM_FIXED_CELLS)
        )
        verdict = (
            when(~raw_line.rlike("[A-Za-z]"), NO_LETTERS)
            .when(timestamp.isNull(), BAD_TIME)
            .when(title != "", OK)
            .otherwise(NO_TITLE)
        )
        parts = struct(
            timestamp.alias("datetime"),
            title.alias("title"),
            when(url != "", url).alias("url"),
            when(description != "", description).alias("description"),
            array_remove(F.slice(cells, NUM_FIXED_CELLS + 1, size(cells)), "").alias(
                "field_texts"
            ),
        )
        return bind_once(
            verdict,
            lambda status: struct(
                status.alias("verdict"), when(status == OK, parts).alias("_parts")
            ),
        )

    unquoted = when(raw_line.contains('"'), replace(raw_line, lit('"'))).otherwise(
        raw_line
    )
    repaired = regexp_replace(unquoted, LEGACY_DELIMITER_PATTERN, "\t$1")
    trimmed = transform(split(repaired, "\t"), lambda cell: trim(cell))
    return bind_once(
        trimmed,
        lambda cells: bind_once(
            parse_scrape_time(get(cells, 0)), lambda ts: validate_line(cells, ts)
        ),
    )


def filter_accepted(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines.where(col("verdict") == OK)


def filter_rejected(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line id and rejection reason."""
    return lines.where(col("verdict") != OK).select(
        "source_file", "line_id", "verdict", "raw_line"
    )


def with_text_fields(
    lines: DataFrame, columns: Collection[str] = TEXT_COLUMNS
) -> DataFrame:
    """Extract the requested labelled text fields into columns. The listing number and parcel id are parsed as numbers."""
    selected_labels = {
        label: column
        for label, column in fields.TEXT_LABELS.items()
        if column in columns
    }
    extracted = lines.withColumn(
        "_texts", fields.text_values("field_texts", selected_labels)
    )
    expanded = extracted.selectExpr(
        "* EXCEPT (_texts)", *_array_element_exprs("_texts", selected_labels.values())
    )
    return expanded.withColumns(
        {
            name: fields.parse_identifier(col(name))
            for name in ["mls_no", "pid"]
            if name in columns
        }
    )


def with_number_fields(lines: DataFrame) -> DataFrame:
    """Add the monetary amounts, measurements, list date and derived days on market."""
    return _with_measures(_with_amounts(lines))


def _with_measures(lines: DataFrame) -> DataFrame:
    measures = _array_element_exprs("_measures", fields.NUMBER_LABELS.values())
    return lines.withColumn("_measures", _measures()).selectExpr(
        "* EXCEPT (_measures)", *measures
    )


@cache
def _measures() -> Column:
    labels = fields.NUMBER_LABELS
    return transform(
        fields.last_field_by_label(
            fields.filter_fields_by_labels("field_texts", labels), labels, labels
        ),
        number_in,
    )


def _with_amounts(lines: DataFrame) -> DataFrame:
    for columns in _amount_steps():
        lines = lines.withColumns(columns)
    return lines.drop("_others", "_amounts")


@cache
def _amount_steps() -> list[dict[str, Column]]:
    """Return the ``withColumns`` mappings to apply in order. Each depends on columns added by earlier ones."""
    labels = fields.OTHER_LABELS
    raw_fields = {
        column: get("_others", index) for index, column in enumerate(labels.values())
    }
    amounts = {
        column: get("_amounts", index) for index, column in enumerate(labels.values())
    }
    matching_fields = fields.filter_fields_by_labels("field_texts", labels)
    return [
        {
            "_others": bind_once(
                matching_fields,
                lambda texts: fields.last_field_containing(texts, labels),
            )
        },
        {
            "_amounts": transform("_others", lambda text: money_in(text)),
            "assessment_year": first_match(
                raw_fields["assessment"], r"(?<=\()\d{4}(?=\))"
            ).cast("int"),
            "list_date": first_match(
                raw_fields["list_date"], r"20\d\d-\d\d-\d\d"
            ).try_cast("date"),
        },
        {
            "price": repair_price(amounts["price"]),
            "assessment": amounts["assessment"],
            "condo_fee": amounts["condo_fee"],
            "days_on_market": datediff(utc_date("datetime"), "list_date"),
        },
    ]


def _array_element_exprs(array_column: str, columns: Iterable[str]) -> list[str]:
    return [
        f"{array_column}[{index}] AS {column}" for index, column in enumerate(columns)
    ]


def with_address(lines: DataFrame) -> DataFrame:
    """Split the title into unit, street, city and a normalised postal code, and clean the URL."""
    title = col("title")
    postal_code = col("_code")
    raw_address = col("_written")
    uppercase_code = translate(postal_code, ascii_lowercase, ascii_uppercase)
    return (
        lines.withColumn("_code", addresses.extract_postal_code(title))
        .withColumn("_written", addresses.remove_postal_code(title, postal_code))
        .withColumns(
            {
                "address": addresses.remove_unit(raw_address),
                "unit": addresses.extract_unit(raw_address),
                "postal_first": substring(uppercase_code, 1, 3),
                "postal_last": substring(uppercase_code, -3, 3),
                "url": addresses.remove_print_flag(col("url")),
            }
        )
        .withColumns(
            {
                "street": substring_index("address", ", ", 1),
                "city": get(split("address", ", ", 2), 1),
                "postal": concat("postal_first", lit(" "), "postal_last"),
            }
        )
        .drop("_code", "_written")
    )


def with_location(listings: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add the postal place name, the peninsula district and the location bin with its rank."""
    places = postal_codes.groupBy(col("postal_code").alias("postal")).agg(
        F.min("place_name").alias("postal_city")
    )
    prefix = col("postal_first")
    return (
        lookup_join(listings, places, ["postal"])
        .withColumn("peninsula", addresses.peninsula_district(prefix))
        .withColumn("loc_bin", addresses.location_bin(prefix, col("postal_city")))
        .withColumn("bin_rank", category_rank(col("loc_bin"), LOCATION_BINS))
    )


def parse_lines(
    lines: DataFrame, text_columns: Collection[str] = TEXT_COLUMNS
) -> DataFrame:
    """Parse the fields that need no lookup. The raw text is kept only for rejected lines."""
    parsed = with_text_fields(
        with_number_fields(with_address(split_lines(lines))), {"mls_no", *text_columns}
    )
    return _finalise_parsed(parsed)


def parse_readings(lines: DataFrame) -> DataFrame:
    """Like ``parse_lines``, but defer the measurements and property text attributes to ``with_attributes``.

    Most lines belong to listings that are already stored, and a load never needs their attributes.
    """
    parsed = with_text_fields(
        _with_amounts(with_address(split_lines(lines))), READING_TEXT_COLUMNS
    )
    # Fields never contain tabs, and a single string is cheaper to store than an array.
    return _finalise_parsed(
        parsed.withColumn("joined_fields", array_join("field_texts", "\t"))
    )


def with_attributes(readings: DataFrame) -> DataFrame:
    """Parse the attributes deferred by ``parse_readings``. Spark pushes filters on other columns below this step."""
    lines = readings.withColumn("field_texts", split("joined_fields", "\t"))
    parsed = with_text_fields(
        _with_measures(lines), set(TEXT_COLUMNS) - set(READING_TEXT_COLUMNS)
    )
    return parsed.drop("joined_fields", "field_texts")


def _finalise_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            "update_id": update_id("datetime", col("mls_no")),
            "raw_line": when(col("verdict") != OK, col("raw_line")),
        }
    ).drop("title", "field_texts")
