"""Queries that repair and parse scrape lines, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.fields import NUMBER_LABELS, TEXT_LABELS
from hearthline.jobs.load import clean_drop_folder
from hearthline.jobs.restore import create_scratch_workspace
from hearthline.plans import identity, parsing, scrape_files
from hearthline.plans.migration import get_province_postal_codes
from hearthline.schemas import ATTRIBUTES_SCHEMA, READING_SCHEMA
from hearthline.sources.snapshot import Snapshot


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).spread("scrape_lines", "line_id")


def _accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.filter_accepted(parsing.split_lines(_lines(spark, data_dir)))


def scrape_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of the drop folder's files, with their load state."""
    return scrape_files.build_file_manifest(Snapshot(spark, data_dir)["scrape_lines"])


def repair_scrape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quotes and legacy delimiters, then split each line into fields or record its rejection reason."""
    lines = parsing.split_lines(_lines(spark, data_dir))
    return lines.select(
        "line_id",
        "source_file",
        "verdict",
        "datetime",
        "title",
        "url",
        "description",
        "field_texts",
    )


def parse_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled text fields of each accepted line into fixed columns."""
    return parsing.with_text_fields(_accepted_lines(spark, data_dir)).selectExpr(
        "line_id", *TEXT_LABELS.values()
    )


def parse_number_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amounts, measurements and list date of each accepted line, repairing prices missing two digits."""
    amount_columns = ["price", "assessment", "assessment_year", "condo_fee"]
    lines = parsing.with_number_fields(_accepted_lines(spark, data_dir))
    return lines.selectExpr(
        "line_id",
        *amount_columns,
        "list_date",
        "days_on_market",
        *NUMBER_LABELS.values()
    )


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit, street, city, postal code and cleaned URL of each accepted line."""
    lines = parsing.with_address(_accepted_lines(spark, data_dir))
    return lines.select(
        "line_id",
        "address",
        "unit",
        "street",
        "city",
        "postal",
        "postal_first",
        "postal_last",
        "url",
    )


def bin_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal place name, peninsula district and location bin of each accepted line."""
    postal_codes = get_province_postal_codes(Snapshot(spark, data_dir)["postal_codes"])
    lines = parsing.with_location(
        parsing.with_address(_accepted_lines(spark, data_dir)), postal_codes
    )
    return lines.select(
        "line_id", "postal", "postal_city", "peninsula", "loc_bin", "bin_rank"
    )


def assign_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing in the pending files its existing property id or the next available one."""
    lines = scrape_files.filter_pending_lines(
        _lines(spark, data_dir), scrape_file_ledger(spark, data_dir)
    )
    listings = parsing.with_text_fields(
        parsing.with_address(parsing.filter_accepted(parsing.split_lines(lines))),
        ["mls_no"],
    )
    property_ids = identity.assign_property_ids(
        listings, Snapshot(spark, data_dir)["listing_properties"]
    )
    return property_ids.select(
        "address", "unit", "mls_no", "prop_id", "is_new", "first_file", "n_lines"
    )


def clean_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending text files into typed listing rows with their ids, quarantining rejected lines."""
    snapshot = Snapshot(spark, data_dir)
    cleaned = clean_drop_folder(
        create_scratch_workspace(
            snapshot, "scrape_lines", "listing_properties", "postal_codes"
        )
    )
    with_line_ids = scrape_files.with_archive_ids(cleaned, snapshot["scrape_lines"])
    return with_line_ids.selectExpr(
        "line_id",
        "source_file",
        "prop_id",
        "update_id",
        *READING_SCHEMA.names,
        *ATTRIBUTES_SCHEMA.names
    )


def unknown_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scraped fields that match no known label, to detect changes in the site's layout."""
    return scrape_files.find_unknown_labels(_lines(spark, data_dir))


def scrape_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file that are duplicated, rejected, or missing a required field."""
    return scrape_files.file_quality_metrics(_lines(spark, data_dir))
