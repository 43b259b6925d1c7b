"""Parse the labelled fields of a listing sheet, which can appear in any order and may repeat.

Each line's fields are an array, as are the extracted values (one per requested label). Array functions
avoid a shuffle and, unlike one expression per column, keep the generated code small enough for the JVM
to compile.
"""

import re
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    get,
    lit,
    regexp_extract,
    reverse,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from hearthline.functions.text import text_array, bind_once, remove_first

# Listing sheet labels mapped to their output columns. Labels must not contain commas.
TEXT_LABELS = {
    "Status:": "status",
    "MLS® #": "mls_no",
    "PID": "pid",
    "Type": "prop_type",
    "Style": "style",
    "Building Style": "building_style",
    "Lot Size": "lot_size",
    "Listed By": "agent",
    "Compliments of:": "compliments_of",
    "Sewer:": "sewer",
    "Water:": "water",
    "Heating:": "heating",
    "Fuel Type:": "fuel_type",
    "Land Features:": "land_features",
    "Features:": "features",
    "Foundation:": "foundation",
    "Basement:": "basement",
    "Driveway/Pkg:": "driveway",
    "Utilities:": "utilities",
    "Roof:": "roof",
    "Flooring:": "flooring",
    "Garage:": "garage",
    "Garage Type:": "garage_type",
    "Waterfront:": "waterfront",
    "Rental Equipment:": "rental_equipment",
    "Exterior:": "exterior",
    "Elementary School:": "school_elem",
    "Jr High School:": "school_jrhigh",
    "High School:": "school_high",
}
NUMBER_LABELS = {
    "Sq. Footage": "sqft_mla",
    "Total Fin Sq. Footage": "sqft_tla",
    "Prov. Parcel Size": "parcel_size",
    "Bedrooms:": "bedrooms",
    "Bathrooms:": "bathrooms",
    "Building Age:": "building_age",
}
OTHER_LABELS = {
    "Price": "price",
    "Assessment": "assessment",
    "Condo Fee": "condo_fee",
    "List Date": "list_date",
}

# Placeholders that listing sheets use for missing values.
NULL_MARKERS = ["", "N/A", "None"]

# Up to this many labels, prefiltering by label is cheaper than extracting the label of every field.
SMALL_LABEL_SET_SIZE = 10


def label_pattern(labels: Iterable[str]) -> str:
    """Build a regex for the leftmost label. A first-character lookahead skips the alternation at most positions."""
    label_list = list(labels)
    first_chars = "".join(sorted({re.escape(label[0]) for label in label_list}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, label_list))})"


def has_known_label(field: Column) -> Column:
    return field.rlike(label_pattern([*TEXT_LABELS, *NUMBER_LABELS, *OTHER_LABELS]))


def filter_fields_by_labels(
    fields: Column | str, labels: Iterable[Column | str]
) -> Column:
    """Return the fields that contain any of the labels."""
    return F.filter(fields, lambda field: reduce(or_, map(field.contains, labels)))


def last_field_containing(fields: Column | str, labels: Iterable[str]) -> Column:
    """For each label, return the last field that contains it as a substring, or null."""
    return transform(
        text_array(labels),
        lambda label: try_element_at(filter_fields_by_labels(fields, [label]), lit(-1)),
    )


def last_field_by_label(
    fields: Column | str, labels: Iterable[str], all_labels: Iterable[str]
) -> Column:
    """For each label, return the last field where it is the leftmost match among ``all_labels``, or null."""
    pattern = label_pattern(all_labels)

    def select_fields(reversed_fields: Column) -> Column:
        def lookup_by_label(label_csv: Column) -> Column:
            return transform(
                text_array(labels),
                lambda label: get(reversed_fields, find_in_set(label, label_csv) - 1),
            )

        field_labels = transform(
            reversed_fields, lambda field: regexp_extract(field, pattern, 0)
        )
        return bind_once(concat_ws(",", field_labels), lookup_by_label)

    return bind_once(reverse(fields), select_fields)


def text_values(fields: Column | str, labels: Collection[str]) -> Column:
    """Extract the value of each text label, known or new, mapping Yes/No to TRUE/FALSE and null markers to null."""
    # Sort longest first, so the longer label matches when two start at the same position.
    all_labels = sorted(dict.fromkeys([*TEXT_LABELS, *labels]), key=len, reverse=True)
    matches = last_field_by_label(
        (
            filter_fields_by_labels(fields, labels)
            if len(labels) <= SMALL_LABEL_SET_SIZE
            else fields
        ),
        labels,
        all_labels,
    )
    values = zip_with(
        matches,
        text_array(labels),
        lambda field, label: trim(remove_first(field, label)),
    )
    return transform(
        values,
        lambda v: when(v == "Yes", "TRUE")
        .when(v == "No", "FALSE")
        .when(~v.isin(NULL_MARKERS), v),
    )


def parse_identifier(text: Column) -> Column:
    """Cast a string of 1 to 18 digits to bigint. Return null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
