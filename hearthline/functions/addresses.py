"""Column expressions for addresses, postal codes, URLs and location classification."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_replace, replace, when

from hearthline import vocabulary as words
from hearthline.functions.text import first_match, translate, remove_first

POSTAL_CODE = r"[A-Za-z][0-9][A-Za-z][ -]?[0-9][A-Za-z][0-9]"

# Patterns stripped from an address, in this order, before the gazetteer lookup.
SEARCH_NOISE_PATTERNS = [
    r"\AUnit [0-9]+ ",
    r"\A[0-9]+-",
    r"\ALot ",
    r", Nova Scotia - For Sale \$[0-9]+,[0-9]+",
    r"[/><]",
]
SEARCH_REGION = "NS, Canada"


def extract_postal_code(title: Column) -> Column:
    """Extract the first postal code from a page title, without normalizing it."""
    return first_match(title, POSTAL_CODE)


def remove_postal_code(title: Column, postal_code: Column) -> Column:
    """Remove the first occurrence of ', ' followed by the postal code from the title."""
    return remove_first(title, concat(lit(", "), postal_code))


def extract_unit(address: Column) -> Column:
    """Extract the first unit number ('12' from 'Unit 12'), or null if there is none."""
    return first_match(address, r"(?<=Unit )[0-9]+")


def remove_unit(address: Column) -> Column:
    """Strip the unit, leaving the building address."""
    return regexp_replace(address, r"Unit [0-9]+ ", "")


def prepend_unit(unit: Column, address: Column) -> Column:
    """Prefix the address with its unit, if any, as in '12-5 Main Street'. A null address returns null."""
    return when(address.isNotNull(), concat_ws("-", unit, address))


def remove_print_flag(url: Column) -> Column:
    """Remove the print parameter so the URL opens the listing rather than the print dialogue."""
    return replace(url, lit("&print=1"))


def search_text(address: Column) -> Column:
    """Normalize an address into its gazetteer lookup key."""
    for pattern in SEARCH_NOISE_PATTERNS:
        address = regexp_replace(address, pattern, "")
    return when(address.contains(SEARCH_REGION), address).otherwise(
        concat(address, lit(f", {SEARCH_REGION}"))
    )


def peninsula_district(postal_prefix: Column) -> Column:
    """Map a postal prefix to its district, or null if it is outside the peninsula."""
    return translate(postal_prefix, words.PENINSULA_DISTRICTS)


def location_bin(postal_prefix: Column, postal_city: Column) -> Column:
    """Return the most specific location bin for a postal prefix and city."""
    return (
        when(postal_prefix.isin(*words.PENINSULA_DISTRICTS), words.PENINSULA)
        .when(postal_city.contains("Halifax"), words.OFF_PENINSULA)
        .when(postal_city.contains("Dartmouth"), words.DARTMOUTH)
        .when(postal_prefix.rlike(words.METRO_PREFIX_PATTERN), words.OTHER_METRO)
        .otherwise(words.REST_OF_PROVINCE)
    )


def market_area(loc_bin: Column, postal_prefix: Column) -> Column:
    """Return the district for peninsula locations, and the location bin otherwise."""
    return when(
        loc_bin == words.PENINSULA, peninsula_district(postal_prefix)
    ).otherwise(loc_bin)
