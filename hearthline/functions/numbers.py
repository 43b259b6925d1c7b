"""Parse numbers from listing text and format them for the report."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_number,
    lit,
    log10,
    replace,
    rint,
    substring,
    unix_seconds,
    when,
)

from hearthline.functions.text import first_match, bind_once

# Amount and measurement formats in listing sheets. MONEY_PATTERN excludes cents and stops after two comma groups.
MONEY_PATTERN = r"\$\d*,?\d*,*\d+"
NUMBER_PATTERN = r"\d*,?\d*,*\d+\.*\d*"
FULL_MONEY_PATTERN = r"\$\d[\d,]*(\.\d+)?"

# Scraped prices below this threshold are missing their last two digits.
MIN_FULL_PRICE = 10_000


def money_in(text: Column, *, in_full: bool = False) -> Column:
    """Extract the first dollar amount from the text, or null. ``in_full`` also parses cents and billions."""
    return _read(text, FULL_MONEY_PATTERN if in_full else MONEY_PATTERN)


def number_in(text: Column) -> Column:
    """Extract the first number from the text, or null."""
    return _read(text, NUMBER_PATTERN)


def _read(text: Column, pattern: str) -> Column:
    """Parse the first match as a double. Non-matches become null before the cast to avoid costly JVM exceptions."""
    digits = replace(replace(first_match(text, pattern), lit(",")), lit("$"))
    return bind_once(
        digits.try_cast("double"), lambda value: when(value < float("inf"), value)
    )


def repair_price(price: Column) -> Column:
    """Multiply a price by 100 if its last two digits were truncated during scraping."""
    return when(price < MIN_FULL_PRICE, price * 100).otherwise(price)


def update_id(time: Column | str, mls_no: Column) -> Column:
    """Build the key of a listing update: whole epoch seconds followed by digits 5 to 9 of the MLS number."""
    digits = replace(mls_no.cast("string"), lit("-"))
    return concat(unix_seconds(time).cast("string"), substring(digits, 5, 5)).try_cast(
        "bigint"
    )


def significant(value: Column, digits: int) -> Column:
    """Round to ``digits`` significant digits using half-even rounding."""
    exponent = floor(log10(F.abs(value))) - (digits - 1)
    scale = F.pow(lit(10.0), F.abs(exponent))
    return (
        when(value == 0, 0.0)
        .when(exponent >= 0, rint(value / scale) * scale)
        .otherwise(rint(value * scale) / scale)
    )


def dollars(amount: Column) -> Column:
    """Format as whole dollars with thousands separators and half-even rounding: '$376,900' or '-$1,200'."""
    rounded = rint(amount)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 0)
    )
