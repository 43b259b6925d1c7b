"""Date and time functions. Dates and hours are in UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# yyyy-MM-dd HH:mm:ss with up to six fractional digits.
SCRAPE_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)

# Maps the last hour (inclusive) of each part of the day to its report label.
TIMES_OF_DAY = {
    6: "very early in the morning",
    12: "in the morning",
    16: "in the afternoon",
    21: "in the evening",
    23: "late in the evening",
}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime such as ``as_of`` to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return floor(pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / 3600)


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(time), "week")


def parse_scrape_time(text: Column) -> Column:
    """Parse a scrape line's leading timestamp. Return null unless it matches the format exactly and is valid."""
    return when(
        text.rlike(SCRAPE_TIME_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )


def format_scrape_time(time: Column | str) -> Column:
    """Format a timestamp with six fractional digits. Inverse of ``parse_scrape_time``."""
    epoch_seconds = unix_seconds(time)
    time_suffix = format_string(
        " %02d:%02d:%02d.%06d",
        utc_hour(time),
        floor(pmod(epoch_seconds, lit(3600)) / 60),
        pmod(epoch_seconds, lit(60)),
        pmod(unix_micros(time), lit(1_000_000)),
    )
    return concat(utc_date(time).cast("string"), time_suffix)


def time_of_day(time: Column | str) -> Column:
    """Return the time-of-day label, such as 'in the morning'."""
    hour = utc_hour(time)
    return coalesce(
        *(when(hour <= last_hour, label) for last_hour, label in TIMES_OF_DAY.items())
    )


def wording(part_of_day: Column | str, day: Column | str) -> Column:
    """Format a time-of-day label and date for the report: 'in the morning on Monday April 6, 2020'."""
    return concat(part_of_day, lit(" on "), date_format(day, "EEEE MMMM d, yyyy"))
