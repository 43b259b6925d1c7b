"""Parse fetched listing pages into scrape records and schedule next-day retries for failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    date_add,
    date_format,
    expr,
    format_string,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from hearthline.functions.dates import format_scrape_time, utc_date
from hearthline.functions.markup import resolve_page_parts, with_page_parts
from hearthline.operators.keys import anti_join, first_per_key, lookup_join
from hearthline.sources.scratch import materialize

SCRAPED = "scraped"
FAILED = "failed"
SKIPPED = "skipped"
RECOVERED = "recovered"
FAILED_AGAIN = "failed_again"
NOT_FETCHED = "not_fetched"
UNROUTABLE = "unroutable"

# The listing site appends this suffix to every title. A blank or short title means the page failed to load.
SITE_SUFFIX = " - HomeSheet.example"
BLANK_TITLE = "about:blank"
MAX_STUB_TITLE_LENGTH = 10

NO_DESCRIPTION = "Missing description"

# URL types that can be retried. Order matters because printable sheet URLs contain both words.
ROUTES = ["cutsheet", "property"]


def _trim(text: Column) -> Column:
    """Strip Unicode whitespace. The lookbehind avoids repeatedly scanning long runs of internal whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def _normalise_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def clean_title(raw_title: Column, site_suffix: str = SITE_SUFFIX) -> Column:
    """Remove the site name from the title, leaving the address."""
    return _trim(replace(raw_title, lit(site_suffix)))


def is_stub_page(title: Column) -> Column:
    """Check whether a cleaned title indicates a stub page rather than a listing. Never null."""
    return (
        title.isNull()
        | (length(title) <= MAX_STUB_TITLE_LENGTH)
        | (title == BLANK_TITLE)
    )


def with_source_file(fetches: DataFrame) -> DataFrame:
    """Add the ``source_file`` of each fetch's scrape run."""
    day = date_format(utc_date("fetched_at"), "yyyyMMdd")
    return fetches.withColumn(
        "source_file", format_string("listings_%s%d.csv", day, "run_no")
    )


def parse_pages(
    pages: DataFrame,
    processed_fetches: DataFrame | None = None,
    site_suffix: str = SITE_SUFFIX,
) -> DataFrame:
    """Return one row per fetch with its outcome and, if scraped, its parsed fields and tab-delimited record.

    Only a URL's earliest fetch in each run is used, and none if the run and URL are in ``processed_fetches``.
    Deduplication reads only the narrow columns, and just the few skipped ids are joined to the parsed pages.
    """
    fetches = with_source_file(pages)
    dedup_keys = ["source_file", "url"]
    first_fetches = first_per_key(fetches, dedup_keys, ["fetched_at", "fetch_id"])
    if processed_fetches is not None:
        first_fetches = anti_join(first_fetches, processed_fetches, dedup_keys)
    skipped = materialize(
        fetches.join(first_fetches, "fetch_id", "left_anti").selectExpr(
            "fetch_id", "true AS skipped"
        )
    )

    should_parse = isnull("skipped")
    parsed = (
        with_page_parts(fetches)
        .join(skipped, "fetch_id", "left")
        .withColumn("parts", resolve_page_parts(should_parse))
    )
    classified = parsed.withColumn(
        "title", clean_title(col("parts.title"), site_suffix)
    ).withColumn(
        "outcome",
        when(~should_parse, SKIPPED)
        .when(is_stub_page(col("title")), FAILED)
        .otherwise(SCRAPED),
    )

    is_scraped = col("outcome") == SCRAPED
    cells = concat(
        array(format_scrape_time("fetched_at"), "title", "url", "description"),
        "field_texts",
    )
    return classified.select(
        "fetch_id",
        "fetched_at",
        "source_file",
        "url",
        "outcome",
        when(is_scraped, col("title")).alias("title"),
        when(
            is_scraped, coalesce(_trim(col("parts.description")), lit(NO_DESCRIPTION))
        ).alias("description"),
        when(is_scraped, transform("parts.fields", _normalise_whitespace)).alias(
            "field_texts"
        ),
    ).withColumn("record_line", concat(array_join(cells, "\t"), lit("\t")))


def records_to_lines(records: DataFrame) -> DataFrame:
    """Convert scraped records to lines for the drop folder, with a ``line_id`` that sorts in fetch order."""
    scraped = records.where(col("outcome") == SCRAPED)
    return scraped.selectExpr(
        "source_file",
        "struct(fetched_at, fetch_id) AS line_id",
        "record_line AS raw_line",
    )


def schedule_retries(failures: DataFrame) -> DataFrame:
    """Return one row per failure date and URL, with its retry date and route."""
    route = coalesce(
        *(when(col("url").contains(url_type), url_type) for url_type in ROUTES),
        lit("unknown")
    )
    return (
        failures.groupBy("failed_on", trim("url").alias("url"))
        .agg(expr("count(*) AS times_logged"))
        .withColumns({"retry_on": date_add("failed_on", 1), "route": route})
    )


def match_retry_fetches(due_retries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages or fetch log rows that match a routable URL on its retry date."""
    retry_keys = due_retries.where(col("route").isin(ROUTES)).select("url", "retry_on")
    return lookup_join(
        fetches.withColumn("retry_on", utc_date("fetched_at")),
        retry_keys,
        ["url", "retry_on"],
        "left_semi",
    )


def get_retry_outcomes(due_retries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Classify each due retry by the outcome of its URL's earliest fetch on the retry date."""
    dated = fetches.withColumn("retry_on", utc_date("fetched_at"))
    attempts = first_per_key(dated, ["url", "retry_on"], ["fetched_at", "fetch_id"])
    is_routable = col("route").isin(ROUTES)
    outcome = (
        when(~is_routable, UNROUTABLE)
        .when(isnull("fetch_id"), NOT_FETCHED)
        .when(col("outcome") == SCRAPED, RECOVERED)
        .otherwise(FAILED_AGAIN)
    )
    joined = lookup_join(
        due_retries,
        attempts.select("url", "retry_on", "fetch_id", "outcome"),
        ["url", "retry_on"],
    )
    return joined.withColumns(
        {"fetch_id": when(is_routable, col("fetch_id")), "outcome": outcome}
    )
