"""Test the column functions on literal values."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, get, lit, split

from hearthline.functions import (
    addresses,
    dates,
    fields,
    markup,
    numbers,
    tag_stack,
    text,
)
from tests import brute_force
from tests.builders import frame
from tests.helpers import collect_dicts, utc


def first_text_value(label):
    return lambda field: get(fields.text_values(split(field, "\t"), [label]), 0)


CASES = {
    "money": (
        numbers.money_in,
        "string",
        {
            "Price: $1,250,000": 1250000,
            "$1,000.50": 1000,
            "$1,250,000,000": 1250000,
            "call": None,
            "$ 5": None,
        },
    ),
    "money in full": (
        lambda field: numbers.money_in(field, in_full=True),
        "string",
        {"$1,000.50": 1000.5, "$1,250,000,000": 1.25e9},
    ),
    "number": (
        numbers.number_in,
        "string",
        {
            "Sq. Footage 1,280": 1280,
            "0.25 Acres": 0.25,
            "x .25": 25,
            "3 + 1": 3,
            "3..5": None,
            "9" * 400: None,
        },
    ),
    "price repair": (
        numbers.repair_price,
        "double",
        {3999.0: 399900, 50.0: 5000, 10000.0: 10000},
    ),
    "update id": (
        lambda mls_no: numbers.update_id(lit(utc("2020-09-04 12:00:00.9")), mls_no),
        "bigint",
        {710012300: 159922080012300, 710012: 159922080012, 71: 1599220800},
    ),
    "significant digits": (
        lambda value: numbers.significant(value, 3),
        "double",
        {1245.0: 1240, 1255.0: 1260, -0.012345: -0.0123, 999.6: 1000, 0.0: 0},
    ),
    "dollars": (
        numbers.dollars,
        "double",
        {376900.0: "$376,900", -1200.0: "-$1,200", 2.5: "$2", -0.4: "$0"},
    ),
    "text value": (
        first_text_value("Garage:"),
        "string",
        {
            "Garage: Yes": "TRUE",
            "Garage: No": "FALSE",
            "Garage: yes": "yes",
            "Garage:": None,
            "Garage: None": None,
        },
    ),
    "leftmost label and last field": (
        first_text_value("Style"),
        "string",
        {
            "Building Style Condo": None,
            "Style A\tStyle B\tBuilding Style C": "B",
            "Style A\tStyle N/A": None,
        },
    ),
    "search text": (
        addresses.search_text,
        "string",
        {
            "Unit 3 5-12 Oak/Elm St": "12 OakElm St, NS, Canada",
            "Lot 4 Bay Rd, NS, Canada": "4 Bay Rd, NS, Canada",
        },
    ),
    "word count": (text.word_count, "string", {"a  b\tc ": 3, "a\xa0b": 2, " ": 0}),
    "tokens": (
        text.tokens,
        "string",
        {"Café-BAR, 2½ it's": ["café", "bar", "2½", "it", "s"], "!!": []},
    ),
    "shorten": (
        lambda place: text.shorten(place, 16),
        "string",
        {"é" * 16: "é" * 16, "é" * 17: "é" * 13 + "..."},
    ),
    "week": (
        dates.week_start,
        "timestamp",
        {
            utc("2020-09-07 00:00:00"): date(2020, 9, 7),
            utc("2020-09-06 23:59:59"): date(2020, 8, 31),
        },
    ),
    "scrape time": (
        dates.format_scrape_time,
        "timestamp",
        {
            utc(time): time
            for time in ["2020-03-08 02:30:00.000000", "1969-12-31 23:59:59.000001"]
        },
    ),
    "wording": (
        lambda time: dates.wording(dates.time_of_day(time), dates.utc_date(time)),
        "timestamp",
        {
            utc(
                "2020-04-06 06:59:00"
            ): "very early in the morning on Monday April 6, 2020",
            utc("2020-04-06 12:59:00"): "in the morning on Monday April 6, 2020",
            utc("2020-04-06 22:00:00"): "late in the evening on Monday April 6, 2020",
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, input_type, expected = CASES[case]
    df = frame(spark, f"given {input_type}", [(value,) for value in [*expected, None]])
    actual = collect_dicts(df.withColumn("result", function(col("given"))))
    assert {row["given"]: row["result"] for row in actual} == expected | {None: None}


# HTML fragments that are concatenated at random into synthetic pages, most of them malformed.
MARKUP_FRAGMENTS = """<div>|</div>|<DIV class="row-fluid printsmall">|<div class='row-fluid'>|<ul>|</ul>|</li>|</LI >|<li>
|<li class=row>|<li data-x="a>b" CLASS='odd row'>|<li class="arrow">|<li class="row"/>|<br>|<b>|</b>|</p>|a < b|text
|&amp;|&lt;b&gt;|&nbsp;|&#x27;|<!-- <li class="row">no</li> -->|<!DOCTYPE html>|<script>'</li>'</script>""".split(
    "|"
)
ORDINARY_FRAGMENTS = "a < b|x & y|&amp;lt;|&nbsp;|&#x27;|<br/>|<b>b</b>|<P id='1'><i>i</i></p>|<!-- </li> -->".split(
    "|"
)
AMBIGUOUS_FRAGMENTS = """&|&amp|&AMP;|&eacute;|<|<b>|</b>|<b/>|<!--|<li class=row>|<a href=/x/>y</a>""".split(
    "|"
)
OPENING_TAGS = """li class="row"|LI data-k='1' CLASS='wide row'|li class="row-fluid"|li class="a" class="row"|li id="row"
|li class="r&#111;w"|li class="a\trow"|li class=rows|li class=Row|li classes="x" class="row" hidden|link class="row"
|div class="row-fluid  printsmall"|div class='printsmall'|div class="ROW-FLUID printsmall"
|title|titles""".replace(
    "\n", ""
).split(
    "|"
)


def parse_pages(spark, pages: list, *, title_only: bool = False) -> list[dict]:
    df = frame(spark, "page string, html string", [(html, html) for html in pages])
    parsed_df = markup.with_page_parts(df, title_only=title_only)
    return collect_dicts(
        parsed_df.withColumn("parts", markup.resolve_page_parts(title_only=title_only))
    )


def test_page_parts_match_stdlib_parser(spark):
    rng = Random(5)
    title_prefixes = [
        "",
        "<title>A &amp; B</title>",
        "<TITLE></TITLE><title>second</title>",
    ]
    pages = [
        rng.choice(title_prefixes)
        + "".join(rng.choices(MARKUP_FRAGMENTS, k=size // 25))
        for size in range(1000)
    ]
    for row in parse_pages(spark, [*pages, None]):
        assert row["parts"] == brute_force.parse_page(row["page"]), row["page"]
    for row in parse_pages(spark, [*pages, None], title_only=True):
        assert (row["parts"]["title"], row["odd_html"]) == (
            brute_force.parse_page(row["page"])["title"],
            None,
        )


def test_column_expressions_match_tag_stack_parser_on_mostly_well_formed_html(spark):
    rng = Random(6)

    def generate_element() -> str:
        opening_tag = rng.choice(
            OPENING_TAGS
            + ["title", "li class=row", 'div class="row-fluid printsmall"'] * 6
        )
        content = rng.choices(ORDINARY_FRAGMENTS * 9 + AMBIGUOUS_FRAGMENTS, k=3)
        return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>{rng.choice(MARKUP_FRAGMENTS) * rng.randrange(2)}"

    pages = [generate_element() + generate_element() for _ in range(3000)]
    rows = parse_pages(spark, pages)
    assert 0.2 < sum(row["odd_html"] is None for row in rows) / len(rows) < 0.8
    for row, title_only_row in zip(
        rows, parse_pages(spark, pages, title_only=True), strict=True
    ):
        assert row["parts"] == tag_stack.parse_page_parts(
            row["page"], tag_stack.is_wanted
        ), row["page"]
        assert title_only_row["parts"]["title"] == row["parts"]["title"], row["page"]


def test_listing_pages_and_excluded_pages_skip_python_fallback(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.01" / "listing_pages.parquet"))
    assert markup.with_page_parts(pages_df).where("odd_html IS NOT NULL").isEmpty()
    unclosed_df = markup.with_page_parts(
        frame(spark, "html string", [("<title>Never closed",)])
    )
    assert (
        unclosed_df.select(markup.resolve_page_parts(wanted=lit(False))).first()[0]
        is None
    )


def test_pathological_html_does_not_crash_or_hang(spark):
    # Synthetic pages designed to slow down or crash a naive parser.
    pages = [
        "<a " * 50_000,
        "<!--" * 50_000,
        "<b>" * 50_000 + "</i>" * 50_000,
        '<a x="' * 50_000,
        f"&#{'9' * 9000};",
    ]
    pages += [
        f"<li class=row>{'<b>x</b>&amp;' * 50_000}</li>",
        "<li a " * 50_000,
        f'<li class="{"a " * 50_000}">',
    ]
    rows = parse_pages(spark, [f"<title>kept</title>{html}" for html in pages])
    assert {row["parts"]["title"] for row in rows} == {"kept"}
