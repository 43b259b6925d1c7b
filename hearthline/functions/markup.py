"""Extract the title, description and fields from listing page HTML.

Native Spark regexes parse *simple* pages, whose target elements are closed and contain only text, common
entities and properly nested inline tags. Other pages need a stack of open elements, which column
expressions cannot maintain, so only their HTML is sent to the Python fallback parser.
"""

from functools import cache, reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from hearthline.functions.tag_stack import (
    ATTRIBUTES,
    DESCRIPTION_CLASSES,
    FIELD_CLASS,
    VOID_ELEMENTS,
    is_wanted,
    parse_page_parts,
)
from hearthline.functions.text import bind_once
from hearthline.schemas import STRING, struct

PAGE_PARTS_SCHEMA = struct(title=STRING, description=STRING, fields=ArrayType(STRING))

# HTML entities allowed in simple pages. The ampersand comes last to prevent double decoding.
ENTITIES = ["&nbsp;", "&reg;", "&quot;", "&#x27;", "&#39;", "&lt;", "&gt;", "&amp;"]
INLINE_ELEMENTS = "a b em font i p small span strong sub sup u".split()
MAX_INLINE_DEPTH = 3

COMMENT = r"<!--(?>.*?-->)"
PLAIN_ATTRIBUTE = r"""[\w:-]++(?:=(?:"[^"<>]*+"|'[^'<>]*+'|[\w-]++))?+"""
PLAIN_TAG_END = rf"(?:\s++{PLAIN_ATTRIBUTE})*+\s*+"
TITLE, DESCRIPTION, FIELD = "title", "div", "li"


def with_page_parts(pages_df: DataFrame, *, title_only: bool = False) -> DataFrame:
    """Replace ``html`` with raw ``parts`` for simple pages, or ``odd_html`` otherwise. See ``resolve_page_parts``."""
    # A single-row generator stops Spark from inlining the regexes into every downstream expression.
    return pages_df.select("*", inline(array(_parse_html_natively(title_only)))).drop(
        "html"
    )


def resolve_page_parts(
    wanted: Column | None = None, *, title_only: bool = False
) -> Column:
    """Return a struct of ``title``, ``description`` and ``fields``, with nulls for missing parts.

    Use after ``with_page_parts``. If ``wanted`` is given, the fallback parser only handles rows where it is true.
    """
    arrow_type = to_arrow_type(PAGE_PARTS_SCHEMA)
    stop_after = TITLE if title_only else None

    def parse_fallback_pages(pages: pa.Array) -> pa.Array:
        # Pages from one site reuse a few tags, so cache the class check per batch.
        cached_is_wanted = cache(is_wanted)
        encoded_pages = pages.dictionary_encode()
        parts = [
            parse_page_parts(page, cached_is_wanted, stop_after)
            for page in encoded_pages.dictionary.to_pylist()
        ]
        return pa.array(parts, arrow_type).take(encoded_pages.indices)

    html = col("odd_html") if wanted is None else when(wanted, col("odd_html"))
    return coalesce("parts", arrow_udf(parse_fallback_pages, PAGE_PARTS_SCHEMA)(html))


def _parse_html_natively(title_only: bool) -> Column:
    def build_result(elements: Column) -> Column:
        def filter_by_tag(name: str) -> Column:
            return F.filter(
                elements,
                lambda element: lower(substring(element, 2, len(name))) == name,
            )

        parts = F.struct(
            _extract_text(get(filter_by_tag(TITLE), 0)).alias("title"),
            _extract_text(get(filter_by_tag(DESCRIPTION), 0)).alias("description"),
            transform(filter_by_tag(FIELD), _extract_text).alias("fields"),
        )
        needs_fallback = array_contains(elements, "")
        return F.struct(
            when(~needs_fallback, parts).alias("parts"),
            when(needs_fallback, col("html")).alias("odd_html"),
        )

    return bind_once(
        regexp_extract_all(
            coalesce("html", lit("")), lit(_next_element_pattern(title_only)), 1
        ),
        build_result,
    )


def _extract_text(element: Column) -> Column:
    def decode_entities(text: Column) -> Column:
        decoded = reduce(
            lambda acc, entity: replace(acc, lit(entity), lit(unescape(entity))),
            ENTITIES,
            text,
        )
        return when(text.contains("&"), decoded).otherwise(text)

    return bind_once(
        regexp_replace(element, rf"(?s){COMMENT}|<[/a-zA-Z][^>]*+>", ""),
        decode_entities,
    )


def _next_element_pattern(title_only: bool) -> str:
    """Build a regex that skips to the next candidate tag and captures the element in group 1 if it is simple.

    Otherwise the group is empty and the match consumes the rest of the page.
    """
    candidate_tags = [rf"{TITLE}(?![^\s/>])"]
    opening_tags = [TITLE]
    if not title_only:
        class_patterns = {
            DESCRIPTION: r"\s++".join(DESCRIPTION_CLASSES),
            FIELD: rf"(?:[\w -]*? )??{FIELD_CLASS}(?: [\w -]*+)?+",
        }
        for name, css_class in [
            (DESCRIPTION, DESCRIPTION_CLASSES[-1]),
            (FIELD, FIELD_CLASS),
        ]:
            value = rf""""{class_patterns[name]}"|'{class_patterns[name]}'""" + (
                f"|{css_class}" if name == FIELD else ""
            )
            opening_tags.append(
                rf"{name}(?:\s++(?!class){PLAIN_ATTRIBUTE})*+\s++class=(?-i:{value})"
            )
            non_target = (
                rf"(?={PLAIN_TAG_END}>)(?![^>]*?(?:&|(?<![\w-]){css_class}(?![\w-])))"
            )
            candidate_tags.append(rf"{name}(?![^\s/>])(?!{non_target})")
    skip_patterns = [
        r"[^<]++",
        r"<!--.*?(?:-->|\z)",
        *(
            rf"<{raw_tag}(?=[\s>]){ATTRIBUTES}(?:>|\z).*?(?:</{raw_tag}\s*+>|\z)"
            for raw_tag in ("script", "style")
        ),
        rf"<(?!{'|'.join(candidate_tags)})(?:/?[a-z][^\s/>]*+{ATTRIBUTES}>?|[!?/][^>]*+>?)?",
    ]
    element = rf"<(?=(?<name>[a-z]++))(?>{'|'.join(opening_tags)}){PLAIN_TAG_END}>{_content_pattern(MAX_INLINE_DEPTH)}</\k<name>>"
    anchor = r"\A" if title_only else r"\G"
    return rf"(?is){anchor}(?>{'|'.join(skip_patterns)})*+(?:({element})|<.*+)"


def _content_pattern(depth: int) -> str:
    """Build a regex for the content of a simple element, allowing inline elements up to ``depth`` levels deep."""
    void_tag = rf"<(?:{'|'.join(sorted(VOID_ELEMENTS))}){PLAIN_TAG_END}/?>"
    alternatives = [r"[^<&]++", f"(?-i:{'|'.join(ENTITIES)})", r"[<&](?=\s)", COMMENT]
    if depth:
        opening_tag = rf"<(?<inline{depth}>{'|'.join(INLINE_ELEMENTS)}){PLAIN_TAG_END}>"
        alternatives.append(
            rf"{opening_tag}{_content_pattern(depth - 1)}</\k<inline{depth}>>"
        )
    return f"(?>(?!</)(?:{'|'.join([*alternatives, void_tag])}))*+"
