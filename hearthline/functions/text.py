"""String expressions for tokenization, label lookups and display formatting."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    nullifzero,
    overlay,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    transform,
    try_element_at,
    when,
)

ELLIPSIS = "..."


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def text_array(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` column."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def remove_first(text: Column, substring: Column) -> Column:
    """Remove the first occurrence of ``substring``, if any."""
    start = position(substring, text)
    return when(start > 0, overlay(text, lit(""), start, length(substring))).otherwise(
        text
    )


def first_match(text: Column, pattern: str) -> Column:
    """Return the first regex match, or null."""
    return regexp_substr(text, lit(pattern))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into sequences of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def word_count(text: Column | str) -> Column:
    """Count the words separated by Unicode whitespace."""
    return regexp_count(text, lit(r"(?U)\S+"))


def shorten(text: Column, max_length: int) -> Column:
    """Truncate text longer than ``max_length`` to that length, including a trailing ellipsis."""
    truncated = concat(F.substring(text, 1, max_length - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > max_length, truncated).otherwise(text)


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), key
    )


def category_rank(category: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of a category in ``order``, or null if it is missing."""
    return nullifzero(array_position(text_array(order), category).cast("int"))
