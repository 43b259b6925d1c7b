"""Fill-in-the-middle examples (Bavarian et al.): move a text's middle to its end so that a model learns to infill.

Texts are split between *units*, such as words or lines. One full match of the repeated unit pattern finds
all units, because the ``regex`` package captures every repetition of a group. Their end offsets give both
the unit count and the two split points. The Python UDF returns only these three numbers: the random
draws, the rearranged text and its inverse are Spark expressions, and no shuffle is needed.
"""

from itertools import product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    inline,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Unit patterns: a word with its leading whitespace (or a text's trailing whitespace), and a line with its newline.
WORD_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

# Units are matched in atomic groups of this size. Otherwise the regex engine would keep backtracking state
# for every unit and fail at a few million.
UNITS_PER_RUN = 1024

RESULT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


class SentinelTokens(NamedTuple):
    """The tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class InfillingConfig(NamedTuple):
    """Infilling settings: ``rate_pct`` percent of texts are rearranged, ``spm_pct`` percent of those suffix first.

    ``unit`` is a regex whose consecutive matches must cover any text.
    """

    seed: int = 42
    rate_pct: int = 50
    spm_pct: int = 80
    unit: str = WORD_PATTERN
    markers: SentinelTokens = SentinelTokens()


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each text's unit count ``n``, its ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    Four random draws are derived from the SHA-256 of the seed and ``doc_id``. Two select split points among the
    n + 1 unit boundaries; equal split points give an empty middle. The others select the form: 'psm' is prefix,
    suffix and middle, each after its sentinel, 'spm' starts with the suffix, and 'plain' is the unchanged text,
    with null lengths. The result is therefore deterministic across duplicate rows and task retries.

    A null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has no id. Runtime is
    linear in text length, and a very long text takes about 100 bytes of memory per unit. Empty input yields no rows.
    """
    _validate_sentinels(config.markers)
    text = coalesce("text", lit(""))
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]

    has_sentinel = greatest(*(text.contains(token) for token in config.markers))
    is_selected = (draws[2] % 100 < config.rate_pct) & (text != "") & ~has_sentinel
    form = when(
        is_selected, when(draws[3] % 100 < config.spm_pct, SPM).otherwise(PSM)
    ).otherwise(PLAIN)
    # A generator blocks predicate pushdown, so filtering on a new column does not run the regex twice.
    splits = inline(array(_compute_splits(text, *draws[:2], config.unit)))
    with_splits = (
        docs.drop(*RESULT_COLUMNS).select("*", splits).withColumn("form", form)
    )

    start, size, form = map(col, ["prefix_chars", "middle_chars", "form"])
    parts = (
        left(text, start),
        substr(text, start + size + 1),
        substr(text, start + 1, size),
    )
    prefix, suffix, middle = (
        concat(lit(token), part)
        for token, part in zip(config.markers, parts, strict=True)
    )
    output = when(form == PSM, concat(prefix, suffix, middle)).when(
        form == SPM, concat(suffix, prefix, middle)
    )
    lengths = {
        "prefix_chars": when(form != PLAIN, start),
        "middle_chars": when(form != PLAIN, size),
    }
    return with_splits.withColumns({"output": output.otherwise(text), **lengths})


def restore(
    output: Column, form: Column, sentinels: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from a ``fill_in_middle`` output and its form. Return null for a null output."""
    before_middle = substring_index(output, sentinels.middle, 1)

    def extract_part(start_token: str, stop_token: str) -> Column:
        return substring_index(
            substring_index(before_middle, start_token, -1), stop_token, 1
        )

    middle = substring_index(output, sentinels.middle, -1)
    restored = concat(
        extract_part(sentinels.prefix, sentinels.suffix),
        middle,
        extract_part(sentinels.suffix, sentinels.prefix),
    )
    return when(form == PLAIN, output).otherwise(restored)


def _compute_splits(
    text: Column, first_draw: Column, second_draw: Column, unit_pattern: str
) -> Column:
    units_regex = regex.compile(f"(?>({unit_pattern}){{1,{UNITS_PER_RUN}}})*")

    def split_text(content: str, first: int, second: int) -> tuple[int, int, int]:
        match = units_regex.fullmatch(content, concurrent=False)
        if match is None:
            raise ValueError(
                f"units of the pattern {unit_pattern!r} do not cover every text"
            )
        ends = match.ends(1)
        boundaries = sorted([first % (len(ends) + 1), second % (len(ends) + 1)])
        start, stop = (ends[boundary - 1] if boundary else 0 for boundary in boundaries)
        return len(ends), start, stop - start

    @arrow_udf("n bigint, prefix_chars bigint, middle_chars bigint")
    def split_batch(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        splits = map(
            split_text,
            (value.as_py() for value in texts),
            first_draws.to_pylist(),
            second_draws.to_pylist(),
        )
        return pa.array(
            list(splits),
            pa.struct(dict.fromkeys(["n", "prefix_chars", "middle_chars"], pa.int64())),
        )

    return split_batch(text, zeroifnull(first_draw), zeroifnull(second_draw))


def _validate_sentinels(sentinels: SentinelTokens) -> None:
    """Reject overlapping sentinels, which could match across a part boundary and make the output impossible to restore."""
    for (i, token), (j, other) in product(enumerate(sentinels), repeat=2):
        is_substring = i != j and token in other
        if is_substring or any(
            other.startswith(token[start:]) for start in range(1, len(token))
        ):
            raise ValueError(f"the markers {token!r} and {other!r} can overlap")
