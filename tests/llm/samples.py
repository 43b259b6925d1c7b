"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

LONG_TEXT = " ".join(f"w{i * 7919 % 30011}" for i in range(60_000))

# (doc_id, text, lang, source) rows covering nulls in every column, blank and long texts, a duplicate row, and boundary IDs.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\v\f ", "en", None),
    (4, "one", "en", "books"),
    (5, "The same row comes twice, word for word", "en", "books"),
    (5, "The same row comes twice, word for word", "en", "books"),
    (None, "A row that has no id at all", "en", "web"),
    (-(2**63), "Ünïcödé ΟΔΟΣ 東京 🏡 é no break \x00 nul", "xx", None),
    (2**63 - 1, "12345 !!! ...", None, "web"),
    (6, LONG_TEXT, "en", "books"),
]

CONFLICTING_COLUMN_NAMES = """score lang_pred token_ids n_lines n_dropped n_tokens p_toxic row version lines dropped key shard
    block epoch weight count tile label digest bands sketch root node hash terms quality toxic kept _salt _place
    _twin_doc_id start position guest n form output prefix_chars decoded depth turn_key slab path place""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    columns = ["doc_id", "text", "lang", "source"]
    records = [
        dict(zip(columns, row, strict=False), n_chars=len(row[1] or "")) for row in rows
    ]
    return frame(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        records,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_random_text(
    rng: Random, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)
