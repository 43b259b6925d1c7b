"""Cross-document line deduplication with an index that supports incremental inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased, identified by two
64-bit hashes. The index tracks the exact document count of each key and stores the *frequent* keys
in one cuckoo filter per shard. Lines are probed against their shard's filter, and only the hits are
joined with the exact counts. The counts determine when a key is added to or removed from its
filter, so deleting documents gives the same results as never having inserted them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hearthline.functions.text import bind_once
from hearthline.llm.corpus import hint_hash_join_if_small, materialize_and_clean_up
from hearthline.llm.cuckoo import CuckooFilter
from hearthline.operators.keys import (
    anti_join,
    lookup_join,
    semi_join,
    salted_lookup_join,
)
from hearthline.session import task_count
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize

KEY_COLUMNS = ["key", "check"]

TABLE_SCHEMAS = {
    "references": "doc_id bigint, key bigint, check bigint",
    "counts": "key bigint, check bigint, n_docs bigint, keeper bigint",
    "filters": "shard bigint, slots binary",
}

# Shards are split before they hold more frequent keys than this on average.
KEYS_PER_SHARD = 500_000

# Maximum number of lines probed against a filter in one batch.
PROBE_LINES = 1_000_000


class LineDedupConfig(NamedTuple):
    """Dedup settings. A key is frequent if it has ``min_chars`` or more code points and occurs in at least ``min_docs`` documents."""

    min_chars: int
    min_docs: int
    shards: int
    shard_keys: int = KEYS_PER_SHARD


@dataclass(frozen=True)
class LineIndex:
    """Immutable index for incremental line dedup. Updates return a new index in scratch space and leave this one valid.

    ``references`` maps documents to their keys. ``counts`` stores each key's document count and largest
    document id (``keeper``). ``filters`` stores a cuckoo filter for each shard that ever had a frequent key.
    """

    rule: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 20,
        min_docs: int = 3,
        shards: int | None = None,
        shard_keys: int = KEYS_PER_SHARD,
    ) -> Self:
        """Create an empty index. ``shards`` defaults to the number of shuffle partitions.

        A task holds one shard's frequent keys in memory, so the shard count doubles whenever the average
        number of frequent keys per shard would exceed ``shard_keys``.
        """
        tables = {
            name: create_local_df(spark, [], StructType.fromDDL(ddl))
            for name, ddl in TABLE_SCHEMAS.items()
        }
        config = LineDedupConfig(
            min_chars, max(min_docs, 1), shards or task_count(spark), max(shard_keys, 1)
        )
        return cls(config, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        tables = {
            name: spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in TABLE_SCHEMAS.items()
        }
        return cls(
            LineDedupConfig(*spark.read.parquet(f"{path}/rule").first()), **tables
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The config is written last, so an incomplete index cannot be loaded."""
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        config_schema = StructType.fromDDL(
            ", ".join(f"{name} int" for name in LineDedupConfig._fields)
        )
        create_local_df(
            self.counts.sparkSession, [self.rule], config_schema
        ).write.parquet(f"{path}/rule")

    def insert(self, docs: DataFrame) -> Self:
        """Add documents to the index, ignoring null and already indexed ids.

        Rows that share an id count as one document. To update a document's text, delete the document first.
        """
        return self._with_lines(self._lines(docs))

    def delete(self, docs: DataFrame) -> Self:
        """Remove documents from the index by ``doc_id``. No text is needed, and unknown ids are ignored."""
        affected_keys = materialize(
            semi_join(self.references, docs, ["doc_id"]).select(*KEY_COLUMNS).distinct()
        )
        remaining_refs = materialize(anti_join(self.references, docs, ["doc_id"]))
        # An affected key's ``keeper`` may have been deleted, so recompute it from the remaining references.
        reset_counts = semi_join(
            self._old_terms(), affected_keys, KEY_COLUMNS
        ).withColumns({"n_docs": lit(0), "keeper": lit(None)})
        count_deltas = _to_count_deltas(
            semi_join(remaining_refs, affected_keys, KEY_COLUMNS)
        )
        unchanged_counts = anti_join(self._old_terms(), affected_keys, KEY_COLUMNS)
        return self._recount(
            remaining_refs,
            unchanged_counts.unionByName(reset_counts).unionByName(count_deltas),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from ``text``, except in their ``keeper`` document; add ``n_lines`` and ``n_dropped``.

        Lines are split on ``\\n``. A null or empty text counts as one empty line and is left unchanged. If all
        lines are removed, the text becomes empty. The documents need not be in the index; one with a null id
        never matches ``keeper``. A very long text is split in one task, using memory proportional to its length.
        """
        return _remove_lines(
            docs, lambda: self._dropped_lines(materialize(self._lines(docs)))
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the same rows as ``insert(docs).apply(docs)``, hashing each line once and discarding the new index."""

        def find_lines_to_drop() -> DataFrame:
            lines = materialize(self._lines(docs))
            return self._with_lines(lines)._dropped_lines(lines)

        return _remove_lines(docs, find_lines_to_drop)

    def _with_lines(self, lines: DataFrame) -> Self:
        doc_keys = (
            lines.select("doc_id", *KEY_COLUMNS).where("doc_id IS NOT NULL").distinct()
        )
        new_refs = materialize(anti_join(doc_keys, self.references, ["doc_id"]))
        return self._recount(
            self.references.unionByName(new_refs),
            self._old_terms().unionByName(_to_count_deltas(new_refs)),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Split documents into normalized lines and hash those with at least ``min_chars`` code points."""
        texts = docs.select(
            col("doc_id").cast("bigint"), _text_version().alias("version"), "text"
        )
        lines = texts.select(
            "doc_id",
            "version",
            posexplode(_split(col("text"))).alias("line_no", "line"),
        )
        trimmed = btrim("line", lit(" \t\n\v\f\r"))
        # On ASCII, ``lower`` does the same as ``translate`` and is much faster.
        normalized = when(octet_length(trimmed) == length(trimmed), lower(trimmed))
        normalized = normalized.otherwise(
            translate(trimmed, ascii_uppercase, ascii_lowercase)
        )
        long_lines = lines.where(length(trimmed) >= self.rule.min_chars).withColumn(
            "line", normalized
        )
        return long_lines.withColumns(
            {"key": xxhash64("line"), "check": xxhash64(lit(1), "line")}
        ).drop("line")

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key", lit(self.rule.shards)))

    def _old_terms(self) -> DataFrame:
        return self.counts.withColumn("before", col("n_docs"))

    def _recount(self, references: DataFrame, terms: DataFrame) -> Self:
        """Aggregate the partial counts in ``terms`` by key and update the filters for keys that crossed ``min_docs``."""
        agg_exprs = [
            F.sum("n_docs").alias("n_docs"),
            F.max("keeper").alias("keeper"),
            F.sum("before").alias("before"),
        ]
        counts = materialize(terms.groupBy(*KEY_COLUMNS).agg(*agg_exprs))
        min_docs = self.rule.min_docs
        states = counts.selectExpr(
            "key", f"before >= {min_docs} AS was", f"n_docs >= {min_docs} AS now"
        ).where("was OR now")
        resized_index = self._with_room_for(states.count())
        cogrouped = (
            resized_index._sharded(states)
            .groupBy("shard")
            .cogroup(resized_index.filters.groupBy("shard"))
        )
        filters = materialize(
            cogrouped.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
        )
        return replace(
            resized_index,
            references=references,
            counts=counts.where("n_docs > 0").drop("before"),
            filters=filters,
        )

    def _with_room_for(self, n_keys: int) -> Self:
        """Return this index if ``n_keys`` fit, otherwise a copy with more shards.

        Resharding clears the filters, which are then rebuilt from the exact counts.
        """
        n_shards = self.rule.shards
        while n_keys > n_shards * self.rule.shard_keys:
            n_shards *= 2
        if n_shards == self.rule.shards:
            return self
        return replace(
            self,
            rule=self.rule._replace(shards=n_shards),
            filters=self.filters.limit(0),
        )

    def _dropped_lines(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to drop for each affected document ``version``."""
        hits = materialize(self._probe(lines))
        frequent_keys = self.counts.where(col("n_docs") >= self.rule.min_docs)
        duplicates = salted_lookup_join(
            hits, frequent_keys, KEY_COLUMNS, "version", "inner"
        ).where("NOT doc_id <=> keeper")
        return duplicates.groupBy("version").agg(
            collect_set("line_no").alias("dropped")
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match their shard's filter.

        Shards are salted in proportion to their line count to limit skew from hot keys.
        """
        sharded_lines = self._sharded(lines)
        lines_per_part = min(
            PROBE_LINES, 1 + lines.count() // (2 * task_count(lines.sparkSession))
        )
        # Small enough to broadcast: one row per shard.
        part_counts = broadcast(
            sharded_lines.groupBy("shard").agg(
                ceil(count("*") / lines_per_part).alias("parts")
            )
        )
        salted_lines = sharded_lines.join(part_counts, "shard").withColumn(
            "part", pmod(xxhash64("version", "line_no"), "parts")
        )
        replicated_filters = self.filters.join(part_counts, "shard").withColumn(
            "part", expr("explode(sequence(0L, parts - 1))")
        )
        cogrouped = (
            salted_lines.drop("parts")
            .groupBy("shard", "part")
            .cogroup(replicated_filters.groupBy("shard", "part"))
        )
        return cogrouped.applyInArrow(_probe_filter, lines.schema)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Index the documents and apply the index to them. See ``LineIndex.apply``."""
    return LineIndex.empty(docs.sparkSession, min_chars, min_docs).deduplicate(docs)


def _remove_lines(
    docs: DataFrame, find_lines_to_drop: Callable[[], DataFrame]
) -> DataFrame:
    """Remove the lines that ``find_lines_to_drop`` returns for each document ``version``."""
    lines_to_drop = materialize_and_clean_up(docs.sparkSession, find_lines_to_drop)
    versioned_docs = docs.select(
        _text_version().alias("version"), struct("*").alias("row")
    )
    joined = lookup_join(
        versioned_docs, hint_hash_join_if_small(lines_to_drop), ["version"]
    )
    # The single-row generator stops Spark from re-evaluating the text expression in a downstream filter.
    return joined.select(
        inline(array(bind_once(_split(col("row.text")), _remove_dropped_lines)))
    )


def _to_count_deltas(references: DataFrame) -> DataFrame:
    return references.selectExpr(
        *KEY_COLUMNS, "1L AS n_docs", "doc_id AS keeper", "0L AS before"
    )


def _remove_dropped_lines(lines: Column) -> Column:
    """Return the ``row`` struct with the lines listed in ``dropped`` removed and line counts added."""
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get(lines, i)), "\n"
    )
    return (
        col("row")
        .withField(
            "text", when(isnull("dropped"), col("row.text")).otherwise(deduped_text)
        )
        .withField("n_lines", size(lines).cast("bigint"))
        .withField("n_dropped", zeroifnull(array_size("dropped")).cast("bigint"))
    )


def _split(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _text_version() -> Column:
    """Build a join key that distinguishes rows with different text but the same (or a null) ``doc_id``."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _update_filter(states: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to one shard's filter, rebuilding it from the exact keys if missing or full."""
    if not len(states):
        return stored
    keys, was_frequent, is_frequent = (
        states[name].to_numpy() for name in ("key", "was", "now")
    )
    cuckoo_filter = (
        CuckooFilter(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.holding(keys[was_frequent])
    )
    cuckoo_filter.remove(keys[was_frequent & ~is_frequent])
    if not cuckoo_filter.add(keys[is_frequent & ~was_frequent]):
        cuckoo_filter = CuckooFilter.holding(keys[is_frequent])
    return pa.table({"shard": states["shard"][:1], "slots": [bytes(cuckoo_filter)]})


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.drop_columns(["shard", "part"])
    if not len(stored) or not len(lines):
        return lines[:0]
    return lines.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(lines["key"].to_numpy())
    )
