"""Build a prefix trie over conversation turns to find shared prefixes and the tokens saved by computing each once.

Conversations are sorted by their turns and split into equal-sized shards, so a common prefix or a
large group of duplicates is spread over many tasks. Each task builds a padded matrix of turn ids for
its shard and sorts the rows. A node starts wherever a column, or one to its left, differs from the
previous row, and ``reduceat`` aggregates the metrics of all nodes at all depths. Only nodes on a shard
boundary may be incomplete, and Spark merges their partial aggregates.

Each row holds a segment (``slab``) of a few dozen turns, so no conversation is too long for a task. Each later
segment starts with a prefix hash (``stem``) of all preceding turns. The subtrees under these prefixes are aggregated
first, and their totals are joined to the earlier segments. Turns are shuffled as 128-bit hashes instead of full text.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    pmod,
    sha2,
    size,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from hearthline.llm.words import to_list_array, lengths_to_offsets, to_utf8_buffers
from hearthline.operators.keys import first_per_key, lookup_join
from hearthline.operators.ordering import (
    with_global_row_number,
    with_row_number_per_key,
    with_preceding_sum,
)
from hearthline.session import task_count
from hearthline.sources.scratch import materialize

TURNS_PER_SEGMENT = 32
SHARD_ROWS = 32_768
KEY_BYTES = 16

# Turns with the same number and role are ordered by this many leading characters, then by their hash.
TIE_BREAK_CHARS = 64

# A subtree has n_forks + 1 leaves. Unlike leaf counts, fork counts are additive across shards and segments.
SUM_COLUMNS = ("n_convs", "n_children", "n_forks", "saved_tokens")
DESCENDANT_SUM_COLUMNS = SUM_COLUMNS[1:]

# One shard's partial aggregate for a node. ``border`` holds the node's path if the node may span other shards.
PARTIAL_NODE_SCHEMA = """slab bigint, level bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint,
    n_forks bigint, saved_tokens bigint, members array<bigint>, border binary"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and the minimum ``conv_id`` of the conversations passing through them.

    ``nodes`` also has ``parent_conv_id`` (null for the root), the counts ``n_convs``, ``n_children`` and
    ``n_leaves``, and ``saved_tokens``: the sum, over the node and its descendants, of each node's last-turn token
    count times ``n_convs - 1``. ``ends`` lists the conversations that end at each node in ``members``, as sorted
    arrays of bounded size with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    conversations: DataFrame, tokens: str | None = None
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``. See ``number_turns`` and ``build_trie_from_turns``."""
    return build_trie_from_turns(number_turns(conversations, tokens))


def number_turns(conversations: DataFrame, tokens: str | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``turn_key`` (a hash of role and full text) and ``n_tokens``.

    Tokens are counted as code points unless ``tokens`` names a column of counts. A null role or text is treated
    as empty, a null ``turn`` sorts first, and rows with a null ``conv_id`` are dropped. Tied turns, including
    duplicate rows, are all kept and ordered by role, text prefix and key. Even a very long text needs only
    one hashing pass.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        substring(text, 1, TIE_BREAK_CHARS).alias("opening"),
        _turn_key().alias("turn_key"),
        zeroifnull(col(tokens) if tokens else length(text))
        .cast("bigint")
        .alias("n_tokens"),
    )
    numbered = with_row_number_per_key(
        materialize(turns),
        ["conv_id"],
        ["turn", "role", "opening", "turn_key"],
        "depth",
    )
    return materialize(numbered.select("conv_id", "depth", "turn_key", "n_tokens"))


def build_trie_from_turns(
    turns: DataFrame, slab_turns: int = TURNS_PER_SEGMENT, shard_rows: int = SHARD_ROWS
) -> PrefixTrie:
    """Build a trie from numbered turns. A row with depth 0 registers a conversation even if it has no turns.

    Empty input produces no nodes, not even a root.
    """
    segments = _with_segment_prefixes(
        materialize(_split_into_segments(turns, slab_turns)), slab_turns, shard_rows
    )
    partial_nodes = _build_partial_nodes(segments, slab_turns, shard_rows)
    canonical_id = F.min("conv_id").over(Window.partitionBy("border")).alias("first")
    id_mapping = partial_nodes.where("border IS NOT NULL").select(
        "slab", "level", "conv_id", canonical_id
    )
    id_mapping = materialize(id_mapping.where("first < conv_id"))

    def with_canonical_id(df: DataFrame, column: str, level_offset: int) -> DataFrame:
        lookup = id_mapping.selectExpr(
            "slab", f"level + {level_offset} AS level", f"conv_id AS {column}", "first"
        )
        joined = lookup_join(df, lookup, ["slab", "level", column])
        return joined.withColumns(
            {
                column: coalesce("first", column),
                "depth": expr(f"slab * {slab_turns} + level"),
            }
        )

    # A later segment's root duplicates the previous segment's last node, and is only needed for conversations ending there.
    merged_nodes = _merge_partial_nodes(partial_nodes.where("slab = 0 OR level > 0"))
    nodes = with_canonical_id(merged_nodes, "parent_conv_id", 1).withColumn(
        "n_leaves", col("n_forks") + 1
    )
    ends = with_canonical_id(partial_nodes.where("size(members) > 0"), "conv_id", 0)
    return PrefixTrie(
        nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        ends.select("conv_id", "depth", "members"),
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each trie node's last turn from ``conversations``. Both are null for the root."""
    keyed_nodes = lookup_join(
        nodes, number_turns(conversations).drop("n_tokens"), ["conv_id", "depth"]
    )
    text_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    texts = conversations.select(
        "conv_id", _turn_key().alias("turn_key"), *text_columns
    )
    join_keys = ["conv_id", "turn_key"]
    return lookup_join(
        keyed_nodes.drop("role", "text"),
        first_per_key(texts, join_keys, ["role"]),
        join_keys,
    ).drop("turn_key")


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 2 * KEY_BYTES))


def _turn_key() -> Column:
    return _digest(
        expr(
            "concat_ws(':', length(coalesce(role, '')), coalesce(role, ''), coalesce(text, ''))"
        )
    )


def _split_into_segments(turns: DataFrame, width: int) -> DataFrame:
    """Group turns into one row per conversation and segment. A full segment is always followed by another, possibly empty."""
    segment_ids_sql = (
        f"array_distinct(array(greatest(depth - 1, 0) DIV {width}, depth DIV {width}))"
    )
    turns_sql = f"sort_array(collect_list(IF(depth > slab * {width}, struct(depth, turn_key, n_tokens), NULL))) AS turns"
    return (
        turns.withColumn("slab", explode(expr(segment_ids_sql)))
        .groupBy("conv_id", "slab")
        .agg(expr(turns_sql))
    )


def _with_segment_prefixes(
    segments: DataFrame, width: int, shard_rows: int
) -> DataFrame:
    """Add each segment's prefix hash (``stem``) and descendant totals.

    The totals for a node at the end of a segment go on the row with that node's minimum ``conv_id``.
    """
    is_multi_segment = (col("slab") > 0) | (size("turns") == width)
    zero_totals = dict.fromkeys(DESCENDANT_SUM_COLUMNS, lit(0).cast("bigint"))
    single_segments = segments.where(~is_multi_segment).withColumns(
        {"stem": lit(0), **zero_totals}
    )
    if segments.where(is_multi_segment).isEmpty():
        return single_segments

    # Identify a prefix by a sum of 90-bit hashes salted with the segment index, so it can be computed in parallel.
    high = xxhash64("slab", "turns.turn_key")
    low = xxhash64("turns.turn_key", "slab")
    segment_hash = high.cast("decimal(19, 0)") * 10**8 + pmod(low, lit(10**8))
    prefixed = materialize(
        with_preceding_sum(
            segments.where(is_multi_segment),
            ["conv_id"],
            ["slab"],
            segment_hash,
            "stem",
        )
    )
    subtrees = _build_partial_nodes(
        prefixed.where("slab > 0").withColumns(zero_totals), width, shard_rows
    )
    totals = _merge_partial_nodes(subtrees.where("level = 0")).selectExpr(
        "conv_id", "slab - 1 AS slab", *DESCENDANT_SUM_COLUMNS
    )
    df = (
        lookup_join(prefixed, totals, ["conv_id", "slab"])
        .fillna(0, DESCENDANT_SUM_COLUMNS)
        .withColumn("height", -col("slab"))
    )
    for name in ("n_forks", "saved_tokens"):
        summed = with_preceding_sum(df, ["conv_id"], ["height"], col(name), "deeper")
        df = summed.withColumn(name, col(name) + col("deeper")).drop("deeper")
    return materialize(single_segments.unionByName(df.drop("height")))


def _build_partial_nodes(segments: DataFrame, width: int, shard_rows: int) -> DataFrame:
    """Sort and shard the segments, then build each shard's partial nodes.

    Shards overlap by one row: each shard's last row is copied into the next and flagged as ``guest``.
    """
    path = aggregate(
        "turns.turn_key",
        _digest(col("stem").cast("string")),
        lambda acc, key: concat(acc, key),
    )
    paths = segments.select(
        path.alias("path"), "conv_id", "slab", "turns.n_tokens", *DESCENDANT_SUM_COLUMNS
    )
    ordered = with_global_row_number(paths, ["path", "conv_id"], "place")
    n_tasks = task_count(segments.sparkSession)
    shard_size = min(shard_rows, math.ceil(ordered.count() / n_tasks)) or 1
    sharded = (
        ordered.withColumn(
            "guest",
            expr(f"explode(array_distinct(array(false, place % {shard_size} = 0)))"),
        )
        .withColumn("shard", expr(f"int((place - 1) DIV {shard_size}) + int(guest)"))
        .repartitionById(n_tasks, "shard")
    )
    return materialize(
        sharded.groupBy("shard").applyInArrow(
            lambda shard: _build_shard_nodes(shard, width), PARTIAL_NODE_SCHEMA
        )
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes across shards. ``parent_conv_id`` still refers to one of the parent's partial nodes."""
    aggregates = [F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")] + [
        F.sum(c).alias(c) for c in SUM_COLUMNS
    ]
    merged = (
        partial_nodes.where("border IS NOT NULL")
        .groupBy("slab", "level", "border")
        .agg(*aggregates)
    )
    return partial_nodes.where("border IS NULL").drop("members").unionByName(merged)


def _build_shard_nodes(shard: pa.Table, width: int) -> pa.Table:
    """Build the partial nodes for one shard. In each matrix, column 0 is the prefix hash and column d is the d-th turn."""
    shard, turn_ids = _sorted_matrix(shard)
    is_start = np.logical_or.accumulate(
        np.diff(turn_ids, axis=0, prepend=-1) != 0, axis=1
    )
    last_levels = np.count_nonzero(turn_ids, axis=1) - 1
    is_fork = is_start[np.arange(len(shard)), np.roll(last_levels, 1)]

    # Drop the overlap row, which sorts first. It is only needed to detect nodes that started in an earlier shard.
    local_rows = slice(int(shard["guest"][0].as_py()), None)
    shard, is_start, is_valid = (
        shard[local_rows],
        is_start[local_rows],
        turn_ids[local_rows] > 0,
    )
    columns = (
        shard[name].to_numpy()[:, None] for name in ("conv_id", *DESCENDANT_SUM_COLUMNS)
    )
    conv_ids, next_segment_children, descendant_forks, descendant_savings = columns
    levels = np.arange(is_valid.shape[1])
    tokens = np.zeros(is_valid.shape, np.int64)
    tokens[:, 1:][is_valid[:, 1:]] = pc.list_flatten(shard["n_tokens"]).to_numpy()
    is_terminal = (levels == last_levels[local_rows, None]) & (levels < width)
    metrics = {
        "n_convs": 1,
        "n_children": np.pad((is_start & is_valid)[:, 1:], [(0, 0), (0, 1)])
        + (levels == width) * next_segment_children,
        "n_forks": (is_fork[local_rows, None] & ~is_start) + descendant_forks,
        "saved_tokens": (tokens * ~is_start)[:, ::-1].cumsum(axis=1)[:, ::-1]
        + descendant_savings,
    }

    # Each node's cells are contiguous in column-major order.
    level, row = np.nonzero(is_valid.T)
    is_first_cell = is_start[row, level] | (row == 0)
    node_offsets = np.flatnonzero(is_first_cell)

    def reduce_by_node(
        values: np.ndarray | int, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reducer.reduceat(
            np.broadcast_to(values, is_valid.shape)[row, level],
            node_offsets,
            dtype=np.int64,
        )

    min_conv_ids = reduce_by_node(conv_ids, np.minimum)
    sums = {name: reduce_by_node(values) for name, values in metrics.items()}
    members = to_list_array(
        lengths_to_offsets(reduce_by_node(is_terminal)),
        conv_ids[row[is_terminal[row, level]], 0],
    )
    node_ids = np.zeros(is_valid.shape, np.int64)
    node_ids[row, level] = min_conv_ids[is_first_cell.cumsum() - 1]
    row, level = row[node_offsets], level[node_offsets]
    boundary_paths = np.full(len(node_offsets), None)
    for node in np.flatnonzero(
        ~is_start[row, level] | (row + sums["n_convs"] == len(shard))
    ):
        boundary_paths[node] = shard["path"][row[node]].as_py()[
            : (level[node] + 1) * KEY_BYTES
        ]
    key_columns = {
        "slab": shard["slab"].take(row),
        "level": level,
        "conv_id": min_conv_ids,
    }
    parent_column = {
        "parent_conv_id": pa.array(node_ids[row, level - 1], mask=level == 0)
    }
    return pa.table(
        key_columns
        | parent_column
        | sums
        | {"members": members, "border": pa.array(boundary_paths, pa.binary())}
    )


def _sorted_matrix(shard: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the shard sorted by path, and its paths as a zero-padded matrix of ids that preserve key order."""
    data, offsets = to_utf8_buffers(shard["path"].combine_chunks())
    lengths = np.diff(offsets) // KEY_BYTES
    is_valid = np.arange(lengths.max()) < lengths[:, None]
    turn_ids = np.zeros(is_valid.shape, np.int32)
    turn_ids[is_valid] = (
        np.unique(data.view(f"S{KEY_BYTES}"), return_inverse=True)[1] + 1
    )
    order = np.lexsort([shard["conv_id"].to_numpy(), *turn_ids.T[::-1]])
    return shard.take(order), turn_ids[order]
