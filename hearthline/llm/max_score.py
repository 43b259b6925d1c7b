"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood).

A vector maps terms to signed integer weights, such as term impact scores or the components of a
quantised embedding. Candidates are split into shards and queries into blocks, so neither side is
broadcast or has to fit in memory. Each task indexes one shard and scans it in windows of ascending ids.
Terms whose combined upper bounds cannot exceed the current k-th score are *non-essential*. Only essential
terms' postings are traversed; non-essential terms are probed while a candidate can still reach the top k.
"""

import math
from bisect import bisect_right
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    struct,
    transform,
    when,
)

from hearthline.llm.words import lengths_to_offsets
from hearthline.session import task_count
from hearthline.sources.scratch import materialize

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096

# Window start offsets within a shard. The first window is small because it is fully scored to set the threshold.
WINDOW_STARTS = (0, 512, 4096)

# A task uses int64 if no score or bound can reach NARROW_SUM, and otherwise falls back to slower Python
# integers. WIDE_SUM exceeds the inner product of any two vectors of doubles.
NARROW_SUM, WIDE_SUM = 2**61, 2**2100


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise a dense vector to a map of index to ``floor(scale * x)``, which is exact as a double at any magnitude.

    Return null if the vector is null, or if any scaled component is null or not finite.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)

    def to_map_entry(x: Column, index: Column) -> Column:
        return struct(
            index.alias("term"),
            when(F.abs(x) < 2.0**53, floor(x)).otherwise(x).alias("weight"),
        )

    return when(
        forall(scaled, lambda x: F.abs(x) < math.inf),
        map_from_entries(transform(scaled, to_map_entry)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``weights`` map of integers or integer-valued doubles. Ties go to the smaller id.
    Missing terms have weight zero, and zero and negative scores are included. ``exclude_self`` skips candidates with
    the same id as the query.

    Rows with a null id, map or weight are ignored. Vectors of any size are supported; an error is raised only
    if a returned score overflows 64 bits. Rows are not deduplicated, and queries with the same id share a
    single ranking.
    """
    spark = candidates.sparkSession
    queries = materialize(_filter_valid_vectors(queries))
    candidates = materialize(_filter_valid_vectors(candidates))
    n_shards = max(
        math.ceil(candidates.count() / shard_rows),
        spark.sparkContext.defaultParallelism,
    )
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_tasks = min(task_count(spark), n_blocks * n_shards)

    def group_by_cell(df: DataFrame, cells_expr: str):
        # The (block, shard) cells have equal cost, so assign them round-robin. Hash partitioning would cause skew.
        assigned = df.withColumn("cell", expr(f"explode({cells_expr})")).withColumn(
            "task", expr(f"int(cell % {n_tasks})")
        )
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "cell")

    block_expr = f"pmod(xxhash64(vec_id), {n_blocks})"
    shard_expr = f"pmod(xxhash64(vec_id), {n_shards})"
    grouped_queries = group_by_cell(
        queries,
        f"sequence({block_expr} * {n_shards}, ({block_expr} + 1) * {n_shards} - 1)",
    )
    grouped_candidates = group_by_cell(
        candidates, f"sequence({shard_expr}, {n_blocks * n_shards - 1}L, {n_shards}L)"
    )
    shard_results = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda query_block, shard: _search_shard(query_block, shard, k, exclude_self),
        "query_id bigint, vec_id bigint, score bigint, overflow int",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("score"), desc("overflow"), "vec_id"
        )
    )
    overflow_error = "raise_error(format_string('the score of %d for query %d overflows 64 bits', vec_id, query_id))"
    top_results = shard_results.withColumn("rank", rank).where(col("rank") <= k)
    return top_results.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"IF(overflow = 0, score, {overflow_error}) AS score",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    terms = map_keys("weights").cast("array<bigint>").alias("terms")
    df = vectors.select(
        col("vec_id").cast("bigint"), terms, map_values("weights").alias("weights")
    )
    return df.where(
        col("vec_id").isNotNull() & forall("weights", lambda weight: weight.isNotNull())
    )


class Postings:
    """An inverted index that maps each term to the sorted rows where its weight is nonzero."""

    def __init__(self, vectors: pa.Table, use_wide_ints: bool = False):
        self.ids = vectors["vec_id"].to_numpy()
        offsets, terms, weights = _entries(vectors, use_wide_ints)
        rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
        order = np.flatnonzero(weights)
        order = order[np.argsort(terms[order], kind="stable")]
        self.terms, term_offsets = np.unique(terms[order], return_index=True)
        self._bounds = [*term_offsets.tolist(), len(order)]
        self._rows = rows[order]
        self._weights = weights[order]
        self._lowest, self._highest = (
            op.reduceat(self._weights, term_offsets) for op in (np.minimum, np.maximum)
        )

    def beating(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of vectors whose inner product with the query exceeds ``threshold``."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > term_indices
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            weights * self._lowest[term_indices], weights * self._highest[term_indices]
        ).clip(min=0)
        order = np.argsort(upper_bounds)
        query = list(
            zip(term_indices[order].tolist(), weights[order].tolist(), strict=True)
        )
        # cumulative_bounds[n] is the maximum score contribution of the n terms with the lowest upper bounds.
        cumulative_bounds = list(accumulate(upper_bounds[order].tolist(), initial=0))
        n_non_essential = max(bisect_right(cumulative_bounds, threshold) - 1, 0)

        rows = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), self._weights.dtype)
        for term_index, weight in query[n_non_essential:]:
            posting_rows, posting_weights = self.traverse(term_index)
            scores[posting_rows] += weight * posting_weights
        for n_remaining in range(n_non_essential, -1, -1):
            is_competitive = scores > threshold - cumulative_bounds[n_remaining]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            if not n_remaining or not len(rows):
                break
            term_index, weight = query[n_remaining - 1]
            scores += weight * self.probe(term_index, rows)
        return self.ids[rows], scores

    def traverse(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a term's full posting list as rows and weights."""
        span = slice(*self._bounds[term_index : term_index + 2])
        return self._rows[span], self._weights[span]

    def probe(self, term_index: int, rows: np.ndarray) -> np.ndarray:
        """Look up a term's weights in the given rows, returning zero where it is absent."""
        start, stop = self._bounds[term_index : term_index + 2]
        positions = start + self._rows[start : stop - 1].searchsorted(rows)
        return self._weights[positions] * (self._rows[positions] == rows)


def _entries(
    vectors: pa.Table, use_wide_ints: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten vectors into offsets, terms and weights. With ``use_wide_ints``, weights are Python integers."""
    offsets = lengths_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy())
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        offsets,
        terms,
        (
            np.array([*map(int, weights.tolist())], object)
            if use_wide_ints
            else weights.astype(np.int64)
        ),
    )


def _needs_wide_integers(queries: pa.Table, shard: pa.Table) -> bool:
    query_abs, shard_abs = (
        np.abs(pc.list_flatten(table["weights"]).to_numpy(), dtype=float)
        for table in (queries, shard)
    )
    max_terms = pc.list_value_length(queries["terms"]).to_numpy().max(initial=1)
    return query_abs.max(initial=1) >= NARROW_SUM / shard_abs.max(initial=1) / max_terms


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    # Ids ascend across windows and ties go to the smaller id, so later candidates must strictly exceed the threshold.
    shard, use_wide_ints = shard.sort_by("vec_id"), _needs_wide_integers(queries, shard)
    boundaries = [*(start for start in WINDOW_STARTS if start < len(shard)), len(shard)]
    windows = [
        Postings(shard[start:stop], use_wide_ints)
        for start, stop in pairwise(boundaries)
    ]
    offsets, terms, weights = _entries(queries, use_wide_ints)
    results = [np.empty((3, 0), weights.dtype)]
    for query_id, (start, stop) in zip(
        queries["vec_id"].to_pylist(), pairwise(offsets), strict=True
    ):
        top_hits = results[0]
        threshold = -2 * (WIDE_SUM if use_wide_ints else NARROW_SUM)
        for window in windows:
            ids, scores = window.beating(
                terms[start:stop], weights[start:stop], threshold
            )
            new_hits = np.array([np.full(len(ids), query_id), ids, scores])
            top_hits = np.hstack(
                [top_hits, new_hits[:, ids != query_id] if exclude_self else new_hits]
            )
            top_hits = top_hits[:, np.argsort(-top_hits[2], kind="stable")[:k]]
            if top_hits.shape[1] == k:
                threshold = int(top_hits[2, -1])
        results.append(top_hits)
    query_ids, ids, scores = np.hstack(results)
    clipped = scores.clip(-(2**63), 2**63 - 1)
    columns = [
        *np.array([query_ids, ids, clipped], np.int64),
        np.sign(scores - clipped).astype(np.int32),
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "overflow"])
