"""Near-duplicate clustering with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Document pairs are never materialized as rows, and bucket sizes are not capped:

1. Deduplicate documents with identical shingle sets.
2. Group each document that shares a band under the smallest id it shares one with. Split these groups
   into *tiles* of bounded size and link the near-duplicates within each tile. Documents in a large
   group also probe a second tile, which connects the group's tiles. This takes linear time and
   resolves nearly all of a group of duplicates, regardless of its size.
3. A bucket that still spans several clusters may contain more links. Compare the sketches of members
   outside its largest cluster against all its members, in blocks, then probe the tiles that contain
   a likely match.
4. That comparison would be quadratic in skewed buckets, such as pages built from one template.
   Split those buckets first with an exact filter on their rarest shingles; see ``crowds``.

The ``meeting`` column identifies a comparison group. Within a group, ``visitor`` is true for
probe-side rows and false for build-side rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hearthline.llm.corpus import hint_hash_join_if_small, materialize_and_clean_up
from hearthline.llm.crowds import find_skewed_buckets, split_skewed_buckets
from hearthline.llm.odd_sketch import (
    Similarity,
    band_keys,
    min_hashes,
    odd_sketches,
    shingle_sets,
    sketch_distances,
)
from hearthline.llm.words import (
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
    with_text_columns,
)
from hearthline.operators.components import connected_components
from hearthline.operators.keys import (
    first_per_key,
    lookup_join,
    semi_join,
    salted_lookup_join,
)
from hearthline.session import task_count
from hearthline.sources.scratch import materialize

# Target number of short documents per tile. Every SHINGLES_PER_DOC shingles count as one extra document.
TILE_DOCS = 512
SHINGLES_PER_DOC = 1024

# Number of documents per sketch block, as a multiple of the tile size.
TILES_PER_BLOCK = 2

SKETCH_COLUMNS = {
    "n_shingles": "bigint",
    "digest": "binary",
    "bands": "array<bigint>",
    "sketch": "binary",
}


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_docs: int = TILE_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each row.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. There are no false positives, and the false negative rate at the threshold is about 1e-7.
    See ``shingle_sets`` for short texts. Null and empty texts are never linked. Rows with the same id are
    treated as one document with several texts. Rows with a null id are kept, with a null ``component_id``.
    A very long text needs time and memory linear in its length, and takes up a full tile's capacity.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return materialize_and_clean_up(
        docs.sparkSession,
        partial(_assign_components, texts, Similarity.of(width, threshold), tile_docs),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the rows of the document with the smallest id in each cluster."""
    duplicate_ids = (
        cluster_near_duplicates(docs, width, threshold)
        .where("NOT kept")
        .select("doc_id")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        keyed_docs, hint_hash_join_if_small(duplicate_ids), ["doc_id"], "left_anti"
    ).select("row.*")


def _assign_components(
    texts: DataFrame, similarity: Similarity, tile_docs: int
) -> DataFrame:
    sketches = materialize(
        with_text_columns(
            texts, partial(_compute_sketches, similarity), SKETCH_COLUMNS
        ).drop("text")
    )
    valid_docs = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    unique_docs = materialize(first_per_key(valid_docs, ["digest"], ["doc_id"]))
    canonical_ids = unique_docs.selectExpr("digest", "doc_id AS root")
    exact_links = salted_lookup_join(
        valid_docs.selectExpr("digest", "doc_id AS node"),
        canonical_ids,
        ["digest"],
        "node",
        "inner",
    )

    load = ((1 + col("n_shingles") / SHINGLES_PER_DOC) / tile_docs).alias("load")
    members = materialize(
        _find_candidate_buckets(
            unique_docs.select("doc_id", load, explode("bands").alias("bucket"))
        )
    )
    tiled_docs = materialize(
        lookup_join(
            texts,
            hint_hash_join_if_small(materialize(_assign_tiles(members))),
            ["doc_id"],
            "inner",
        )
    )
    initial_roots = connected_components(
        materialize(
            _verify_candidate_links(
                _build_initial_comparison_groups(tiled_docs), similarity
            )
        )
    )

    labelled_docs = materialize(
        _with_root(tiled_docs.select("doc_id", "tile", "load"), initial_roots, "label")
    )
    unresolved = _find_unresolved_members(
        members, labelled_docs, tiled_docs, similarity
    )
    probes = _find_candidate_probes(unresolved, unique_docs, similarity, tile_docs)
    cross_tile_links = materialize(
        _verify_candidate_links(
            _build_cross_tile_comparison_groups(probes, labelled_docs, tiled_docs),
            similarity,
        )
    )

    roots = connected_components(
        materialize(exact_links.drop("digest").where("node != root"))
        .union(initial_roots)
        .union(cross_tile_links)
    )
    components = _with_root(
        sketches.select("doc_id", "n_shingles"), roots, "component_id"
    )
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def _with_root(df: DataFrame, roots: DataFrame, root_col: str) -> DataFrame:
    return lookup_join(df, roots.toDF("doc_id", root_col), ["doc_id"]).withColumn(
        root_col, coalesce(root_col, "doc_id")
    )


def _find_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, adding each bucket's smallest id as ``leader``."""
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return lookup_join(
        postings,
        hint_hash_join_if_small(
            materialize(bucket_stats.where("size > 1").drop("size"))
        ),
        ["bucket"],
        "inner",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each document a primary ``tile`` and a ``second_tile`` to probe. They are equal in small groups."""
    doc_groups = materialize(
        members.groupBy("doc_id").agg(
            F.min("leader").alias("crowd"), F.max("load").alias("load")
        )
    )
    with_tile_counts = lookup_join(
        doc_groups,
        doc_groups.groupBy("crowd").agg(_block_count(col("load")).alias("tiles")),
        ["crowd"],
        "inner",
    )
    first_tile, second_tile = (
        xxhash64("crowd", pmod(xxhash64(lit(seed), "doc_id"), "tiles"))
        for seed in (1, 2)
    )
    return with_tile_counts.select(
        "doc_id", "load", first_tile.alias("tile"), second_tile.alias("second_tile")
    )


def _build_initial_comparison_groups(tiled_docs: DataFrame) -> DataFrame:
    exploded = tiled_docs.withColumn(
        "place", explode(array_distinct(array("tile", "second_tile")))
    )
    return exploded.selectExpr(
        "place AS meeting", "place != tile AS visitor", "doc_id AS label", "text"
    )


def _find_unresolved_members(
    members: DataFrame,
    labelled_docs: DataFrame,
    tiled_docs: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the members of buckets that may contain more links, with their ``side`` and the bucket's ``largest`` side.

    Members with the same ``side`` need no comparison: they share a cluster or were rebucketed to be compared elsewhere.
    """
    doc_sides = labelled_docs.drop("load").withColumn("side", col("label"))
    labelled_members = materialize(
        lookup_join(members.select("bucket", "doc_id"), doc_sides, ["doc_id"], "inner")
    )
    unresolved = materialize(_filter_unresolved_buckets(labelled_members))
    skewed_buckets = find_skewed_buckets(unresolved)
    if skewed_buckets.isEmpty():
        return unresolved
    rebucketed_docs, new_buckets = split_skewed_buckets(
        materialize(semi_join(unresolved, skewed_buckets, ["bucket"])),
        tiled_docs,
        similarity,
    )
    flagged = lookup_join(
        unresolved.drop("largest"),
        rebucketed_docs.withColumn("moved", lit(True)),
        ["doc_id"],
    )
    original_members = flagged.withColumn("side", expr("IF(moved, NULL, side)")).drop(
        "moved"
    )
    return _filter_unresolved_buckets(
        materialize(
            original_members.unionByName(
                lookup_join(new_buckets, doc_sides, ["doc_id"], "inner")
            )
        )
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    side_stats = members.groupBy("bucket", "side").agg(
        count("*").alias("size"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    bucket_stats = side_stats.groupBy("bucket").agg(
        expr("max(struct(size, side)).side AS largest"),
        expr("count(*) > 1 AND min(low) < max(high) AS open"),
    )
    return lookup_join(
        members, bucket_stats.where("open").drop("open"), ["bucket"], "inner"
    )


def _find_candidate_probes(
    unresolved: DataFrame,
    unique_docs: DataFrame,
    similarity: Similarity,
    tile_docs: int,
) -> DataFrame:
    """Pair each ``doc_id`` with other tiles where a document from another cluster has a shared band and a similar sketch."""
    with_sketches = lookup_join(
        unresolved, unique_docs.select("doc_id", "sketch"), ["doc_id"], "inner"
    )
    exploded = with_sketches.withColumn(
        "visitor", expr("explode(array_distinct(array(false, NOT side <=> largest)))")
    )
    blocks = _pair_blocks(
        exploded.withColumn("load", lit(1 / (TILES_PER_BLOCK * tile_docs))), "bucket"
    )
    projected = blocks.select("meeting", "visitor", "doc_id", "label", "tile", "sketch")
    return _apply_per_group(
        projected, partial(_match_sketches, similarity), "doc_id bigint, tile bigint"
    ).distinct()


def _build_cross_tile_comparison_groups(
    probes: DataFrame, labelled_docs: DataFrame, tiled_docs: DataFrame
) -> DataFrame:
    probe_docs = lookup_join(
        probes, labelled_docs.drop("tile"), ["doc_id"], "inner"
    ).withColumn("visitor", lit(True))
    blocks = _pair_blocks(
        probe_docs.unionByName(labelled_docs.withColumn("visitor", lit(False))), "tile"
    )
    return lookup_join(blocks, tiled_docs.select("doc_id", "text"), ["doc_id"], "inner")


def _pair_blocks(df: DataFrame, key: str) -> DataFrame:
    """Split each key's probe and build rows into blocks of load 1, with a ``meeting`` id per probe/build block pair."""
    df, is_probe = materialize(df), col("visitor")
    side_filters = {"visitor_blocks": is_probe, "host_blocks": ~is_probe}
    block_counts = df.groupBy(key).agg(
        *(
            _block_count(when(condition, col("load"))).alias(name)
            for name, condition in side_filters.items()
        )
    )
    return (
        lookup_join(df, block_counts.dropna(), [key], "inner")
        .withColumn(
            "own",
            expr("pmod(xxhash64(doc_id), IF(visitor, visitor_blocks, host_blocks))"),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0L, IF(visitor, host_blocks, visitor_blocks) - 1))"),
        )
        .withColumn(
            "meeting",
            expr(
                f"IF(visitor, xxhash64({key}, own, other), xxhash64({key}, other, own))"
            ),
        )
    )


def _block_count(load: Column) -> Column:
    """Sum the loads, each capped at 1, and round up. Fixed-point arithmetic keeps task retries deterministic."""
    return ceil(F.sum(ceil(when(load > 1, 1).otherwise(load) * 2**20)) / 2**20)


def _verify_candidate_links(
    comparison_groups: DataFrame, similarity: Similarity
) -> DataFrame:
    projected = comparison_groups.select("meeting", "visitor", "label", "text")
    return _apply_per_group(
        projected, partial(_link_labels, similarity), "node bigint, root bigint"
    )


def _apply_per_group(df: DataFrame, func: partial, schema: str) -> DataFrame:
    """Apply ``func`` to each comparison group, build rows first. Most groups are tiny, so they share Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            chain.from_iterable(map(_split_batch_by_group, batches)), itemgetter(0)
        ):
            yield from func(
                pa.Table.from_batches([chunk for _, chunk in chunks])
            ).to_batches()

    partitioned = df.repartition(
        task_count(df.sparkSession), "meeting"
    ).sortWithinPartitions("meeting", "visitor")
    return partitioned.mapInArrow(process_partition, schema)


def _split_batch_by_group(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    group_ids, offsets = np.unique(batch["meeting"].to_numpy(), return_index=True)
    return zip(
        group_ids,
        (batch[start:stop] for start, stop in pairwise([*offsets, len(batch)])),
        strict=True,
    )


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> list:
    doc_shingles = shingle_sets(texts, similarity.width)
    signatures = min_hashes(doc_shingles)
    return [
        np.array([len(shingles) for shingles in doc_shingles]),
        pa.array([xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles]),
        to_list_array(
            np.arange(len(doc_shingles) + 1) * similarity.bands,
            band_keys(signatures, similarity).ravel(),
        ),
        pa.array([sketch.tobytes() for sketch in odd_sketches(signatures)]),
    ]


def _count_build_rows(meeting: pa.Table) -> int:
    return int((~meeting["visitor"].to_numpy()).sum())


def _match_sketches(similarity: Similarity, meeting: pa.Table) -> pa.Table:
    """Return the (``doc_id``, ``tile``) probes for one comparison group. Build rows must precede probe rows."""
    ids, labels, tiles = (
        meeting[name].to_numpy() for name in ("doc_id", "label", "tile")
    )
    sketches = (
        to_utf8_buffers(meeting["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(ids), -1)
    )
    n_build = _count_build_rows(meeting)
    is_close = (
        sketch_distances(sketches[n_build:], sketches[:n_build])
        <= similarity.max_distance
    )
    is_unresolved = (labels[n_build:, None] != labels[:n_build]) & (
        tiles[n_build:, None] != tiles[:n_build]
    )
    probe_indices, build_indices = np.nonzero(is_close & is_unresolved)
    probes = pa.table(
        {"doc_id": ids[n_build:][probe_indices], "tile": tiles[build_indices]}
    )
    return (
        probes.group_by(["doc_id", "tile"], use_threads=False).aggregate([])
        if len(probes) > 1
        else probes
    )


def _link_labels(similarity: Similarity, meeting: pa.Table) -> pa.Table:
    """Compare each document with the build rows, which must come first, and return a spanning forest of linked labels."""
    doc_shingles = shingle_sets(meeting["text"].combine_chunks(), similarity.width)
    sketches = odd_sketches(min_hashes(doc_shingles))
    n_build = _count_build_rows(meeting)
    is_close = sketch_distances(sketches, sketches[:n_build]) <= similarity.max_distance
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    offsets = lengths_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(doc_shingles), return_inverse=True
    )

    initial_labels = meeting["label"].to_numpy()
    labels = initial_labels.copy()
    for row, (start, stop) in enumerate(pairwise(offsets)):
        candidates = np.flatnonzero(is_close[row] & (labels[:n_build] != labels[row]))
        if len(candidates):
            in_doc = np.zeros(len(vocabulary), bool)
            in_doc[shingle_ids[start:stop]] = True
            overlaps = np.array(
                [
                    np.count_nonzero(in_doc[shingle_ids[offsets[i] : offsets[i + 1]]])
                    for i in candidates
                ]
            )
            matches = candidates[
                similarity.reached(overlaps, sizes[candidates] + sizes[row] - overlaps)
            ]
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "node": initial_labels[initial_labels != labels],
            "root": labels[initial_labels != labels],
        }
    )
