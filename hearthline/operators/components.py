"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond").

No step increases the edge count or collects a node's neighbours in one task, and the number of
iterations is logarithmic in the longest path. Between iterations each task also contracts the
edges in its own partition, which resolves most small components immediately.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthline.operators.keys import lookup_join
from hearthline.sources.scratch import materialize

# Number of buffered edges at which a task runs a local contraction.
MAX_LOCAL_EDGES = 2_000_000


def connected_components(
    edge_list: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own.
    """
    pairs_df = edge_list.toDF("a", "b").where("a != b")
    edges = pairs_df.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    contract_edges = partial(_contract_local_edges, limit=max_local_edges)
    while True:
        # Range partitioning co-locates a node's edges, and paths with increasing ids, but can still split a hot node.
        partitioned_df = edges.distinct().repartitionByRange("node", "root")
        edges = materialize(
            partitioned_df.mapInArrow(contract_edges, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a parent."""
    roles_df = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        roles_df.groupBy("id")
        .agg(expr("sum(as_node) + max(as_root) AS ties"))
        .where("ties > 1")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_root_per_node(edges), ["node"], "inner")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about ``limit`` edges into stars with the same connectivity."""
    buffer, edge_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            buffer.append(
                np.array(
                    [column.to_numpy() for column in batch.slice(start, limit).columns]
                )
            )
            edge_count += buffer[-1].shape[1]
            if edge_count >= limit:
                yield _union_find(np.hstack(buffer))
                buffer, edge_count = [], 0
    if buffer:
        yield _union_find(np.hstack(buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find: link larger roots to smaller ones and compress paths until no edges remain."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[root]
    return pa.record_batch({"node": nodes[has_parent], "root": nodes[root][has_parent]})
