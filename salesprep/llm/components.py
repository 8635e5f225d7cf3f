"""Connected components of an edge table.

Each task contracts its local edges into a star forest. Between these passes, the large-star and
small-star steps of Kiveris et al. (2014) propagate the minimum node id across partitions, which
takes a polylogarithmic number of rounds even for a single long chain.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep import sizing
from salesprep.llm.tasks import Columns, map_batches
from salesprep.storage.outputs import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node connected, directly or transitively, to a smaller node.

    ``edges`` has two long columns. The root is the smallest node in its component and has no
    row of its own. Every iteration is materialized to shared storage.
    """
    limit = sizing.get_configured_chunk_rows(edges.sparkSession) or EDGES_PER_TASK
    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / limit)))
        contracted = map_batches(
            coalesced, partial(_contract_partition, limit), "node long, root long"
        )
        stars = materialize(contracted)
        if _is_star_forest(stars):
            return stars
        edges = _small_star(materialize(_large_star(stars)))


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        buffered_rows += batch.num_rows
        if buffered_rows >= 2 * limit:
            yield _build_star_forest(np.hstack(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _build_star_forest(np.hstack(buffer))


def _build_star_forest(edges: np.ndarray) -> Columns:
    """Map each non-root node directly to the smallest node reachable through these edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = roles.groupBy("node").agg(
        F.expr("sum(has_root) + max(is_root) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _min_roots(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum root, so AQE can split skewed partitions in the next join."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _min_roots(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = _min_roots(edges)
    other_roots = (
        edges.join(min_roots, "node").filter("root != lowest").select("root", "lowest")
    )
    return min_roots.union(other_roots).distinct()
