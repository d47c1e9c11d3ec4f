"""Connected components by iterative graph contraction.

Each task contracts chunks of its edges to one root (the ``leader`` column) per local component. A node that appears
in several chunks links their roots, and these links form the next, smaller graph. Roots are chosen by hash, so even
a path graph shrinks by a constant factor per iteration until it fits in one chunk. Each level is materialized as a
scratch table in shared storage, which truncates lineage and limits recomputation after executor loss to one level.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.partitioning import rebatch, skew_join
from grantlake.core.scratch import materialize, scratch_space

_ROOTS_SCHEMA = "node string, leader string"


def _find_local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the root of its component within ``edges``. The root is the node with the smallest hash."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    hashes = pd.util.hash_array(
        endpoints.dictionary.to_numpy(zero_copy_only=False), hash_key=f"{seed:016d}"
    )
    hash_order = np.argsort(hashes, kind="stable")
    a, b = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    parent = np.arange(len(hash_order))
    while not np.array_equal(parent[a], parent[b]):
        # Union-find: attach each edge's larger root to the smaller one, then apply path compression.
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch([nodes, nodes.take(parent)], names=["node", "leader"])


def _collect_chunk_roots(
    edges_df: DataFrame, seed: int, chunk_edges: int, is_single_chunk: bool
) -> DataFrame:
    """Return each node's sorted local roots, at most one for each chunk it appears in."""

    def contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_local_roots(chunk, seed) for chunk in rebatch(batches, chunk_edges)
        )

    if is_single_chunk:
        return (
            edges_df.coalesce(1)
            .mapInArrow(contract_chunks, _ROOTS_SCHEMA)
            .select("node", F.array("leader").alias("leaders"))
        )
    # Rebalance to split the edges of high-degree nodes. Sort so chunks are deterministic across task retries.
    return (
        edges_df.distinct()
        .selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .mapInArrow(contract_chunks, _ROOTS_SCHEMA)
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    )


def connected_components(
    edges_df: DataFrame, chunk_edges: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` with an arbitrary ``component`` label, given undirected edges as strings ``a``, ``b``."""
    with scratch_space(edges_df.sparkSession, "components") as scratch:
        levels: list[DataFrame] = []
        n_edges = math.inf
        while n_edges:
            level_df = materialize(
                _collect_chunk_roots(
                    edges_df, len(levels), chunk_edges, n_edges <= chunk_edges
                ),
                scratch,
            )
            levels.append(level_df.selectExpr("node", "leaders[0] AS component"))
            edges_df = level_df.selectExpr(
                "leaders[0] AS a", "explode(slice(leaders, 2, size(leaders))) AS b"
            )
            n_edges = edges_df.count()

        labels_df = levels.pop()
        for level_df in reversed(levels):
            joined_df = skew_join(
                level_df,
                labels_df.toDF("component", "merged_into"),
                "component",
                "left",
            )
            labels_df = joined_df.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels_df)
