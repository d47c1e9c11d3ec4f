"""Byte-balanced sharding using Karmarkar-Karp differencing, with identical texts co-located in one shard.

Differencing is sequential and processes the largest groups first. To parallelize it, groups are bucketed into size
tiers that are assigned from largest to smallest, and each tier is hash-partitioned into chunks of bounded length.
Each chunk is differenced with one extra partial partition: its share of the shard loads from the earlier tiers.
This lets the chunks of small groups jointly offset the skew caused by a few very large groups.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.folders import Folder
from grantlake.core.frames import union_all
from grantlake.core.ordering import OrderedGroups
from grantlake.core.partitioning import KeySkew
from grantlake.core.scratch import scratch_space
from grantlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    store,
    text_or_empty,
    join_document_results,
)

# Sizes within one size class differ by less than this factor, so no group dominates a full chunk of its class.
_SIZE_CLASS_RATIO = 256.0
_EMPTY = -1


def karmarkar_karp(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Assign each item to a shard so that shard totals, including the existing ``loads``, are nearly equal.

    A partial partition is an ascending list of ``(total, subset)``, and each item starts as its own. The two with the
    largest spread are merged, pairing the smallest total of one with the largest of the other, until one remains.
    """
    n_items, n_shards = len(sizes), len(loads)
    # A subset is identified by its highest member index. Shards are members too, indexed after all items.
    parent = list(range(n_items + n_shards))

    def make_heap_entry(partition: list[tuple[int, int]], tie_breaker: int) -> tuple:
        return partition[0][0] - partition[-1][0], tie_breaker, partition

    empty_subsets = [(0, _EMPTY)] * (n_shards - 1)
    heap = [
        make_heap_entry([*empty_subsets, (size, item)], item)
        for item, size in enumerate(sizes)
    ]
    heap.append(
        make_heap_entry(
            sorted((load, n_items + shard) for shard, load in enumerate(loads)), n_items
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_breaker, max_spread_partition = heapq.heappop(heap)
        merged = []
        for (total, subset), (other_total, other_subset) in zip(
            max_spread_partition, reversed(heap[0][2])
        ):
            child, root = (
                (subset, other_subset)
                if subset < other_subset
                else (other_subset, subset)
            )
            if child != _EMPTY:
                parent[child] = root
            merged.append((total + other_total, root))
        heapq.heapreplace(heap, make_heap_entry(sorted(merged), tie_breaker))

    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return np.array(parent[:n_items], dtype=np.int32) - n_items


def _iter_size_tiers(
    groups: DataFrame, groups_per_chunk: int
) -> Iterator[tuple[Column, int]]:
    """Yield each tier's filter and group count. A tier is one size class, or several that fit in one chunk."""
    size_class = F.floor(F.log(_SIZE_CLASS_RATIO, "bytes"))
    class_ids, n_groups = [], 0
    for class_id, count in sorted(
        groups.groupBy(size_class).count().collect(), reverse=True
    ):
        if class_ids and n_groups + count > groups_per_chunk:
            yield size_class.isin(class_ids), n_groups
            class_ids, n_groups = [], 0
        class_ids.append(class_id)
        n_groups += count
    yield size_class.isin(class_ids), n_groups


def _assign_tier_to_shards(
    tier: DataFrame, n_chunks: int, loads: list[int]
) -> DataFrame:
    def assign_chunk(key: tuple, chunk: pa.Table) -> pa.Table:
        # The per-chunk loads sum exactly to the shard loads. Sorting keeps task retries deterministic.
        chunk_loads = [(load + key[0].as_py()) // n_chunks for load in loads]
        chunk = chunk.select(["digest", "bytes"]).sort_by("digest")
        return chunk.append_column(
            "shard", pa.array(karmarkar_karp(chunk["bytes"].to_pylist(), chunk_loads))
        )

    chunks = tier.withColumn("chunk", F.pmod(F.xxhash64("digest"), n_chunks)).groupBy(
        "chunk"
    )
    return chunks.applyInArrow(assign_chunk, "digest binary, bytes long, shard int")


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_chunk: int, work: Folder
) -> DataFrame:
    """Assign each ``digest`` to a ``shard``."""
    assignments: list[DataFrame] = []
    for is_in_tier, n_groups in _iter_size_tiers(groups, groups_per_chunk):
        bytes_by_shard = (
            dict(union_all(assignments).groupBy("shard").sum("bytes").collect())
            if assignments
            else {}
        )
        loads = [bytes_by_shard.get(shard, 0) for shard in range(n_shards)]
        n_chunks = max(1, math.ceil(n_groups / groups_per_chunk))
        assignments.append(
            store(
                _assign_tier_to_shards(groups.filter(is_in_tier), n_chunks, loads), work
            )
        )
    return union_all(assignments).select("digest", "shard")


def assign_shards(
    docs: DataFrame, n_shards: int, subsets_per_chunk: int = 1_000_000
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Identical texts share a shard, even if that
    unbalances it. ``slot`` is the zero-based row number within a shard, ordered by id. A task processes about
    ``subsets_per_chunk / n_shards`` groups at a time. No text is shuffled, and partitioning does not affect the result.

    Null text is treated as empty. Duplicate rows get separate slots, and null ids sort last. Other columns are
    ignored, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = docs.select(
        *document_key(),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.md5(text_bytes)).alias("digest"),
    )
    shard_ordering = OrderedGroups(["shard"], ["unnamed", *DOCUMENT_KEY])
    with scratch_space(docs.sparkSession, "sharding") as work:
        stored_metadata = store(doc_metadata, work)
        groups = store(
            stored_metadata.groupBy("digest").agg(F.sum("size").alias("bytes")), work
        )
        assignments = _assign_groups_to_shards(
            groups, n_shards, max(1, subsets_per_chunk // n_shards), work
        )
        sharded = (
            KeySkew(stored_metadata, "digest")
            .join(stored_metadata, assignments)
            .drop("digest")
        )
        sliced = shard_ordering.slice(sharded.withColumn("unnamed", F.isnull("doc_id")))
    numbered = shard_ordering.running_total(sliced, "place", F.lit(1))
    return numbered.select(
        *DOCUMENT_KEY, "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by ``shard`` and in slot order."""
    assignments = manifest.select(*DOCUMENT_KEY, "shard").distinct()
    sharded = join_document_results(
        docs, assignments, lambda result: F.struct(result["shard"].alias("shard"))
    )
    sort_keys = [
        F.col("shard"),
        F.col("doc_id").asc_nulls_last(),
        F.xxhash64(text_or_empty()),
    ]
    sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(path)
