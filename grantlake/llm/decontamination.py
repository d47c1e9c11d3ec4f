"""Detect documents that contain a benchmark item, either verbatim or as a near match sharing most of its shingles.

Exact matches are always detected. With the default settings, changing one word in the middle prevents detection of
items under about 49 words, and of some longer ones; see ``LeakRule`` for the reason.

A window of the item's length slides over each text. Its SimHash is looked up in the benchmark index, and candidates
within the radius are verified by exact weighted similarity (see ``simhash_index``). Windows with too few benchmark
shingles to reach the threshold are pruned before fingerprinting, which does not affect results.

The benchmark is broadcast in blocks of bounded size. If it fits in one block, the search needs no shuffle.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.core.frames import union_all
from grantlake.llm.arrays import split_batch
from grantlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    share,
    store,
    valid_utf8_text,
    join_document_results,
)
from grantlake.llm.simhash_index import BenchmarkIndex, LeakRule

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "start_word": pa.int64(),
            "stop_word": pa.int64(),
        }
    )
)
_ITEM_OVERHEAD_BYTES = 16


def _partition_benchmark(
    items: DataFrame, block_bytes: int, seed: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition the items until each block fits in ``block_bytes`` or holds a single item."""
    n_items, n_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()
    if n_items == 1 or (n_items and n_bytes <= block_bytes):
        yield items
    elif n_items:
        n_partitions = min(n_items, math.ceil(1.1 * n_bytes / block_bytes))
        partition_id = F.pmod(F.xxhash64(F.lit(seed), "item_id", "text"), n_partitions)
        for i in range(n_partitions):
            yield from _partition_benchmark(
                items.where(partition_id == i), block_bytes, seed + 1
            )


def _broadcast_index(block: DataFrame, rule: LeakRule) -> Broadcast:
    items = block.collect()
    texts = pa.array([item.text for item in items], pa.string())
    return share(
        block.sparkSession,
        BenchmarkIndex([item.item_id for item in items], texts, rule),
    )


def _leaks(index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for batch in split_batch(texts)
                for leaks in index.value.search(batch)
            ],
            _LEAKS_TYPE,
        )

    return search.asNondeterministic()(valid_utf8_text())


def _find_leaks_by_block(
    docs: DataFrame, blocks: list[DataFrame], rule: LeakRule
) -> DataFrame:
    """Search the blocks sequentially, so executors hold one index at a time, and join the matches to ``docs``."""
    block_results = []
    for block in blocks:
        index = _broadcast_index(block, rule)
        block_results.append(
            store(
                docs.select(*document_key(), _leaks(index).alias("leaks")).where(
                    "size(leaks) > 0"
                )
            )
        )
        index.destroy()
    exploded_leaks = union_all(block_results).select(
        *DOCUMENT_KEY, F.explode("leaks").alias("leak")
    )
    results = exploded_leaks.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("leak").alias("leaks")
    )
    return join_document_results(
        docs,
        results,
        lambda row: F.struct(F.coalesce(row["leaks"], F.array()).alias("leaks")),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the best-matching window for each benchmark item found in the text.

    ``benchmark`` has ``item_id`` and ``text``. A leak has ``item_id``, ``similarity`` and the half-open range from
    ``start_word`` to ``stop_word``; ties go to the earliest window. Matching ignores case and punctuation.

    Null or empty texts and items never match, nor does an empty benchmark. Items are deduplicated, and a null item
    id is reported as null. Each document is searched independently and in full, regardless of its id.
    Other columns are preserved, and empty input returns an empty result.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    blocks = list(_partition_benchmark(items, block_bytes))
    if len(blocks) > 1:
        annotated_docs = _find_leaks_by_block(docs, blocks, rule)
    else:
        annotated_docs = docs.withColumn("leaks", _leaks(_broadcast_index(items, rule)))
    return annotated_docs.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )
