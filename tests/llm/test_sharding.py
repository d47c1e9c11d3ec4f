"""Tests for Karmarkar-Karp differencing and shard manifest invariants."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grantlake.llm import queries
from grantlake.llm.sharding import assign_shards, karmarkar_karp, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
    read_table_rows,
)


def shard_bytes(manifest, rows):
    """Validate the manifest and return the total bytes per shard.

    Each row must appear exactly once, slots must be contiguous, and identical texts must share a shard.
    """
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in manifest
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {row.text_crc32 for row in manifest}
    )
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


@given(st.lists(st.integers(1, 1000), min_size=1))
def test_two_shard_imbalance_equals_final_difference(sizes):
    differences = sorted(sizes)
    while len(differences) > 1:
        differences = sorted([*differences[:-2], differences[-1] - differences[-2]])
    assert (
        np.ptp(np.bincount(karmarkar_karp(sizes, [0, 0]), sizes, 2)) == differences[0]
    )


@given(
    st.lists(st.integers(1, 1000), min_size=1),
    st.lists(st.integers(0, 1000), min_size=1, max_size=6),
)
def test_imbalance_is_bounded_by_largest_item_or_initial_imbalance(
    sizes, initial_loads
):
    totals = (
        np.bincount(karmarkar_karp(sizes, initial_loads), sizes, len(initial_loads))
        + initial_loads
    )
    assert np.ptp(totals) <= max(*sizes, np.ptp(initial_loads))


@pytest.mark.parametrize("chunk_subsets", [1_000, 1_000_000])
def test_balances_shards_with_skewed_group_sizes(spark, chunk_subsets):
    rng = random.Random(1)
    rows = [(doc_id, f"{doc_id:é>{rng.randrange(1, 400)}}") for doc_id in range(2000)]
    rows += [(doc_id, "x" * 200) for doc_id in range(2000, 3000)] + [
        (3000, "y" * 100_000),
        *EDGE_CASE_ROWS,
    ]
    totals = shard_bytes(
        assign_shards(make_documents_df(spark, rows), 4, chunk_subsets).collect(), rows
    )
    assert sorted(totals) == [0, 1, 2, 3]
    assert max(totals.values()) < 1.001 * min(totals.values())


def test_manifest_is_independent_of_partitioning_and_matches_written_shards(
    spark, tmp_path
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    manifest = assign_shards(docs, 3)
    assert_rows(assign_shards(docs.repartition(7), 3), manifest.collect())
    write_shards(docs, manifest, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written.select("doc_id", "shard"), manifest.select("doc_id", "shard").collect()
    )
    assert_extra_columns_kept(written)


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []


def test_query_returns_balanced_shards(spark, sample):
    manifest = queries.balanced_shards(spark, sample.path).collect()
    totals = shard_bytes(
        manifest, read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert sorted(totals) == list(range(16))
    assert max(totals.values()) < 1.001 * min(totals.values())
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}
