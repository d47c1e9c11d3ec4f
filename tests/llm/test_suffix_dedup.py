"""Tests for substring deduplication against a brute-force count of every byte window."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.llm import queries
from grantlake.llm.suffix_dedup import remove_repeated_substrings
from grantlake.llm.suffix_sort import (
    Bucket,
    Runs,
    find_runs,
    multikey_quicksort,
    read_contexts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    apply_random_edits,
    make_documents_df,
    random_text,
    read_table_rows,
)


def brute_force(rows, length):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[offset : offset + length]
        for content in encoded_texts
        for offset in range(len(content) - length + 1)
    )
    for (doc_id, _), content in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if window_counts[content[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        remaining_bytes = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes


def assert_exact(spark, rows, length, **options):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), length, **options
    )
    assert_rows(
        result.select("doc_id", "n_bytes", "removed_spans", "kept"),
        brute_force(rows, length),
    )
    return result


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3),
        )
    )
)
def test_multikey_quicksort_sorts_and_ranks(items):
    items = [
        (group, bytes(byte for byte in key for _ in range(7)))
        for group, key in sorted(items, key=lambda item: item[0])
    ]
    strings = np.frombuffer(b"".join(string for _, string in items), np.uint8).reshape(
        -1, 21
    )
    order, ranks = multikey_quicksort(strings, np.array([group for group, _ in items]))
    assert [items[i] for i in order] == sorted(items)
    assert ranks.tolist() == [sorted(set(items)).index(item) for item in sorted(items)]


def test_bucket_memory_stays_bounded_for_near_duplicates():
    text = np.frombuffer(random.Random(1).randbytes(500_000), np.uint8)
    data = np.concatenate([text, text ^ (np.arange(len(text)) % 200 == 0)])
    owner, origin, first, last, _ = map(
        np.concatenate, zip(*find_runs(data, np.array([0, len(data)]), 200))
    )
    context = read_contexts(np.pad(data, 128), 128 + origin, first, last, 200)
    bucket = Bucket(
        Runs(owner, origin, first, last, np.zeros(len(owner), bool), owner, context),
        200,
    )
    tracemalloc.start()
    bucket.resolve()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(bucket.spans()[0]) == 0
    assert peak_bytes < 8 * context.nbytes


def test_duplicate_patterns_and_edge_case_rows(spark):
    rng = random.Random(1)
    text = random_text(rng, 300)
    passage = random_text(rng, 120).encode("ascii", "ignore").decode()
    texts = [
        text,
        text,
        apply_random_edits(rng, text, 4),
        "ab" * 300,
        "z" * 200,
        "y" * 201,
        f"{passage[500:]}-{passage[500:]}",
    ]
    texts += [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[250:450]}>",
        f"[{passage[250:450]}]",
    ]
    halves = [random_text(rng, 20), random_text(rng, 20)]
    texts += [
        *halves,
        "".join(halves),
        f"é{text[:300]}",
        f"©{text[:300]}",
        random_text(rng, 40_000) + text[900:1300],
    ]
    duplicate_row = (None, random_text(rng, 50))
    result = assert_exact(
        spark, [*enumerate(texts), duplicate_row, duplicate_row, *EDGE_CASE_ROWS], 200
    )
    assert_extra_columns_kept(result)
    assert result.filter("doc_id = 14").select("text", "n_removed").first() == (
        "�",
        len(text[:300].encode()) + 1,
    )


def test_detects_frequent_passage_across_bucket_boundaries(spark):
    rng = random.Random(2)
    passage = random_text(rng, 22)
    affixes = [random_text(rng, 12) for _ in range(150)]
    rows = [
        (doc_id, rng.choice(affixes) + passage + rng.choice(affixes))
        for doc_id in range(300)
    ]
    assert_exact(spark, rows, 200, bucket_runs=64)


@pytest.mark.parametrize("length", [1, 13])
def test_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", [9, 9, 1], k=rng.randrange(90))))
        for doc_id in range(120)
    ]
    assert_exact(spark, [*rows, (-1, "c")], length, bucket_runs=256)


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_returns_expected_digests(spark, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force(
            read_table_rows(sample, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows(queries.suffix_dedup(spark, sample.path), expected)
