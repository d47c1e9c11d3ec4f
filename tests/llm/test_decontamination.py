"""Tests for benchmark contamination detection against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grantlake.llm import queries
from grantlake.llm.decontamination import find_leaks
from grantlake.llm.simhash_index import BenchmarkIndex, HammingIndex, LeakRule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    apply_random_edits,
    make_documents_df,
    random_text,
    read_table_rows,
)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force(text, items, width=5):
    """Return (item_id, similarity, start, stop) for each item whose best window scores at least 0.8."""

    def count_shingles(words, n):
        return Counter(zip(*(words[shift:] for shift in range(n))))

    def total_weight(shingles):
        return sum(
            count * len("".join(shingle).encode())
            for shingle, count in shingles.items()
        )

    words, leaks = tokenize(text), []
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        n, scores = min(width, len(item_words)), []
        for start in range(max(1, len(words) - len(item_words) + 1)):
            window_shingles = count_shingles(words[start : start + len(item_words)], n)
            item_shingles = count_shingles(item_words, n)
            scores.append(
                total_weight(window_shingles & item_shingles)
                / total_weight(window_shingles | item_shingles)
            )
        start = scores.index(max(scores))
        if max(scores) >= 0.8:
            leaks.append(
                (item_id, max(scores), start, min(len(words), start + len(item_words)))
            )
    return leaks


@pytest.fixture(scope="module")
def planted():
    """Return synthetic benchmark items and texts containing exact, edited, truncated or no copies of them."""
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, n_words))
        for item_id, n_words in enumerate([3, 5, 14, 30, 30, 60, 60, 90, 150])
    ]
    items.append((9, "go on and " * 6))
    texts = [random_text(rng, 80) for _ in range(5)]
    for _, item in items:
        texts += [
            item,
            item.rpartition(" ")[0],
            item.upper().replace("SS", "ß").replace(" ", "” — "),
        ]
        texts += [
            f"{random_text(rng, 9)} {apply_random_edits(rng, item, n_edits)}. {random_text(rng, 9)}"
            for n_edits in (0, 1, 1, 2, 3)
        ]
    return items, [*texts, f"{items[2][1]} {items[3][1]} {items[2][1]}"]


@pytest.mark.parametrize("radius", [0, 7, 8, 31])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_bits = rng.integers(0, 2, (60, 128), dtype=np.uint8)
    query_bits = indexed_bits[rng.integers(0, 60, 120)]
    for i, bits in enumerate(query_bits):
        # Bit flips spread evenly across the blocks are the worst case for the index.
        flip_positions = (
            np.arange(128).reshape(8, 16).T.ravel() if i % 2 else rng.permutation(128)
        )
        bits[flip_positions[: radius + i // 2 % 2]] ^= 1
    fingerprints = [
        np.packbits(bits, axis=1).view(np.uint16) for bits in (indexed_bits, query_bits)
    ]
    matches = HammingIndex(fingerprints[0], radius).search(fingerprints[1])
    assert np.array_equal(
        matches, np.nonzero((query_bits[:, None] != indexed_bits).sum(axis=2) <= radius)
    )
    assert len(matches[0]) == 60


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(width=2, radius=39)])
def test_search_matches_brute_force(planted, rule):
    items, texts = planted
    index = BenchmarkIndex(
        [item_id for item_id, _ in items], pa.array([item for _, item in items]), rule
    )
    expected = [brute_force(text, items, rule.width) for text in texts]
    assert [sorted(leaks) for leaks in index.search(pa.array(texts))] == expected
    assert sum(0.8 <= leak[1] < 1 for leaks in expected for leak in leaks) > 10


def test_default_radius_has_high_recall_near_threshold():
    rng = random.Random(2)
    items = [random_text(rng, 56) for _ in range(300)]
    texts = [
        " ".join([*item.split()[:25], "changed", *item.split()[26:]]) for item in items
    ]
    matches = BenchmarkIndex(list(range(300)), pa.array(items), LeakRule()).search(
        pa.array(texts)
    )
    n_leaks = sum(
        len(brute_force(text, [(0, item)])) for text, item in zip(texts, items)
    )
    assert n_leaks > 250
    assert sum(map(len, matches)) >= 0.99 * n_leaks


@pytest.mark.parametrize(
    "n_words, width, is_found",
    [(48, 5, False), (49, 5, True), (20, 5, False), (20, 2, True)],
)
def test_detection_after_middle_word_edit_depends_on_item_length_and_shingle_width(
    n_words, width, is_found
):
    # The synthetic item and its edit use equal-length words, so all shingles have the same weight.
    item = " ".join(f"w{n:02}" for n in range(n_words))
    index = BenchmarkIndex([0], pa.array([item]), LeakRule(width=width))
    original_leaks, edited_leaks = index.search(
        pa.array([item, item.replace(f"w{n_words // 2}", "new")])
    )
    assert original_leaks and bool(edited_leaks) == is_found


@pytest.mark.parametrize("block_bytes", [1500, 1 << 20])
def test_edge_case_documents_and_items_across_block_sizes(spark, planted, block_bytes):
    items, texts = planted
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, items[2][1]),
        (None, items[2][1]),
    ]
    benchmark = spark.createDataFrame(
        [*items, *items[:4], (20, None), (21, " ?! ")], "item_id long, text string"
    )
    result = find_leaks(
        make_documents_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    expected = [(doc_id, brute_force(text, items)) for doc_id, text in rows]
    assert_rows(
        result.select("doc_id", "leaks", "contaminated"),
        [(*row, bool(row[1])) for row in expected],
    )
    assert_extra_columns_kept(result)


def test_empty_inputs_and_leak_at_end_of_long_text(spark):
    rng = random.Random(3)
    item = random_text(rng, 20)
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    docs = make_documents_df(spark, [(1, f"{random_text(rng, 200_000)} {item}")])
    assert_rows(
        find_leaks(docs, benchmark).select("leaks"),
        [([(None, 1.0, 200_000, 200_020)],)],
    )
    assert_rows(find_leaks(docs, benchmark.limit(0)).select("contaminated"), [(False,)])
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    items = [
        " ".join(tokenize(text))
        for (text,) in read_table_rows(sample, "benchmark", "text")
    ]
    texts = [
        (doc_id, " ".join(tokenize(text)))
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample.path).select("doc_id", "contaminated"),
        expected,
    )
