"""Tests for line deduplication against a sequential, single-pass reference."""

import random

import pytest

from grantlake.llm import queries
from grantlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
    read_table_rows,
)


def brute_force(rows, window=3):
    """Yield each row's ID, deduplicated text and number of removed lines. IDs must be unique."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        trimmed = [line.strip(" \t\r\x0b\x0c") for line in lines]
        nonblank_indices = [i for i, line in enumerate(trimmed) if line]
        removed_indices = set()
        for window_indices in zip(
            *(nonblank_indices[shift:] for shift in range(window))
        ):
            window_lines = tuple(trimmed[i] for i in window_indices)
            if window_lines in seen:
                removed_indices.update(window_indices)
            seen.add(window_lines)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if prev_index in removed_indices and next_index in removed_indices:
                removed_indices.update(range(prev_index, next_index))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_random_lines(spark, window):
    rng = random.Random(window)
    lines = ["a", " a\r", "b", "c", "d", "e", "f", "ab", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    rows.append((60, "\n".join(str(i % 30_000) for i in range(50_000))))
    result = remove_repeated_lines(make_documents_df(spark, rows), window)
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"), brute_force(rows, window)
    )


def test_overlapping_windows_merge_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb\nc")]
    result = remove_repeated_lines(make_documents_df(spark, rows))
    expected = [
        (None, "", 3, [(0, 3)]),
        (1, "a\nb\nc\nd", 4, []),
        (2, "x\ny", 10, [(1, 6), (7, 10)]),
    ]
    assert_rows(result.select("doc_id", "text", "n_lines", "removed_lines"), expected)


def test_edge_case_rows_are_unchanged(spark):
    result = remove_repeated_lines(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows(result.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_extra_columns_kept(result)
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    result = queries.line_dedup(spark, sample.path).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(
        result, brute_force(read_table_rows(sample, "documents", "doc_id", "text"))
    )
