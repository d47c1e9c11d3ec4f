"""Line-level deduplication of repeated passages, such as menus, footers and quoted pages.

Every sliding window of three lines is hashed. One aggregation finds the first occurrence of each window in the
corpus, and only that occurrence is joined back to its document. All other windows in the document are duplicates.
No step collects all occurrences of a window, so a window that appears in most documents causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    index_range,
    text_or_empty,
    join_document_results,
)

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))


def _non_blank_line_indices(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    return F.filter(
        index_range(F.size(lines)), lambda i: lines[i].rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _hash_windows(lines: Column, window: int) -> Column:
    """Return a 128-bit hash for each window, as two 64-bit integers."""

    def hash_windows(line_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            # Spark's ``slice`` would copy the whole array for each window.
            hashes = [line_hashes[start + offset] for offset in range(window)]
            return F.struct(
                F.xxhash64(*hashes).alias("high"),
                F.xxhash64(F.lit(1), *hashes).alias("low"),
            )

        return F.transform(index_range(F.size(line_hashes) - window + 1), hash_window)

    return let(
        F.transform(
            _non_blank_line_indices(lines), lambda i: F.xxhash64(_trim_line(lines[i]))
        ),
        hash_windows,
    )


def _find_first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start indices of the windows that are first occurrences, as ``firsts``."""
    hashes = let(
        F.split(text_or_empty(), "\n"), lambda lines: _hash_windows(lines, window)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "start")
    return (
        docs.select(*document_key(), F.posexplode(hashes).alias("start", "hash"))
        .groupBy("hash.high", "hash.low")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )


def _merge_windows(starts: Column, line_indices: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans of line indices. ``starts`` must be in ascending order."""
    first_windows = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_windows = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    return F.zip_with(
        first_windows,
        last_windows,
        lambda first, last: F.struct(
            line_indices[first].alias("start"),
            (line_indices[last + window - 1] + 1).alias("stop"),
        ),
    )


def _find_duplicate_spans(
    lines: Column, first_occurrences: Column, window: int
) -> Column:
    def build_spans(line_indices: Column) -> Column:
        starts = index_range(F.size(line_indices) - window + 1)
        duplicate_starts = F.when(first_occurrences.isNull(), starts).otherwise(
            F.array_except(starts, first_occurrences)
        )
        return let(
            duplicate_starts,
            lambda window_starts: _merge_windows(window_starts, line_indices, window),
        )

    return let(_non_blank_line_indices(lines), build_spans)


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    remaining_lines = F.transform(
        F.array_except(index_range(F.size(lines)), removed_indices), lambda i: lines[i]
    )
    return F.struct(
        F.when(F.size(spans) > 0, F.array_join(remaining_lines, "\n"))
        .otherwise(F.col("text"))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed_lines"),
        spans.alias("removed_lines"),
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` every window of ``window`` lines that duplicates an earlier one.

    "Earlier" means a smaller ``doc_id``, or an earlier position in the same text. Lines are split on ``\\n`` and
    trimmed for comparison. Windows skip blank lines, which are removed only between two removed lines. Adds
    ``n_lines`` (of the input), ``n_removed_lines`` and ``removed_lines``, the half-open spans of line indices.

    Texts with fewer lines than a window are unchanged, including null and empty texts. Duplicate rows tie, so all
    keep the same lines. Different texts with the same id are ordered by hash, and null ids sort last. Other columns
    are preserved, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one line")

    def deduplicate_text(doc_result: Column) -> Column:
        return let(
            F.split(text_or_empty(), "\n"),
            lambda lines: let(
                _find_duplicate_spans(lines, doc_result["firsts"], window),
                lambda spans: _remove_line_spans(lines, spans),
            ),
        )

    return join_document_results(
        docs, _find_first_occurrences(docs, window), deduplicate_text
    )
