"""Exact substring deduplication: remove every long repeated substring from a corpus by suffix sorting.

Shuffling each suffix with its first 200 bytes would inflate the corpus 200-fold. Instead, adjacent suffixes are
grouped into runs, with a substring they all share as the sort key (see ``suffix_sort``):

1. Runs with a unique sort key hash cannot contain duplicates and are filtered out before the sort.
2. The remaining runs are extracted and range-partitioned by sort key, using sampled boundaries. A key may span
   partitions, so a passage that occurs in most documents is spread over multiple tasks to avoid skew.
3. Each bucket is sorted with multikey quicksort, and adjacent runs are compared byte by byte.
4. The first and last sort keys of a bucket may continue in adjacent buckets. Their runs are split into shorter
   runs with longer keys and sorted again, until the remainder fits in a single bucket.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantlake.core.folders import Folder
from grantlake.core.frames import union_all
from grantlake.core.partitioning import rebatch
from grantlake.core.scratch import scratch_space
from grantlake.llm.arrays import flatten_texts, expand_counts, mix64
from grantlake.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    store,
    join_texts,
    text_or_empty,
    join_document_results,
)
from grantlake.llm.suffix_sort import (
    Bucket,
    Runs,
    find_runs,
    merge_spans,
    read_contexts,
    compute_max_stride,
)

_EDGE_PARTS = 16
_POSITION_COLUMNS = ["origin", "first", "last"]
_SPAN_COLUMNS = ["start", "stop"]
# Each sort step emits two kinds of rows: duplicate spans, and runs that still need to be compared.
_INTEGER_FIELDS = dict.fromkeys(
    DOCUMENT_KEY + _SPAN_COLUMNS + _POSITION_COLUMNS, pa.int64()
)
_STEP_SCHEMA = pa.schema(
    _INTEGER_FIELDS | {"repeated": pa.bool_(), "context": pa.binary()}
)


def _build_step_batch(
    keys: pa.RecordBatch, owners: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    columns |= {name: keys[name].take(owners) for name in DOCUMENT_KEY}
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(owners), field.type))
            for field in _STEP_SCHEMA
        ],
        _STEP_SCHEMA,
    )


def _build_span_batch(bucket: Bucket, keys: pa.RecordBatch) -> pa.RecordBatch:
    owners, starts, stops = bucket.spans()
    return _build_step_batch(keys, owners, start=starts, stop=stops)


def _build_run_batch(bucket: Bucket, keys: pa.RecordBatch) -> pa.RecordBatch:
    runs = bucket.runs
    n_runs, width = runs.context.shape
    context = pa.Array.from_buffers(
        pa.binary(width), n_runs, [None, pa.py_buffer(runs.context.tobytes())]
    )
    positions = {name: getattr(runs, name) for name in _POSITION_COLUMNS}
    return _build_step_batch(
        keys,
        runs.owner,
        **positions,
        repeated=runs.repeated,
        context=context.cast(pa.binary()),
    )


def _find_candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return, per document, the positions (``places``) of runs whose sort key may be duplicated."""

    def hash_sort_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if run_blocks := list(find_runs(*flatten_texts(batch["text"]), window)):
                text_indices, *positions, hashes = map(np.concatenate, zip(*run_blocks))
                # Salt duplicate keys within the batch, leaving one unsalted to match runs from other batches.
                order = np.argsort(hashes, kind="stable")
                counts = np.unique(hashes, return_counts=True)[1]
                hash_indices, salts = expand_counts(counts)
                salted = (hashes[order] ^ mix64(salts.astype(np.uint64))).view(np.int64)
                keys = batch.select(DOCUMENT_KEY).take(text_indices[order]).columns
                columns = [
                    *keys,
                    *(column[order] for column in positions),
                    salted,
                    counts[hash_indices] > 1,
                ]
                yield pa.record_batch(
                    columns, [*DOCUMENT_KEY, *_POSITION_COLUMNS, "lead", "is_shared"]
                )

    schema = f"{DOCUMENT_KEY_SCHEMA}, origin long, first long, last long, lead long, is_shared boolean"
    return (
        docs.select(*document_key(), text_or_empty().alias("text"))
        .mapInArrow(hash_sort_keys, schema)
        .withColumn("n_runs", F.count("*").over(Window.partitionBy("lead")))
        .where("is_shared OR n_runs > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct(*_POSITION_COLUMNS)).alias("places"))
    )


def _extract_runs(
    candidate_docs: DataFrame, window: int, bucket_runs: int
) -> DataFrame:
    """Run the first sort step: extract runs from their texts and deduplicate them locally."""
    padding = compute_max_stride(window)

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_texts(batch["text"])
            data = np.pad(data, padding)
            positions = [
                pc.list_parent_indices(batch["places"]),
                *batch["places"].flatten().flatten(),
            ]
            for start in range(0, len(positions[0]), bucket_runs):
                text_indices, origin, first, last = (
                    column.slice(start, bucket_runs).to_numpy() for column in positions
                )
                context = read_contexts(
                    data, padding + offsets[text_indices] + origin, first, last, window
                )
                repeated = np.zeros(len(text_indices), bool)
                group = np.zeros_like(text_indices)
                bucket = Bucket(
                    Runs(text_indices, origin, first, last, repeated, group, context),
                    window,
                )
                yield from (
                    _build_span_batch(bucket, batch),
                    _build_run_batch(bucket, batch),
                )

    return candidate_docs.mapInArrow(extract_partition, from_arrow_schema(_STEP_SCHEMA))


def _sort_runs(
    runs: DataFrame, n_runs: int, window: int, bucket_runs: int
) -> DataFrame:
    """Run a subsequent sort step, resolving all runs except those at bucket boundaries."""
    n_buckets = math.ceil(n_runs / bucket_runs)

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, bucket_runs):
            (batch,) = chunk.combine_chunks().to_batches()
            rows = np.arange(batch.num_rows)
            run_fields = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_POSITION_COLUMNS, "repeated")
            )
            context = flatten_texts(batch["context"])[0].reshape(len(rows), -1)
            bucket = Bucket(
                Runs(rows, *run_fields, np.zeros_like(rows), context), window
            )
            if n_buckets > 1:
                edges = bucket.detach_edges()
                edges.split(_EDGE_PARTS)
                yield from (
                    _build_span_batch(edges, batch),
                    _build_run_batch(edges, batch),
                )
            bucket.resolve()
            yield _build_span_batch(bucket, batch)

    stride = F.length("context") - window + 1
    sort_key = F.substring("context", stride, window - stride + 1)
    n_partitions = min(
        n_buckets, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = runs.select(
        *DOCUMENT_KEY, *_POSITION_COLUMNS, "repeated", "context"
    ).repartitionByRange(n_partitions, sort_key, F.xxhash64(*DOCUMENT_KEY, "origin"))
    # Spark's sort can spill to disk, so a partition of any size can be split into buckets that fit in memory.
    return partitioned.sortWithinPartitions(sort_key).mapInArrow(
        sort_partition, from_arrow_schema(_STEP_SCHEMA)
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, bucket_runs: int, scratch_dir: Folder
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    candidates = store(_find_candidate_runs(docs, window), scratch_dir)
    steps = [
        store(
            _extract_runs(join_texts(docs, candidates), window, bucket_runs),
            scratch_dir,
        )
    ]
    while n_runs := (runs := steps[-1].where("origin IS NOT NULL")).count():
        steps.append(store(_sort_runs(runs, n_runs, window, bucket_runs), scratch_dir))
    spans = union_all(steps).where("start IS NOT NULL")
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*_SPAN_COLUMNS)).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    @F.arrow_udf("kept binary, removed_spans array<struct<start: long, stop: long>>")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        span_columns = [
            pc.list_parent_indices(span_lists),
            *span_lists.flatten().flatten(),
        ]
        rows, starts, stops = merge_spans(
            *(column.to_numpy() for column in span_columns)
        )
        bounds = np.searchsorted(rows, np.arange(len(contents) + 1))
        retained = []
        for value, low, high in zip(contents, bounds, bounds[1:]):
            data, gaps = value.as_py(), zip(
                [0, *stops[low:high]], [*starts[low:high], None]
            )
            retained.append(
                b"".join(data[start:stop] for start, stop in gaps)
                if low < high
                else None
            )
        merged = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays([starts, stops], _SPAN_COLUMNS)
        )
        return pa.StructArray.from_arrays(
            [pa.array(retained, pa.binary()), merged], ["kept", "removed_spans"]
        )

    # Pass null for texts without duplicates to avoid serializing them to Python.
    result = remove_spans_udf(F.when(spans.isNotNull(), content), spans)
    retained = F.coalesce(result["kept"], content)
    return F.struct(
        F.length(content).cast("long").alias("n_bytes"),
        retained.alias("kept"),
        result["removed_spans"].alias("removed_spans"),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_runs: int = 16_384
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, within or across texts, even if they overlap. Matches never span text boundaries.
    Adds ``n_bytes``, ``n_removed``, the half-open ``removed_spans`` and the ``kept`` bytes, and rebuilds ``text``
    from those bytes, replacing partial characters with U+FFFD. ``bucket_runs`` sets how many runs a task holds in
    memory at a time and does not affect the result.

    Null texts are treated as empty. IDs do not affect matching, so duplicate rows match each other. Other columns
    are preserved, and empty input returns an empty result.
    """
    if min_bytes < 1 or bucket_runs < 16:
        raise ValueError(
            "a repeat has at least one byte, and a bucket at least 16 runs"
        )
    with scratch_space(docs.sparkSession, "suffixes") as scratch_dir:
        duplicates = store(
            _find_repeated_spans(docs, min_bytes, bucket_runs, scratch_dir)
        )
    deduped = join_document_results(
        docs,
        duplicates,
        lambda result: _remove_spans(text_or_empty().cast("binary"), result["spans"]),
    )
    return deduped.withColumns(
        {
            "n_removed": F.col("n_bytes") - F.length("kept"),
            "text": F.make_valid_utf8(F.col("kept").cast("string")),
        }
    )
