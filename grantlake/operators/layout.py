"""Infer the layout of the delivered XML: element and attribute paths, their frequencies and schema drift."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantlake.core.scratch import materialize
from grantlake.functions import xml
from grantlake.functions.paths import delivery_week

#: Value types from narrowest to widest; each accepts all values of the preceding types.
VALUE_TYPES = ("none", "long", "double", "string")
_NONE, _LONG, _DOUBLE, _STRING = range(len(VALUE_TYPES))
_NUMBER = re.compile(r"(?P<long>-?[0-9]{1,18})|-?[0-9]+(?:[.][0-9]+)?")

# An archive member is frequent if it accounts for more than 1/N of the rows, so at most N can be frequent.
_MAX_FREQUENT_MEMBERS = 100_000


def value_type(value: str) -> int:
    """Return the index of the narrowest type in ``VALUE_TYPES`` that accepts the value."""
    value = value.strip(xml.XML_SPACE)
    if not value:
        return _NONE
    match = _NUMBER.fullmatch(value)
    return _STRING if match is None else _LONG if match["long"] else _DOUBLE


def own_text(element: Element) -> str:
    """Return an element's direct text content, excluding text inside its children."""
    text = element.text or ""
    return (
        text + "".join([child.tail or "" for child in element])
        if len(element)
        else text
    )


def elements_by_path(root: Element) -> list[tuple[str, Element, bool]]:
    """List every element with its path and whether an earlier sibling has the same name."""
    elements = [(f"/{root.tag}", root, False)]
    for path, parent, _ in elements:
        if len(parent):
            seen = set()
            for child in parent:
                elements.append((f"{path}/{child.tag}", child, child.tag in seen))
                seen.add(child.tag)
    return elements


def _paths(root: Element) -> list[tuple[str, bool]]:
    """List the document's distinct paths and whether each one repeats under a single parent."""
    repeats: dict[str, bool] = {}
    for path, element, is_repeat in elements_by_path(root):
        repeats[path] = is_repeat or repeats.get(path, False)
        for name in element.keys():
            repeats[f"{path}/@{name}"] = False
    return list(repeats.items())


def _batch_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate XML path statistics, so each path is sent to the JVM once per batch instead of per row."""
    for batch in batches:
        row_counts, widest_types, repeated_paths = Counter(), {}, set()
        for text, n_copies in Counter(batch[0].drop_null().to_pylist()).items():
            root, seen = xml.root_of(text), set()
            for path, element, is_repeat in (
                () if root is None else elements_by_path(root)
            ):
                seen.add(path)
                if is_repeat:
                    repeated_paths.add(path)
                if (current_type := widest_types.get(path, _NONE)) != _STRING:
                    widest_types[path] = max(
                        current_type, value_type(own_text(element))
                    )
                for name, value in element.items():
                    seen.add(attribute_path := f"{path}/@{name}")
                    if (
                        current_type := widest_types.get(attribute_path, _NONE)
                    ) != _STRING:
                        widest_types[attribute_path] = max(
                            current_type, value_type(value)
                        )
            row_counts.update(seen if n_copies == 1 else dict.fromkeys(seen, n_copies))
        if rows := [
            (path, n, path in repeated_paths, widest_types[path])
            for path, n in row_counts.items()
        ]:
            yield pa.record_batch(
                list(zip(*rows)), ["xml_path", "n_rows", "repeats", "type_no"]
            )


def _explode_paths(bronze: DataFrame) -> DataFrame:
    """Explode each well-formed row into one row per distinct ``xml_path``, dropping the XML."""
    paths_field = xml.XmlField(
        DataType.fromDDL("array<struct<xml_path: string, repeats: boolean>>"), _paths
    )
    parsed = xml.with_parsed_xml(bronze, "paths", "xml_value", paths_field)
    return parsed.select("*", F.inline("paths")).drop("xml_value", "paths")


def _filter_root_paths(paths: DataFrame) -> DataFrame:
    """Keep only root paths. Each document has exactly one, so their counts sum to the document count."""
    return paths.filter("xml_path NOT LIKE '/%/%'")


def infer_layout(bronze: DataFrame) -> DataFrame:
    """Return every element and attribute path with its row count, array flag and inferred value type."""
    return (
        bronze.select(F.col("xml_value").cast("binary"))
        .mapInArrow(
            _batch_layouts,
            "xml_path string, n_rows bigint, repeats boolean, type_no bigint",
        )
        .groupBy("xml_path")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.bool_or("repeats").alias("is_array"),
            F.get(F.lit(list(VALUE_TYPES)), F.max("type_no").cast("int")).alias(
                "value_type"
            ),
        )
    )


def _sample_rows(
    bronze: DataFrame, fraction: float, min_rows: int, seed: int
) -> DataFrame:
    """Return a deduplicated sample, where ``n_drawn`` is the number of sampled copies of each row.

    Sampling hashes the row content, so it is stable across file rewrites. Copies of an infrequent row are kept
    or dropped together. Frequent rows are downsampled proportionally so that one hash cannot skew the estimates.
    """
    n_rows = bronze.count()
    rate = min(1.0, max(fraction, min_rows / max(n_rows, 1)))
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "file_path", "filename", "xml_value"), 11
        )
        / 2**53
    )
    hashed = bronze.select(
        "xml_value",
        F.xxhash64("file_path", "filename").alias("member"),
        uniform.alias("draw"),
    )
    draw = F.col("draw")
    n_copies = F.col("count")
    is_frequent = F.col("is_frequent")
    frequent_members = (
        hashed.groupBy("member")
        .count()
        .filter(n_copies > max(1, n_rows // _MAX_FREQUENT_MEMBERS))
        .select("member", F.lit(True).alias("is_frequent"))
    )
    return (
        hashed.join(F.broadcast(frequent_members), "member", "left")
        .filter(is_frequent | (draw < rate))
        .groupBy("xml_value", "draw", "is_frequent")
        .count()
        .select(
            "xml_value",
            F.when(is_frequent, F.ceil(n_copies * rate - draw))
            .otherwise(n_copies)
            .alias("n_drawn"),
        )
        .filter("n_drawn > 0")
    )


def sample_layout(
    bronze: DataFrame, fraction: float = 0.1, min_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of documents with each path from a deterministic sample of about ``min_rows`` or more."""
    paths = materialize(
        _explode_paths(_sample_rows(bronze, fraction, min_rows, seed))
        .groupBy("xml_path")
        .agg(F.sum("n_drawn").alias("n_rows"), F.bool_or("repeats").alias("is_array"))
    )
    n_documents = _filter_root_paths(paths).agg(F.sum("n_rows")).scalar()
    return paths.select(
        "xml_path", (F.col("n_rows") / n_documents).alias("approx_share"), "is_array"
    )


def layout_drift(bronze: DataFrame) -> DataFrame:
    """Return each path's first and last delivery week and its drift: stable, added, dropped or transient."""
    dated = bronze.withColumn("week", delivery_week("file_path")).filter(
        "week IS NOT NULL"
    )
    weekly_counts = materialize(
        _explode_paths(dated).groupBy("xml_path", "week").count()
    )
    # One row per six-digit week: small enough for an unpartitioned window and a broadcast join.
    weekly_totals = (
        _filter_root_paths(weekly_counts).groupBy("week").agg(F.sum("count").alias("n"))
    )
    totals_before, totals_after = (
        weekly_totals.select(
            "week", F.sum("n").over(Window.orderBy(order)) - F.col("n")
        )
        for order in (F.asc("week"), F.desc("week"))
    )
    week_ranges = weekly_counts.groupBy("xml_path").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").alias("n_weeks"),
        F.sum("count").alias("n_rows"),
    )
    is_added = F.col("n_rows_before") > 0
    is_dropped = F.col("n_rows_after") > 0
    drift = (
        F.when(is_added & is_dropped, "transient")
        .when(is_added, "added")
        .when(is_dropped, "dropped")
    )
    return (
        week_ranges.join(
            F.broadcast(totals_before.toDF("first_week", "n_rows_before")), "first_week"
        )
        .join(F.broadcast(totals_after.toDF("last_week", "n_rows_after")), "last_week")
        .select(
            *week_ranges.columns,
            "n_rows_before",
            "n_rows_after",
            drift.otherwise("stable").alias("drift"),
        )
    )
