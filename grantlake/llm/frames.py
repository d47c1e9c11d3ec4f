"""DataFrame helpers shared by the corpus operators.

The operators mark their Arrow UDFs as nondeterministic. The UDFs are deterministic, but the flag prevents Catalyst
from duplicating them into every filter on their results.
"""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.core.folders import Folder
from grantlake.core.partitioning import KeySkew
from grantlake.core.scratch import materialize
from grantlake.session import default_settings

#: The key columns that identify a document in narrow tables, and their schema.
DOCUMENT_KEY = ["doc_id", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"

# Number of 64-bit rows in the bitmap that prefilters documents. This caps the broadcast size.
_BITMAP_SIZE = 1 << 20
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never reread once a table is materialized, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with U+FFFD replacing invalid UTF-8, which Spark tolerates but Python rejects."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` expressions. The hash only needs to distinguish texts with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Catalyst may inline a projected column into the lambda of an array function, recomputing it for every element.
    Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so Catalyst cannot inline it into downstream filters, as it would a plain projection."""
    return F.explode(F.array(value))


def index_range(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(rows, "fields")
    packed = rows.withColumn(name, evaluate_once(fields))
    return packed.withColumns(
        {field: packed[name][field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters ``docs`` or modifies their text, and return exactly the input columns.

    Columns other than ``text`` are packed into a struct, so output columns of the same name cannot overwrite them.
    """
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    result = transform(
        docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("packed"))
    )
    return result.select(
        *(
            "text" if name == "text" else F.col("packed")[name].alias(name)
            for name in docs.columns
        )
    )


def _detect_document_skew(docs: DataFrame) -> KeySkew | None:
    """Detect document keys too frequent for one task. The ids alone usually rule out skew without reading text."""
    if KeySkew(docs, "doc_id").is_even:
        return None
    skew = KeySkew(docs.select(*document_key()), *DOCUMENT_KEY)
    return None if skew.is_even else skew


def _join_by_document(
    docs: DataFrame, lookup: DataFrame, struct_col: str, how: str, skew: KeySkew | None
) -> DataFrame:
    """Join ``docs`` to ``lookup`` on ``DOCUMENT_KEY``, packing the lookup columns into ``struct_col``."""
    doc_id, text_hash = document_key()
    keys_match = doc_id.eqNullSafe(F.col(struct_col)["doc_id"]) & (
        text_hash == F.col(struct_col)["text_hash"]
    )
    packed = F.struct("*").alias(struct_col)
    if skew is None:
        return docs.join(lookup.select(packed), keys_match, how)
    # Duplicate rows differ only in their source partition, so use the partition id as the salt.
    salt_col = unique_column_name(docs, "salt")
    replica_col = unique_column_name(docs, "copy")
    salted = docs.withColumn(
        salt_col, F.pmod(F.spark_partition_id(), skew.n_parts(doc_id, text_hash))
    )
    replicated = lookup.select(
        packed, F.explode(index_range(skew.n_parts(*DOCUMENT_KEY))).alias(replica_col)
    )
    return salted.join(
        replicated, keys_match & (F.col(salt_col) == F.col(replica_col)), how
    ).drop(salt_col, replica_col)


def anti_join_documents(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``DOCUMENT_KEY`` is in ``lookup``."""
    struct_col = unique_column_name(docs, "unwanted")
    return _join_by_document(
        docs,
        lookup.select(*DOCUMENT_KEY),
        struct_col,
        "left_anti",
        _detect_document_skew(docs),
    )


def semi_join_documents(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``DOCUMENT_KEY`` is in ``lookup``."""
    struct_col = unique_column_name(docs, "wanted")
    return _join_by_document(
        docs,
        lookup.select(*DOCUMENT_KEY),
        struct_col,
        "left_semi",
        _detect_document_skew(docs),
    )


def join_texts(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``text`` to ``lookup`` by an inner join on ``DOCUMENT_KEY``, returning one row per match in ``docs``.

    A fixed-size bitmap filters out most unmatched texts before the shuffle. False positives only add shuffle volume.
    """
    key_hash = F.xxhash64(*DOCUMENT_KEY)
    bitmap_row = F.pmod(F.shiftright(key_hash, 6), _BITMAP_SIZE).alias("bitmap_row")
    bit = key_hash.bitwiseAND(63).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
        "bits"
    )
    candidates = (
        docs.select(*document_key(), text_or_empty().alias("text"))
        .select("*", bitmap_row)
        .join(F.broadcast(lookup.groupBy(bitmap_row).agg(bits)), "bitmap_row")
        .filter(F.getbit("bits", bit) == 1)
        .select("doc_id", "text")
    )
    return _join_by_document(
        candidates, lookup, "wanted", "inner", _detect_document_skew(docs)
    ).select("wanted.*", "text")


def join_document_results(
    docs: DataFrame, results: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the fields of the struct returned by ``derive_fields``.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. ``derive_fields`` receives it as a struct, or null if
    there is no match. Duplicates do not skew the join: copies of a text have different keys, and hot keys are salted.
    """
    struct_col = unique_column_name(docs, "finding")
    joined = _join_by_document(
        docs, results, struct_col, "left", _detect_document_skew(docs)
    )
    return with_struct_fields(joined, derive_fields(F.col(struct_col))).drop(struct_col)


def store(rows: DataFrame, within: Folder | None = None) -> DataFrame:
    """Materialize ``rows`` as a table in the shared checkpoint directory, so it survives executor loss."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        return materialize(rows, within)


class _PickleByValue:
    """Pickles a value together with its class definitions, as Spark does for task closures."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
