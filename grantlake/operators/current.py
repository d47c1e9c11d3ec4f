"""Select the current version of each document.

Documents are keyed by filename and can reappear in later deliveries. The current version is the well-formed
row with the greatest ``file_path`` (the latest delivery), with ties within an archive broken by the greatest
XML text. Ties are rare, and shuffling all XML to break them would dominate a job's cost, so these functions
shuffle the XML only for members that are duplicated within an archive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.folders import Folder
from grantlake.core.frames import narrow_scan, union_all
from grantlake.core.ranking import first_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.text import english_abstract
from grantlake.operators.documents import well_formed_documents

# Number of 64-bit rows in the bitmap of duplicate archive members. Caps the broadcast size.
_BITMAP_ROWS = 1 << 21


def with_tie_breaker(bronze: DataFrame) -> DataFrame:
    """Add a ``tie_breaker`` column that orders versions of a document with the same ``file_path``.

    A scan of ``filename`` and ``file_path`` flags duplicate archive members in a fixed-size bitmap. The column
    holds the XML for flagged rows and is empty otherwise. A false positive only shuffles extra XML.
    """
    member_hash = F.xxhash64("filename", "file_path").alias("member")
    bitmap_row = F.pmod(F.shiftright("member", 6), _BITMAP_ROWS).alias("bitmap_row")
    duplicate_bitmap = (
        bronze.groupBy(member_hash)
        .count()
        .filter("count > 1")
        .groupBy(bitmap_row)
        .agg(F.expr("bit_or(shiftleft(1L, int(member & 63)))").alias("bits"))
    )
    return (
        bronze.select("*", member_hash)
        .select("*", bitmap_row)
        .join(F.broadcast(duplicate_bitmap), "bitmap_row", "left")
        .selectExpr(
            *bronze.columns,
            "IF(getbit(bits, int(member & 63)) = 1, xml_value, '') AS tie_breaker"
        )
    )


def current_documents(bronze: DataFrame, *fields: str) -> DataFrame:
    """Return ``filename``, ``file_path`` and the requested XML fields of each document's current version."""
    versions = well_formed_documents(with_tie_breaker(bronze), *fields)
    newest_first = [F.desc("file_path"), F.desc("tie_breaker")]
    return first_per_group(versions, ["filename"], newest_first).select(
        "filename", "file_path", *fields
    )


def get_latest_qualified(qualified: DataFrame) -> DataFrame:
    """Return the latest qualified row for each document, with its English ``abstract`` as a single string."""
    newest_first = [
        F.desc(name) for name in ("file_path", "title", "abstract", "publication_year")
    ]
    return first_per_group(
        qualified.withColumn("abstract", english_abstract()), ["filename"], newest_first
    )


def get_superseding_versions(
    incoming: DataFrame,
    existing: DataFrame,
    bronze: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame],
    work_dir: Folder | None = None,
) -> DataFrame:
    """Return the new current row for each document inserted or updated by an incremental load.

    ``incoming`` and ``existing`` have the same columns, including ``filename`` and ``file_path`` but not the
    XML. The added ``replaced`` struct holds the existing row, or null for a new document. The XML is needed
    only when the latest archive has conflicting rows: those members are re-read from ``bronze``, and
    ``derive_columns`` must add the columns of ``incoming`` to the well-formed ones.
    """
    version = F.struct(*incoming.columns)
    is_changed = ~version.eqNullSafe(F.col("replaced"))
    row_hash = F.xxhash64(F.to_json(version))
    # Bitwise NOT reverses the sort order, so these are the max and min row hashes within the latest archive.
    max_hash = F.max(F.struct("file_path", row_hash.alias("bits")))["bits"]
    min_hash = F.bitwise_not(
        F.max(F.struct("file_path", F.bitwise_not(row_hash).alias("bits")))["bits"]
    )
    latest = materialize(
        union_all([incoming, existing.withColumn("replaced", version)])
        .groupBy("filename")
        .agg(
            F.max_by(version, "file_path").alias("version"),
            F.first("replaced", ignorenulls=True).alias("replaced"),
            (max_hash != min_hash).alias("is_tied"),
        )
        .select("version.*", "replaced", "is_tied")
        .filter(F.col("is_tied") | is_changed),
        work_dir,
        split_by="is_tied",
    )
    unambiguous = latest.filter("NOT is_tied").drop("is_tied")
    tied = latest.filter("is_tied").select("filename", "file_path", "replaced")
    candidates = derive_columns(
        narrow_scan(bronze, tied, "file_path").join(tied, ["filename", "file_path"])
    )
    resolved = first_per_group(candidates, ["filename"], [F.desc("xml_value")]).select(
        *unambiguous.columns
    )
    return unambiguous.unionByName(resolved.filter(is_changed))
