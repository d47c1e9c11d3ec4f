"""Jobs that ingest archives into the bronze table, and compact and rebalance it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.frames import narrow_scan, has_same_rows
from grantlake.core.partitioning import even_out
from grantlake.core.ranking import first_per_group
from grantlake.core.scratch import materialize, scratch_space
from grantlake.functions import rules
from grantlake.functions.paths import to_local_path
from grantlake.operators.documents import RULE_FIELDS, parse_documents
from grantlake.operators.profiling import file_number
from grantlake.sources.archives import unpack
from grantlake.storage.lake import Draft, Lake
from grantlake.storage.tables import RAW_DATA, UNPACK_QUARANTINE

#: Global temporary views registered by :func:`probe_archives`.
UNPACKED_VIEW = "unpacked_members"
PROBED_VIEW = "parsed_members"

_COMPACTED_SCHEMA = f"{RAW_DATA.schema}, n_copies bigint"


def _draft_members(lake: Lake, members: DataFrame) -> Draft:
    df = members.select("file_path", "filename", "xml_value", "error")
    return lake.draft_split(
        df, {RAW_DATA: F.isnull("error"), UNPACK_QUARANTINE: F.isnotnull("error")}
    )


def draft_load(lake: Lake, archives: DataFrame, n_files: int | None = None) -> Draft:
    """Unpack the archives and stage their members for the bronze and quarantine tables.

    A single task unpacks each archive, so the members are repartitioned: evenly into ``n_files`` files if
    given, otherwise into files of the session's advisory partition size.
    """
    return _draft_members(lake, even_out(unpack(archives), n_files))


def ingest(
    lake: Lake,
    archives: DataFrame,
    n_files: int | None = 10,
    load_id: str | None = None,
) -> None:
    """Append all archive members to bronze, quarantining archive errors and undecodable members.

    The append is idempotent when a ``load_id`` is given.
    """
    draft_load(lake, archives, n_files).append(load_id)


def ingest_missing(
    lake: Lake,
    archives: DataFrame,
    load_id: str | None = None,
    keep_namesakes: bool = False,
) -> DataFrame:
    """Append only the members not yet in bronze or its quarantine, and return this load's bronze rows.

    Members are keyed by archive and filename, so this can resume any partial load, even one written by another
    program. If an archive has duplicate filenames, only the last member is kept, as in ``tar``, unless
    ``keep_namesakes`` is set. Existing members are filtered out first, so a rerun has no XML to sort.
    """
    join_keys = ["file_path", "filename", "problem"]
    members = unpack(archives).selectExpr("*", "coalesce(error, '') AS problem")
    loaded = lake.read(RAW_DATA).selectExpr("file_path", "filename", "'' AS problem")
    quarantined = lake.read(UNPACK_QUARANTINE).selectExpr(
        "file_path", "filename", "error AS problem"
    )
    archive_paths = archives.select(to_local_path("path").alias("file_path"))
    with scratch_space(lake.spark, "resume") as scratch:
        existing_keys = narrow_scan(
            loaded.unionByName(quarantined), archive_paths, "file_path"
        ).distinct()
        missing = members.join(
            materialize(existing_keys, scratch), join_keys, "left_anti"
        )
        to_append = (
            even_out(missing)
            if keep_namesakes
            else first_per_group(missing, join_keys, [F.desc("position")])
        )
        draft = _draft_members(lake, to_append)
    draft.append(load_id)
    return draft.read(RAW_DATA)


def compact(lake: Lake, n_files: int | None = 10) -> DataFrame:
    """Deduplicate bronze and rewrite it as ``n_files`` evenly sized files, or files of the advisory size if None.

    The new files replace the table only after being reconciled against the original rows. Returns the rows
    read back from those files, each with its original count (``n_copies``) and its file number (``file_no``).
    """
    original = lake.read(RAW_DATA)
    deduplicated = original.groupBy(*original.columns).agg(
        F.count("*").alias("n_copies")
    )
    # The groupBy already distributes rows evenly, so only an explicit file count needs another shuffle.
    balanced = deduplicated if n_files is None else even_out(deduplicated, n_files)
    draft = lake.draft(RAW_DATA, balanced.sortWithinPartitions("file_path"))
    is_complete = has_same_rows(
        original, draft.read(RAW_DATA, _COMPACTED_SCHEMA), F.col("n_copies")
    )
    draft.require(is_complete, "compaction changed the rows")
    draft.replace_as_rewritten()
    return draft.read(RAW_DATA, _COMPACTED_SCHEMA).withColumn("file_no", file_number())


def rebalance(lake: Lake, n_files: int | None = None) -> None:
    """Rewrite all bronze rows into evenly sized files so that large archives do not skew the parsing jobs.

    Defaults to one file per current read partition, and at least one per core.
    """
    original = lake.read(RAW_DATA)
    n_files = n_files or max(
        original.rdd.getNumPartitions(), lake.spark.sparkContext.defaultParallelism
    )
    draft = lake.draft(
        RAW_DATA, even_out(original, n_files).sortWithinPartitions("file_path")
    )
    draft.require_row_count(original.count())
    draft.replace_as_rewritten()


def probe_archives(archives: DataFrame) -> DataFrame:
    """Parse archives without ingesting them, and flag documents with an English abstract and a French title.

    The unpacked and parsed members are registered as global temporary views, so any session can query them.
    """
    members = even_out(
        unpack(archives).filter("error IS NULL").drop("error", "position")
    )
    members.createOrReplaceGlobalTempView(UNPACKED_VIEW)
    parsed = parse_documents(members, *RULE_FIELDS).withColumn(
        "is_data_quality", rules.is_data_quality()
    )
    parsed.createOrReplaceGlobalTempView(PROBED_VIEW)
    return parsed.select(
        "file_path",
        "filename",
        "is_well_formed",
        F.zeroifnull(F.array_size("titles")).alias("n_titles"),
        F.zeroifnull(F.array_size("abstract_langs")).alias("n_abstracts"),
        "grant_date",
        "is_data_quality",
    )
