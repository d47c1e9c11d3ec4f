"""Search index sink that publishes through a Spark connector or as newline-delimited JSON bulk files.

Each action in a bulk file has a header line with the action type and index, followed by a document line (except
for ``delete``). Both lines are written as a single value, so they are never split across partitions or files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantlake.core.folders import Folder, VersionedFolder, WorkFolder
from grantlake.core.ranking import first_per_group
from grantlake.errors import LakeError

#: The sink that writes bulk files without connecting to a server.
BULK_FILES = "bulk"
#: The format name of the Elasticsearch connector, whose JAR must be on the classpath.
ELASTICSEARCH = "org.elasticsearch.spark.sql"

_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")
# Schema of an indexed document.
_FIELDS = {"abstract": "string", "title": "string", "publication_year": "int"}
# Record delimiter. JSON ignores the space, which lets Spark split the files at action boundaries on read.
_END_OF_ACTION = " \n"
# Empty marker directory indicating that a published version has document IDs.
_WITH_IDS = "_with_ids"


@dataclass(frozen=True)
class SearchIndex:
    """Search index configuration. The connection settings apply to any ``sink`` other than bulk files.

    ``folder`` stores the bulk files and, for every sink, the publish history and change log.
    """

    name: str = "patents"
    sink: str = BULK_FILES
    folder: str | None = None
    nodes: str = "localhost"
    port: int = 9200
    wan_only: bool = True
    #: Each bulk file is sent as one request, so it must stay under the server's request size limit.
    actions_per_file: int = 20_000

    def files(self, spark: SparkSession) -> Folder:
        """Return the folder containing the index's bulk files."""
        if self.folder is None:
            raise LakeError(f"index {self.name} has no folder for bulk files")
        return Folder(spark, self.folder) / self.name


def _write_bulk(actions: DataFrame, index: SearchIndex, path: str) -> None:
    metadata = F.struct(
        F.lit(index.name).alias("_index"), F.col("filename").alias("_id")
    )
    header = F.to_json(F.create_map("action", metadata), {"ignoreNullFields": "true"})
    document = F.struct(*_FIELDS)
    json_options = {"ignoreNullFields": "false"}
    source = F.when(
        F.col("action") == "update",
        F.to_json(F.struct(document.alias("doc")), json_options),
    )
    source = source.when(F.col("action") != "delete", F.to_json(document, json_options))
    writer = actions.select(F.concat_ws("\n", header, source)).write
    writer.option("maxRecordsPerFile", index.actions_per_file).text(
        path, lineSep=_END_OF_ACTION
    )


def _read_bulk(folder: Folder) -> DataFrame:
    """Recursively read bulk files, returning ``location``, ``action``, ``filename`` and the search fields."""
    fields_ddl = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    header = F.from_json(F.get("lines", 0), "map<string, struct<_id string>>")
    source = F.from_json(F.get("lines", 1), f"{fields_ddl}, doc struct<{fields_ddl}>")
    return (
        folder.spark.read.text(
            folder.path, lineSep=_END_OF_ACTION, recursiveFileLookup=True
        )
        .select(
            F.col("_metadata.file_path").alias("location"),
            F.split("value", "\n").alias("lines"),
        )
        .select(
            "location",
            F.explode(header).alias("action", "address"),
            source.alias("source"),
        )
        .select(
            "location",
            "action",
            F.col("address._id").alias("filename"),
            *(
                F.coalesce(f"source.{name}", f"source.doc.{name}").alias(name)
                for name in _FIELDS
            ),
        )
    )


def _send(
    documents: DataFrame, index: SearchIndex, mode: str, operation: str = "index"
) -> None:
    if index.sink.lower() in _FILE_FORMATS:
        raise LakeError(
            f"{index.sink} is no search connector, and would write to a folder named {index.name}"
        )
    options = {
        "es.nodes": index.nodes,
        "es.port": index.port,
        "es.nodes.wan.only": index.wan_only,
    }
    if "filename" in documents.columns:
        options |= {
            "es.mapping.id": "filename",
            "es.mapping.exclude": "filename",
            "es.write.operation": operation,
        }
    documents.write.save(index.name, format=index.sink, mode=mode, **options)


def publish(documents: DataFrame, index: SearchIndex) -> int:
    """Overwrite the index with ``documents`` and return their count. ``filename``, if present, is the document ID.

    Bulk files are published atomically as a new version.
    """
    spark = documents.sparkSession
    include_ids = "filename" in documents.columns
    observation = Observation()

    def write_version(path: str) -> None:
        if index.sink == BULK_FILES:
            id_col = F.col("filename") if include_ids else F.lit(None).cast("string")
            actions = documents.withColumns(
                {"action": F.lit("index"), "filename": id_col}
            )
            _write_bulk(
                actions.observe(observation, F.count("*").alias("n")), index, path
            )
        Folder(spark, f"{path}/{_WITH_IDS}" if include_ids else path).create()

    if index.sink != BULK_FILES:
        _send(documents, index, "overwrite")
    if index.sink == BULK_FILES or index.folder:
        VersionedFolder(index.files(spark)).publish(write_version)
    # Connectors that write through RDDs do not report observed metrics.
    return observation.get["n"] if index.sink == BULK_FILES else documents.count()


def has_ids(spark: SparkSession, index: SearchIndex) -> bool | None:
    """Return whether the last :func:`publish` included document IDs, or None if nothing has been published."""
    version = VersionedFolder(index.files(spark)).current()
    return version and (version / _WITH_IDS).exists()


def _read_published_actions(spark: SparkSession, index: SearchIndex) -> DataFrame:
    version = VersionedFolder(index.files(spark)).current()
    if version is None or index.sink != BULK_FILES:
        raise LakeError(
            f"nothing has been published to index {index.name} as bulk files"
        )
    return _read_bulk(version)


def read_published(spark: SparkSession, index: SearchIndex) -> DataFrame:
    """Read the documents from the bulk files written by the last :func:`publish`."""
    return _read_published_actions(spark, index).drop("location", "action", "filename")


def read_index(spark: SparkSession, index: SearchIndex) -> DataFrame:
    """Return the current index contents by replaying all changes over the published bulk files. Requires IDs."""
    if not has_ids(spark, index):
        raise LakeError(f"index {index.name} has not been published with ids")
    return ChangeFeed.after_publishing(spark, index).replay(
        _read_published_actions(spark, index)
    )


class ChangeFeed:
    """Numbered batches of bulk files containing document-level changes, with the filename as document ID."""

    def __init__(self, spark: SparkSession, index: SearchIndex, name: str) -> None:
        self._index = index
        self._folder = index.files(spark) / name

    @classmethod
    def after_publishing(cls, spark: SparkSession, index: SearchIndex) -> "ChangeFeed":
        """Return the feed of changes since the last :func:`publish`. Raises if it was published without IDs."""
        if has_ids(spark, index) is False:
            raise LakeError(
                f"index {index.name} has no ids that a change could address; publish it by filename"
            )
        return cls(
            spark, index, f"sync/v{VersionedFolder(index.files(spark)).number()}"
        )

    def next_batch_no(self) -> int:
        """Return the highest committed batch number plus one, or 0 if the feed is empty."""
        return 1 + max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=-1
        )

    def write(self, actions: DataFrame, batch_no: int) -> None:
        """Write a batch of ``action``, ``filename`` and search field rows. No-op if the batch already exists.

        With a connector, actions are sent before the batch is committed. Resending them after a failure is idempotent.
        """
        if self._batch(batch_no).exists():
            return
        staging_folder = WorkFolder(self._folder / "_drafts", "batch")
        _write_bulk(actions, self._index, staging_folder.path)
        if self._index.sink != BULK_FILES:
            staged_actions = _read_bulk(staging_folder)
            is_deletion = F.col("action") == "delete"
            _send(
                staged_actions.filter(~is_deletion).select("filename", *_FIELDS),
                self._index,
                "append",
            )
            _send(
                staged_actions.filter(is_deletion).select("filename"),
                self._index,
                "append",
                "delete",
            )
        staging_folder.move_to(self._batch(batch_no))

    def read(self, batch_no: int) -> DataFrame:
        """Read the actions of a single batch."""
        return _read_bulk(self._batch(batch_no)).drop("location")

    def replay(self, published_actions: DataFrame | None = None) -> DataFrame:
        """Return the index contents after applying all batches in order to ``published_actions`` or an empty index."""
        self._folder.create()
        actions = _read_bulk(self._folder)
        actions = (
            actions
            if published_actions is None
            else actions.unionByName(published_actions)
        )
        latest_first = [
            F.desc_nulls_last(
                F.expr("try_cast(split_part(location, '/', -2) AS bigint)")
            )
        ]
        latest_actions = first_per_group(actions, ["filename"], latest_first)
        return latest_actions.filter("action <> 'delete'").drop("location", "action")

    def _batch(self, batch_no: int) -> Folder:
        return self._folder / f"{batch_no:012d}"
