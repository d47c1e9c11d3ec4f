"""Parquet or ORC tables stored under one root folder and registered in the Spark catalog.

All writes use the write-audit-publish pattern: rows are staged in a draft folder, optionally validated by the
job, and published by a rename. The file system must support atomic folder renames, and each table supports
only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlake.core.folders import Folder, VersionedFolder, WorkFolder
from grantlake.core.scratch import register_cleanup, create_scratch_folder
from grantlake.errors import AuditError, LakeError
from grantlake.storage import catalog
from grantlake.storage.settings import LakeSettings
from grantlake.storage.tables import Table

logger = logging.getLogger(__name__)

_SETTINGS_FILE = "settings.json"
_TARGET, _PARTITION = "target_table", "period"
# Subfolders of a table version: the name prefix for appended loads, and the name for rewritten rows.
_LOAD, _REWRITTEN = "load-", "rewritten"


def _partition_of(folder_name: str) -> str:
    return folder_name.rpartition("=")[2]


class Lake:
    """The tables under ``root``. Storage is the source of truth: reads bypass the catalog, and writes update it."""

    def __init__(
        self, spark: SparkSession, root: str, is_scratch: bool = False
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.settings = LakeSettings(
            **json.loads(self.root.read_text(_SETTINGS_FILE) or "{}")
        )
        self._owner = catalog.SCRATCH if is_scratch else self.root.path
        self._attached: dict[Table, tuple[Folder, str]] = {}
        self._prefix = ""
        if is_scratch and catalog.is_shared(spark):
            self._prefix = f"scratch_{uuid.uuid4().hex}_"
            register_cleanup(
                spark, lambda: catalog.drop_databases(spark, f"{self._prefix}*")
            )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        settings: LakeSettings,
        is_scratch: bool = False,
    ) -> "Lake":
        """Create a lake and persist its settings, or open an existing lake if its settings match."""
        folder = Folder(spark, root)
        if not folder.names():
            folder.write_text(_SETTINGS_FILE, json.dumps(asdict(settings)))
        lake = cls(spark, root, is_scratch)
        if lake.settings != settings:
            raise LakeError(f"{root} is in use, with {lake.settings}")
        return lake

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, settings: LakeSettings = LakeSettings()
    ) -> "Lake":
        """Create an empty lake in scratch space. In a shared catalog, it uses its own isolated databases."""
        return cls.create(
            spark, create_scratch_folder(spark, "lake").path, settings, is_scratch=True
        )

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer of this lake."""
        return self._prefix + self.settings.database(layer)

    def name(self, table: Table) -> str:
        """Return the qualified table name, which resolves in SQL once the table is written or registered."""
        return f"{self.database(table.database)}.{table.name}"

    def create_databases(self, *layers: str) -> None:
        """Create the database for each layer if it does not exist."""
        for layer in layers:
            catalog.create_database(
                self.spark, self.database(layer), (self.root / layer).path
            )

    def register(self, table: Table) -> None:
        """Register the table's current data in the catalog so it can be queried with SQL."""
        self.create_databases(table.database)
        location, table_format = self.files(table) or (
            self._current_version(table),
            self.settings.table_format,
        )
        catalog.register_external_table(
            self.spark,
            self.name(table),
            table.schema,
            location.path,
            table_format,
            self._owner,
        )

    def attach(
        self, table: Table, location: str, table_format: str = "parquet"
    ) -> None:
        """Attach external files as the read-only source for ``table`` until the table is replaced."""
        self._attached[table] = Folder(self.spark, location).qualified(), table_format

    def versions(self, table: Table) -> VersionedFolder:
        """Return the folder that holds the table's versions."""
        return VersionedFolder(self.root / table.database / table.name)

    def progress(self, job: str) -> Folder:
        """Return the job's checkpoint folder."""
        return self.root / "progress" / job

    def files(
        self, table: Table, version: int | None = None
    ) -> tuple[Folder, str] | None:
        """Return the table's path pattern and file format, or None if it was never written or attached."""
        pattern = self.versions(table).pattern(version)
        return (
            (pattern, self.settings.table_format)
            if pattern
            else self._attached.get(table)
        )

    def _is_attached(self, table: Table) -> bool:
        return table in self._attached and not self.versions(table).number()

    def _current_version(self, table: Table) -> Folder:
        if self._is_attached(table):
            raise LakeError(
                f"{table} is attached read-only; replace it with its own rows first"
            )
        versions = self.versions(table)
        return versions.current() or versions.publish(
            lambda path: Folder(self.spark, path).create()
        )

    def load_folder(self, table: Table, load_id: str) -> Folder:
        """Return the folder for an appended load. It exists only once the load has been published."""
        return self._current_version(table) / f"{_LOAD}{load_id}"

    def scan(
        self, folders: list[Folder], schema: str | None, table_format: str | None = None
    ) -> DataFrame:
        """Recursively read all files under ``folders``, using the lake's format by default."""
        paths = [folder.path for folder in folders]
        table_format = table_format or self.settings.table_format
        return self.spark.read.load(
            paths, table_format, schema, recursiveFileLookup=True
        )

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Return a snapshot of the current or given table version. Later writes do not affect the result."""
        source = self.files(table, version)
        return (
            self.scan([source[0]], table.schema, source[1])
            if source
            else self.scan([], table.schema)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Return the rows of one load that was appended to the table's current version."""
        return self.scan([self.load_folder(table, load_id)], table.schema)

    def partitions_of(self, documents_df: DataFrame) -> set[str]:
        """Return the distinct partition values derived from the filenames in ``documents_df``."""
        return {
            row[0]
            for row in documents_df.select(self.settings.partition())
            .distinct()
            .collect()
        }

    def appended_partitions(self, table: Table) -> set[str]:
        """Return the partitions appended to since the table was last replaced."""
        return set(
            map(
                _partition_of,
                self._current_version(table).glob(f"{_LOAD}*/{_PARTITION}=*"),
            )
        )

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions`` and prune the others. Attached tables and unpartitioned files are read in full."""
        if self._is_attached(table):
            return self.read(table)
        file_partition = F.regexp_extract(
            "_metadata.file_path", f"/{_PARTITION}=([^/]+)/[^/]+$", 1
        )
        return self.read(table).filter(file_partition.isin("", *sorted(partitions)))

    def read_stream(
        self, table: Table, files_per_batch: int | None = None, job: str | None = None
    ) -> DataFrame:
        """Stream the table's current rows and all later writes, skipping rewrites of existing rows.

        A restart may redeliver rows. Passing a ``job`` name prevents this by pinning the starting version; the
        stream then fails if the table has since been overwritten with different data.
        """
        versions = self.versions(table)
        self._current_version(table)
        start_version = (
            self.progress(job).pin("first-version", versions.number())
            if job
            else versions.number()
        )
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        all_versions_df = reader.load(
            f"{versions.folder.path}/v*", self.settings.table_format, table.schema
        )

        relative_path = F.substring_index(
            "_metadata.file_path", f"/{table.database}/{table.name}/", -1
        )
        is_initial = relative_path.rlike(
            f"^({'|'.join(versions.pieces(start_version))})/"
        )
        is_later_version = (
            F.regexp_extract(relative_path, "^v([0-9]+)/", 1).cast("int")
            > start_version
        )
        is_new = is_later_version & ~relative_path.contains(f"/{_REWRITTEN}/")
        if job:
            overwrite_error = F.raise_error(
                f"{table} was replaced, so {job} would take its rows twice; start it afresh"
            )
            is_new = F.when(
                is_new & ~relative_path.contains(f"/{_LOAD}"), overwrite_error
            ).otherwise(is_new)
        return all_versions_df.filter(is_initial | is_new)

    def _write(
        self,
        df: DataFrame,
        folder: Folder,
        tables: list[Table],
        partition_cols: dict[str, Column],
    ) -> None:
        df = df.withColumns(partition_cols)
        if _PARTITION in partition_cols:
            # Rebalance to keep every task from writing a small file to every partition.
            df = df.hint("rebalance", *partition_cols)
        bloom_filter_cols = [column for table in tables for column in table.lookups]
        options = {
            f"parquet.bloom.filter.enabled#{column}": True
            for column in bloom_filter_cols
        }
        options |= {
            "parquet.bloom.filter.adaptive.enabled": True,
            "orc.bloom.filter.columns": ",".join(bloom_filter_cols),
        }
        df.write.save(
            folder.path,
            self.settings.table_format,
            partitionBy=list(partition_cols),
            **options,
        )

    def draft(self, table: Table, df: DataFrame) -> "Draft":
        """Stage ``df`` for a table without publishing it."""
        folder = WorkFolder(self.root / "drafts", table.name)
        staging_folder = folder / f"{_TARGET}={table.name}"
        self._write(
            df,
            staging_folder,
            [table],
            {_PARTITION: self.settings.partition()} if table.is_partitioned else {},
        )
        return Draft(self, folder, {table: staging_folder})

    def draft_split(self, df: DataFrame, routes: dict[Table, Column]) -> "Draft":
        """Stage rows for several tables in one pass, routing each to the first table whose condition matches.

        Expensive rows, such as parsed XML, are computed once without caching. Each table exposes only the columns
        in its schema. A row that matches no condition fails the job.
        """
        route_exprs = [
            F.when(condition, table.name) for table, condition in routes.items()
        ]
        partition_cols = {
            _TARGET: F.coalesce(
                *route_exprs, F.raise_error("a row belongs to none of the tables")
            )
        }
        if partitioned_tables := [
            table.name for table in routes if table.is_partitioned
        ]:
            is_partitioned = partition_cols[_TARGET].isin(partitioned_tables)
            partition_cols[_PARTITION] = F.when(
                is_partitioned, self.settings.partition()
            ).otherwise("all")
        folder = WorkFolder(self.root / "drafts", "split")
        self._write(df, folder, list(routes), partition_cols)
        parts = {table: folder / f"{_TARGET}={table.name}" for table in routes}
        for staging_folder in parts.values():
            staging_folder.create()
        return Draft(self, folder, parts)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.draft(table, self._conform(table, df)).replace()

    def replace_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the rows that :meth:`read_partitions` returns with ``df``, leaving all other files unchanged."""
        versions = self.versions(table)
        current_path, *inherited_paths = versions.pieces(versions.number())
        partition_paths = [
            name
            for load_glob in ("", f"{_LOAD}*/")
            for name in versions.folder.glob(
                f"{current_path}/{load_glob}{_PARTITION}=*"
            )
        ]
        unchanged_paths = [
            name
            for name in partition_paths + inherited_paths
            if _partition_of(name) not in partitions
        ]
        self.draft(table, self._conform(table, df)).replace(carrying=unchanged_paths)

    def append(
        self, table: Table, df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Atomically append ``df`` to the table and read the load back.

        An existing ``load_id`` appends nothing. ``df`` is still evaluated so a replayed stream can update its state.
        """
        draft = self.draft(table, self._conform(table, df))
        draft.append(load_id)
        return draft.read(table)

    @staticmethod
    def _conform(table: Table, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(table.schema) if table.schema else df.schema
        if df.columns != schema.names:
            raise LakeError(f"{table} has the columns {schema.names}, not {df.columns}")
        return df if df.schema == schema else df.to(schema)


class Draft:
    """Staged rows that have been written but not yet published to their tables."""

    def __init__(
        self, lake: Lake, folder: WorkFolder, parts: dict[Table, Folder]
    ) -> None:
        self._lake = lake
        self._folder = folder
        self._parts = parts

    def read(self, table: Table, schema: str | None = None) -> DataFrame:
        """Return the rows written for ``table``, before or after they are published."""
        return self._lake.scan([self._parts[table]], schema or table.schema)

    def require_row_count(self, expected_count: int) -> None:
        """Discard the draft and raise ``AuditError`` unless its total row count equals ``expected_count``."""
        actual_count = self._lake.scan(
            list(self._parts.values()), next(iter(self._parts)).schema
        ).count()
        self.require(
            actual_count == expected_count,
            f"{expected_count} rows came in, but {actual_count} were written",
        )

    def require(self, condition: bool, message: str) -> None:
        """Discard the draft and raise ``AuditError`` if ``condition`` is false."""
        if not condition:
            self.discard()
            raise AuditError(f"{', '.join(map(str, self._parts))}: {message}")

    def discard(self) -> None:
        """Delete any staged data that has not been published."""
        self._folder.discard()

    def replace(self, carrying: Collection[str] = ()) -> None:
        """Publish the draft as a new version of each table, retaining the earlier versions' folders in ``carrying``."""
        for table, staging_folder in self._parts.items():
            self._parts[table] = self._lake.versions(table).adopt(
                staging_folder, carrying
            )
            self._lake.register(table)
            logger.info("replaced %s by %s", table, self._parts[table].path)
        self.discard()

    def replace_as_rewritten(self) -> None:
        """Publish the draft as a rewrite of existing data, such as a compaction, so streams do not reprocess it."""
        for table, staging_folder in self._parts.items():
            self._parts[table] = self._folder / table.name
            staging_folder.move_to(self._parts[table] / _REWRITTEN)
        self.replace()

    def append(self, load_id: str | None = None) -> None:
        """Append the draft to each table as a new load, skipping tables that already contain ``load_id``."""
        load_id = load_id or uuid.uuid4().hex
        for table, staging_folder in self._parts.items():
            load_folder = self._lake.load_folder(table, load_id)
            if not load_folder.exists():
                staging_folder.move_to(load_folder)
                logger.info("appended %s to %s", load_folder.path, table)
            self._parts[table] = load_folder
            self._lake.register(table)
        self.discard()
