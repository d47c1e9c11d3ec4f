"""Lake-wide maintenance jobs."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from grantlake.core.folders import Folder
from grantlake.core.frames import has_same_rows
from grantlake.errors import LakeError
from grantlake.jobs.silver import register_nested_view
from grantlake.storage.keyed import KeyedTable, change_log
from grantlake.storage.lake import Lake
from grantlake.storage.tables import NESTED_DOCUMENTS, Table, declared_tables


def _get_storage_table(table: Table) -> Table:
    return change_log(table) if table.keys else table


def adopt_tables(lake: Lake, sources: Mapping[Table, str]) -> None:
    """Copy the named catalog tables, which may have been written by another tool, into the lake's tables.

    The sources are not modified. Each copy is written in the lake's format and replaces the target table only after
    its rows are validated against the source, so reruns do not create duplicates.
    """
    for table, name in sources.items():
        source, schema = lake.spark.table(name), StructType.fromDDL(table.schema)
        if name.lower().split(".")[-2:] == lake.name(table).split("."):
            raise LakeError(
                f"the copy of {name} needs another name; create the lake with other databases"
            )
        if dict(source.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise LakeError(
                f"{name} does not have the columns of {table}, which are {table.schema}"
            )
        source = source.select(*schema.names)
        draft = lake.draft(table, source)
        draft.require(
            has_same_rows(source, draft.read(table)), f"the copy differs from {name}"
        )
        draft.replace()


def register_tables(lake: Lake) -> list[Table]:
    """Register all existing tables for SQL access and return them. Required in a new session."""
    existing_tables = [
        table
        for table in declared_tables()
        if lake.versions(_get_storage_table(table)).current()
    ]
    for table in existing_tables:
        if table.keys:
            KeyedTable(lake, table).create_view()
        else:
            lake.register(table)
    if NESTED_DOCUMENTS in existing_tables:
        register_nested_view(lake)
    return existing_tables


def list_superseded_versions(lake: Lake) -> list[Folder]:
    """List superseded table versions and partitions. The lake never deletes them automatically."""
    return [
        version
        for table in declared_tables()
        for version in lake.versions(_get_storage_table(table)).superseded()
    ]
