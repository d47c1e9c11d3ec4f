"""Spark catalog registration for lake tables. All tables are external, so dropping one never deletes files."""

import re
import threading
import zlib

from pyspark.sql import SparkSession

from grantlake.errors import LakeError

#: Table owner used by all scratch lakes, which last for a single run.
SCRATCH = "scratch"

_DESCRIPTION = re.compile(
    "grantlake table with column set [0-9a-f]{8} of (?P<owner>.*)"
)

# Lakes in the same application share table names, so DDL statements for a table must not interleave.
_lock = threading.Lock()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
        )


def drop_databases(spark: SparkSession, pattern: str) -> None:
    """Drop databases matching ``pattern``. Used to clean up a scratch lake's randomly prefixed databases."""
    for database in spark.catalog.listDatabases(pattern):
        spark.sql(f"DROP DATABASE {database.name} CASCADE")


def is_shared(spark: SparkSession) -> bool:
    """Return whether the catalog is persistent, in which case other applications may depend on its entries."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def _check_ownership(spark: SparkSession, table_name: str, owner: str) -> str | None:
    """Return the table's description, or None if it does not exist. Raise if ``owner`` may not modify it."""
    if not spark.catalog.tableExists(table_name):
        return None
    entry = spark.catalog.getTable(table_name)
    description_match = _DESCRIPTION.fullmatch(entry.description or "")
    if entry.tableType != "EXTERNAL" or description_match is None:
        raise LakeError(
            f"{table_name} exists and was not registered by a lake, so it is left alone"
        )
    if description_match["owner"] not in (owner, SCRATCH) and is_shared(spark):
        raise LakeError(
            f"{table_name} belongs to the lake at {description_match['owner']}, so it is left alone"
        )
    return entry.description


def register_external_table(
    spark: SparkSession,
    table_name: str,
    schema: str | None,
    location: str,
    table_format: str,
    owner: str,
) -> None:
    """Register the files under ``location`` as an external table, inferring the schema if ``schema`` is None.

    ``owner`` is the lake's root or ``SCRATCH``. In a shared catalog, a persistent lake's table names are reserved.
    """
    description = f"grantlake table with column set {zlib.crc32(f'{schema} {table_format}'.encode()):08x} of {owner}"
    with _lock:
        if _check_ownership(spark, table_name, owner) == description and schema:
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            spark.sql(
                f"CREATE TABLE {table_name} {f'({schema})' if schema else ''} USING {table_format} "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(description)}"
            )
