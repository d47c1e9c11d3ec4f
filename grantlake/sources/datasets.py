"""Input datasets for the named queries, each stored in a data directory as a ``<name>.parquet`` file or directory.

A lake root is also a valid data directory, in which case its own tables provide ``raw_data`` and ``qualified_data``.
"""

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.partitioning import ensure_parallelism
from grantlake.storage.lake import Lake
from grantlake.storage.tables import QUALIFIED_DATA, RAW_DATA, Table

SCHEMAS = {
    "archives": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "mount_listing": "path string, name string, size bigint, modification_time timestamp_ntz",
    "raw_data": RAW_DATA.schema,
    "xml_files": "path string, content string",
    "qualified_data": QUALIFIED_DATA.schema,
    "path_lists": "list_name string, path string",
    "stop_words": "lang string, word string",
    "saved_searches": "search_id bigint, query_text string, year_from int, year_to int",
}
_LAKE_TABLES = {table.name: table for table in (RAW_DATA, QUALIFIED_DATA)}


def _resolve_path_and_format(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str]:
    """Return the path and format of a dataset."""
    table_files = (
        Lake(spark, data_dir).files(_LAKE_TABLES[name])
        if name in _LAKE_TABLES
        else None
    )
    return (
        (table_files[0].path, table_files[1])
        if table_files
        else (f"{data_dir}/{name}.parquet", "parquet")
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.load(
        *_resolve_path_and_format(spark, data_dir, name),
        SCHEMAS[name],
        recursiveFileLookup=True,
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_data`` with enough partitions to parse it on every core."""
    return ensure_parallelism(read_dataset(spark, data_dir, "raw_data"))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``qualified_data``."""
    return read_dataset(spark, data_dir, "qualified_data")


def create_scratch_lake(spark: SparkSession, data_dir: str, *tables: Table) -> Lake:
    """Return a scratch lake with ``tables`` initialized from the datasets of the same names, without copying data."""
    lake = Lake.in_scratch(spark)
    for table in tables:
        lake.attach(table, *_resolve_path_and_format(spark, data_dir, table.name))
    return lake
