"""Profiling and maintenance queries for the lake's tables."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.jobs import bronze
from grantlake.operators import profiling, sketches
from grantlake.sources.datasets import create_scratch_lake, read_dataset
from grantlake.storage.tables import BRONZE, QUALIFIED_DATA, RAW_DATA, SILVER


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, compact it into ten balanced files, and return the retained rows."""
    compacted_df = bronze.compact(
        create_scratch_lake(spark, data_dir, RAW_DATA), n_files=10
    )
    return compacted_df.selectExpr(
        "file_path",
        "filename",
        "sha2(xml_value, 256) AS xml_sha256",
        "n_copies",
        "file_no",
    )


def bronze_file_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance bronze and report the distribution of rows, archives and bytes across its files."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    bronze.rebalance(lake)
    return profiling.file_balance(lake.read(RAW_DATA)).drop("location")


def lake_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register bronze and silver in the catalog, and profile each of their columns."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA, QUALIFIED_DATA)
    lake.register(RAW_DATA)
    lake.register(QUALIFIED_DATA)
    database_pattern = f"{lake.database(BRONZE)}|{lake.database(SILVER)}"
    return profiling.profile_catalog(
        spark, database_pattern, f"{RAW_DATA.name}|{QUALIFIED_DATA.name}"
    )


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document size percentiles per delivery week, to size parsing jobs and detect anomalous deliveries."""
    return sketches.size_percentiles(read_dataset(spark, data_dir, "raw_data"))
