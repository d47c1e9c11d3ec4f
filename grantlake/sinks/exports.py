"""Exports for downstream consumers outside the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.folders import Folder, VersionedFolder


def export_partitioned(df: DataFrame, partition_col: str, output_dir: str) -> DataFrame:
    """Write a new version of an export, partitioned by ``partition_col``, and read it back.

    Rebalancing limits the file count for small partitions and spreads large ones across many tasks. The partition
    column is also kept in the data files, so each partition directory can be shared on its own.
    """
    spark = df.sparkSession
    rebalanced_df = df.hint("rebalance", partition_col).withColumn(
        "subfolder", F.col(partition_col)
    )
    version = VersionedFolder(Folder(spark, output_dir)).publish(
        rebalanced_df.write.partitionBy("subfolder").parquet
    )
    return spark.read.schema(df.schema).parquet(version.path, recursiveFileLookup=True)
