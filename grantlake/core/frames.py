"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def narrow_scan(
    scan: DataFrame, wanted: DataFrame, column: str, n_ranges: int = 16
) -> DataFrame:
    """Filter ``scan`` to at most ``n_ranges`` ranges that cover all values of ``column`` in ``wanted``.

    Use this before a join. Unlike the join, the range predicates are pushed down, so Spark can skip most files.
    """
    keys_df = wanted.select(column).distinct().repartitionByRange(n_ranges, column)
    ranges_df = (
        keys_df.withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(F.min(column), F.max(column))
    )
    return scan.filter(
        reduce(
            or_,
            (F.col(column).between(*bounds) for _, *bounds in ranges_df.collect()),
            F.lit(False),
        )
    )


def has_same_rows(
    source_df: DataFrame, target_df: DataFrame, n_copies: Column | None = None
) -> bool:
    """Compare two DataFrames by row count and checksum (sum of row hashes), without shuffling their rows.

    If given, ``n_copies`` is the number of source rows that each row of ``target_df`` represents.
    Rows are hashed as JSON to distinguish nulls, empty strings and empty arrays.
    """
    row_hash = (
        F.xxhash64(F.to_json(F.struct(*source_df.columns)))
        .cast("decimal(19, 0)")
        .alias("row_hash")
    )
    weight = F.lit(1) if n_copies is None else n_copies
    weighted_df = source_df.select(row_hash, F.lit(-1).alias("weight")).union(
        target_df.select(row_hash, weight)
    )
    return not any(
        weighted_df.agg(
            F.sum("weight"), F.sum(F.col("weight") * F.col("row_hash"))
        ).first()
    )
