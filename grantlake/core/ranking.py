"""Top-k row selection per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each input partition sends at most
    ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1).drop("rank")
