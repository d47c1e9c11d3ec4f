"""Running totals, lag and lead over arbitrarily large groups.

A window function processes a whole group in one task. To avoid that, rows are first range-partitioned into
similarly sized slices, regardless of group boundaries. Windows then run per slice, and a small carry-over table
supplies the values needed from other slices. Only a slice's first and last groups can cross its boundaries, so
that table has at most two rows per slice and is safe to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grantlake.core.scratch import materialize

_SLICE_COLUMN = "slice_no"


def assign_ordered_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize the distinct rows of ``df`` with IDs that increase in sort order but may have gaps."""
    return materialize(
        df.distinct()
        .orderBy(*df.columns)
        .withColumn(id_col, F.monotonically_increasing_id())
    )


class OrderedGroups:
    """Window operations over groups with non-null keys and a total, ascending order defined by ``order_by``.

    Each operation adds one column. Input not partitioned by :meth:`slice` falls back to a plain window function.
    """

    def __init__(self, group_by: list[str], order_by: list[str]) -> None:
        self._group_by = group_by
        self._order_by = order_by

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into slices and materialize them so later steps see the same boundaries."""
        partitioned_df = df.repartitionByRange(*self._group_by, *self._order_by)
        return materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def running_total(
        self, df: DataFrame, output_col: str, value_col: Column | str
    ) -> DataFrame:
        """Add the cumulative sum of ``value_col`` within each group, including the current row."""
        local_total = F.sum(value_col).over(
            self._rows_in_order(df).rowsBetween(Window.unboundedPreceding, 0)
        )
        prior_total = F.sum("summary").over(
            self._slices_in_order().rowsBetween(Window.unboundedPreceding, -1)
        )
        total = local_total + F.zeroifnull("carried")
        return self._with_carried(df, F.sum(value_col), prior_total).select(
            *df.columns, total.alias(output_col)
        )

    def previous(self, df: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Add the lag of ``value_col``, which must be non-null. The first row of each group gets null."""
        return self._neighbour(
            df, output_col, value_col, 1, F.max_by(value_col, F.struct(*self._order_by))
        )

    def following(self, df: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Add the lead of ``value_col``, which must be non-null. The last row of each group gets null."""
        return self._neighbour(
            df,
            output_col,
            value_col,
            -1,
            F.min_by(value_col, F.struct(*self._order_by)),
        )

    def _neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value_col: str,
        lag: int,
        boundary_agg: Column,
    ) -> DataFrame:
        carry_expr = F.lag("summary", lag).over(self._slices_in_order())
        shifted_value = F.coalesce(
            F.lag(value_col, lag).over(self._rows_in_order(df)), "carried"
        )
        return self._with_carried(df, boundary_agg, carry_expr).select(
            *df.columns, shifted_value.alias(output_col)
        )

    def _with_carried(
        self, df: DataFrame, summary_agg: Column, carry_expr: Column
    ) -> DataFrame:
        """Compute ``summary_agg`` per slice and group, evaluate ``carry_expr`` across slices and join it back."""
        if _SLICE_COLUMN not in df.columns:
            return df.withColumn("carried", F.lit(None))
        keys = [_SLICE_COLUMN, *self._group_by]
        summary_df = df.groupBy(*keys).agg(summary_agg.alias("summary"))
        carry_df = summary_df.select(*keys, carry_expr.alias("carried")).filter(
            "carried IS NOT NULL"
        )
        return df.join(F.broadcast(carry_df), keys, "left")

    def _rows_in_order(self, df: DataFrame) -> WindowSpec:
        partition_cols = (
            [_SLICE_COLUMN, *self._group_by]
            if _SLICE_COLUMN in df.columns
            else self._group_by
        )
        return Window.partitionBy(*partition_cols).orderBy(*self._order_by)

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self._group_by).orderBy(_SLICE_COLUMN)
