"""Utilities for balancing rows across tasks and files, and for handling key skew."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A scan with more partitions per core than this is assumed to saturate all cores.
_MAX_TASK_WAVES = 16
_MIN_BUCKETS = 256
_SKEW_FACTOR = 3
_MIN_SKEWED_ROWS = 100


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table scan to one partition per core if it would leave at least half the cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if (
        n_cores / 2 < n_partitions <= _MAX_TASK_WAVES * n_cores
        and len(df.inputFiles()) <= n_cores / 2
    ):
        # Parquet splits only at row group boundaries, so most partitions of a large file may be empty.
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(n_cores) if n_partitions <= n_cores / 2 else df


def even_out(rows: DataFrame, n_files: int | None = None) -> DataFrame:
    """Repartition evenly into ``n_files`` partitions, or rebalance to Spark's advisory partition size by default."""
    return rows.hint("rebalance") if n_files is None else rows.repartition(n_files)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's Arrow batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send every duplicate of a row to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


class KeySkew:
    """Detect skewed keys, which have too many rows for a single task.

    A single pass over the key columns counts rows per hash bucket, with at least one bucket per shuffle
    partition. A bucket is skewed if it is several times the mean size and would fill half a partition on its
    own. This also flags a few small keys in the same buckets, but all rows of a key are always classified alike.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(_MIN_BUCKETS, n_partitions)
        self._keys = list(keys)
        self._n_buckets = n_buckets
        counts = dict(rows.groupBy(self._bucket(*keys)).count().collect())
        n_rows = sum(counts.values())
        threshold = max(
            _MIN_SKEWED_ROWS,
            _SKEW_FACTOR * n_rows / n_buckets,
            n_rows / n_partitions / 2,
        )
        self._n_parts = {
            bucket: math.ceil(count / threshold)
            for bucket, count in counts.items()
            if count > threshold
        }

    @property
    def is_even(self) -> bool:
        """Whether the table has no skewed keys."""
        return not self._n_parts

    def is_crowded(self) -> Column:
        """Return a predicate matching rows with a skewed key."""
        return self._bucket(*self._keys).isin(*self._n_parts)

    def n_parts(self, *key_cols: Column | str) -> Column:
        """Return the number of salt values needed to spread a key across tasks, or 1 if it is not skewed."""
        if self.is_even:
            return F.lit(1)
        salt_counts = F.map_from_arrays(
            F.lit(list(self._n_parts)), F.lit(list(self._n_parts.values()))
        )
        return F.coalesce(salt_counts[self._bucket(*key_cols).cast("int")], F.lit(1))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join rows of the profiled table with ``lookup_df``, which must have few rows per key.

        Skewed keys are salted in proportion to their row counts, and their lookup rows are replicated
        once per salt value.
        """
        if self.is_even:
            return rows.join(lookup_df, self._keys, how)
        n_salts = self.n_parts(*self._keys)
        # Hash the column values to spread distinct rows, and the input partition ID to spread duplicates.
        salted_df = rows.withColumn(
            "salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), n_salts)
        )
        replicated_df = lookup_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "salt"], how).drop("salt")

    def _bucket(self, *key_cols: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key_cols), self._n_buckets)


def _can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast join threshold."""
    query_execution = rows._jdf.queryExecution()
    threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(query_execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join using :meth:`KeySkew.join` so no task gets all rows of a skewed key, regardless of session config.

    If ``lookup_df`` is small enough to broadcast, ``rows`` is not shuffled and skew detection is skipped.
    """
    join_keys = [on] if isinstance(on, str) else on
    if _can_broadcast(lookup_df):
        return rows.join(lookup_df, join_keys, how)
    return KeySkew(rows, *join_keys).join(rows, lookup_df, how)


def apply_per_key(
    rows: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, whose groupings must all include ``key``, with a single shuffle for non-skewed keys.

    Non-skewed keys are repartitioned once, before ``transform`` fans out their rows. Skewed keys keep their
    input partitioning, and each grouping shuffles them by its full key after a partial aggregation.
    """
    skew = KeySkew(rows, key)
    if skew.is_even:
        return transform(rows.repartition(key))
    non_skewed_df = rows.filter(~skew.is_crowded())
    skewed_df = rows.filter(skew.is_crowded())
    return transform(non_skewed_df.repartition(key)).unionByName(transform(skewed_df))
