"""Keyed upserts that write only the incoming batch and read only the partitions containing its keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.ranking import first_per_group
from grantlake.storage.lake import Lake
from grantlake.storage.tables import Table


def change_log(table: Table) -> Table:
    """Return the change log table that backs a keyed table."""
    schema = f"{table.schema}, batch_no bigint"
    return Table(
        table.database,
        f"{table.name}_changes",
        schema,
        is_partitioned=table.is_partitioned,
    )


class KeyedTable:
    """A merge-on-read table: a change log of numbered batches and a view of the latest row per key.

    The log is stored in the lake table ``<name>_changes``. Every ``compact_every`` batches, the changed
    partitions are compacted to remove superseded rows, which bounds read amplification.
    """

    def __init__(self, lake: Lake, table: Table, compact_every: int = 50) -> None:
        self._lake = lake
        self._view = table
        self._log = change_log(table)
        self._keys = list(table.keys)
        self._compact_every = compact_every

    def create_view(self) -> None:
        """Create a SQL view of the latest row per key under the table's name."""
        self._lake.register(self._log)
        self._lake.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._lake.name(self._view)} AS
            SELECT * EXCEPT (batch_no, age) FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(self._keys)} ORDER BY batch_no DESC) AS age
                FROM {self._lake.name(self._log)}
            ) WHERE age = 1
        """)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying the last batch is idempotent."""
        lake, log_table = self._lake, self._log
        if (
            batch_no
            and batch_no % self._compact_every == 0
            and not self.has_batch(batch_no)
        ):
            changed_partitions = lake.appended_partitions(log_table)
            lake.replace_partitions(
                log_table,
                changed_partitions,
                self._latest(lake.read_partitions(log_table, changed_partitions)),
            )
        lake.append(
            log_table, df.withColumn("batch_no", F.lit(batch_no)), load_id=str(batch_no)
        )

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch was written since the last compaction."""
        return self._lake.load_folder(self._log, str(batch_no)).exists()

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows of a batch that was written since the last compaction."""
        return self._lake.read_load(self._log, str(batch_no)).drop("batch_no")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``only``."""
        if only is None or self._is_new():
            log_df = self._lake.read(self._log)
        else:
            partitions = (
                self._lake.partitions_of(only) if self._log.is_partitioned else ()
            )
            log_df = self._lake.read_partitions(self._log, partitions)
            log_df = log_df.join(
                only.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        return self._latest(log_df).drop("batch_no")

    def _is_new(self) -> bool:
        """Return whether the log exists but has no batches yet, so the key lookup can be skipped."""
        current_version = self._lake.versions(self._log).current()
        return current_version is not None and not current_version.names()

    def _latest(self, log_df: DataFrame) -> DataFrame:
        return first_per_group(log_df, self._keys, [F.desc("batch_no")])
