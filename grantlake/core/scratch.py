"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import atexit
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.core.folders import Folder, WorkFolder
from grantlake.errors import LakeError
from grantlake.session import SPLIT_WRITE_SETTINGS, default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# How Spark encodes boolean values in partition folder names.
_BOOLEAN_PARTITION_VALUES = {
    "true": True,
    "false": False,
    "__HIVE_DEFAULT_PARTITION__": None,
}

_run_folders: dict[tuple[str, str], WorkFolder] = {}
_cleanup_callbacks: dict[str, list[Callable[[], None]]] = defaultdict(list)


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="grantlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise LakeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


def _get_run_folder(spark: SparkSession) -> WorkFolder:
    scratch_root = _get_shared_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, scratch_root)
    return _run_folders.setdefault(
        run_key, WorkFolder(Folder(spark, scratch_root), "grantlake")
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Return a new folder in shared storage, kept until it is discarded or :func:`release_scratch` is called."""
    return WorkFolder(_get_run_folder(spark), purpose)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[WorkFolder]:
    """Yield a temporary folder in shared storage, and delete it and its tables when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()


def register_cleanup(spark: SparkSession, callback: Callable[[], None]) -> None:
    """Register a callback that :func:`release_scratch` runs to clean up this run's other scratch resources."""
    _cleanup_callbacks[spark.sparkContext.applicationId].append(callback)


def release_scratch(spark: SparkSession) -> None:
    """Run cleanup callbacks and delete this run's scratch folders. Call only after all results are consumed."""
    for callback in _cleanup_callbacks.pop(spark.sparkContext.applicationId, []):
        callback()
    for (app_id, _), folder in _run_folders.items():
        if app_id == spark.sparkContext.applicationId:
            folder.discard()


def _materialize_partitioned(df: DataFrame, column: str, folder: Folder) -> DataFrame:
    spark = df.sparkSession
    schema = df.drop(column).schema
    with default_settings(spark, SPLIT_WRITE_SETTINGS):
        df.write.parquet(folder.path, partitionBy=column)
    # Read each partition separately: a single scan would prune the same files, but Spark would plan
    # joins using the total size of all partitions.
    dfs = []
    for name, value in _BOOLEAN_PARTITION_VALUES.items():
        subdir = folder / f"{column}={name}"
        if subdir.exists():
            dfs.append(
                spark.read.schema(schema)
                .parquet(subdir.path)
                .withColumn(column, F.lit(value).cast("boolean"))
            )
    if not dfs:
        return spark.read.schema(df.schema).parquet(folder.path)
    return reduce(DataFrame.union, dfs).select(*df.columns)


def materialize(
    df: DataFrame, parent: Folder | None = None, split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table, under ``parent`` if given, and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics. In a join, the result is broadcast
    only if its size is under the session's threshold; otherwise Spark uses a plain shuffle join, whose
    skewed partitions adaptive query execution (AQE) can split.

    ``split_by`` names a boolean column to partition by. A filter on it then reads only the matching
    partitions, which also have accurate size statistics.
    """
    spark = df.sparkSession
    folder = WorkFolder(parent or _get_run_folder(spark), "rows")
    if split_by:
        return _materialize_partitioned(df, split_by, folder)
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)
