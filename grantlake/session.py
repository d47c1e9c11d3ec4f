"""Recommended Spark configuration for the lake. Every job also runs on a user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Caps listing parallelism for file streams, which otherwise launch one task per new file just to get its size.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

#: Limits memory use when parsing. A Python worker holds several Arrow batches, each up to 64 MB by default.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

#: Enables concurrent writers, so a write to a few tables at once can skip sorting its rows by table.
SPLIT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on words, claims and cited numbers rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **FILE_LISTING_SETTINGS,
    **SPLIT_WRITE_SETTINGS,
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SETTINGS``. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("grantlake").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
