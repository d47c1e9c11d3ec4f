"""Helpers for measuring the scan and shuffle costs of Spark jobs."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def rows_in_scanned_files(df: DataFrame) -> int:
    """Return the total row count of the Parquet input files of ``df``."""
    return df.sparkSession.read.parquet(*df.inputFiles()).count()


def measure_shuffle_bytes(action: Callable[[], object]) -> int:
    """Run ``action`` and return the size in bytes of the new shuffle files in the local session."""
    manager = (
        SparkSession.active()
        .sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in manager.localDirs()
            for file in Path(str(folder)).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    total_bytes = 0
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up a shuffle that is no longer referenced by any DataFrame.
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
