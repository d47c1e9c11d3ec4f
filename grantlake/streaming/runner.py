"""Runner for streaming queries that write micro-batches to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.session import default_settings
from grantlake.storage.lake import Lake

# Data can be redelivered at any time, so no watermark expires state. RocksDB keeps the state off-heap,
# and changelog checkpointing makes checkpoint size scale with the batch rather than the full state.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    lake: Lake,
    job: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to ``write_batch``, checkpointing under the job's name."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # The query copies the session configuration at startup.
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        return writer.start(checkpointLocation=lake.progress(job).path)
