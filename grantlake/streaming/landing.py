"""Streaming jobs over the landing folder: archive ingestion and delivery monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.jobs.bronze import ingest
from grantlake.operators.deliveries import daily_totals
from grantlake.sources.binary_files import FileLabel, watch_files
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Lake
from grantlake.storage.tables import DAILY_DELIVERIES
from grantlake.streaming.runner import start_job


def start_ingest(
    lake: Lake,
    landing_path: str,
    archives_per_batch: int | None = None,
    interval: str | None = None,
    glob: str | None = None,
    label: FileLabel | None = None,
) -> StreamingQuery:
    """Ingest each archive in the landing folder exactly once into the bronze raw and quarantine tables.

    Archives must arrive by an atomic rename, or be excluded by ``glob`` while they are being written.
    """

    def ingest_batch(archives_df: DataFrame, batch_no: int) -> None:
        ingest(lake, archives_df, n_files=None, load_id=f"stream-{batch_no}")

    archives_df = watch_files(lake.spark, landing_path, archives_per_batch, glob, label)
    return start_job(lake, "ingest", archives_df, ingest_batch, interval)


def start_delivery_monitor(
    lake: Lake, listing_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per arrival day from a stream of landing folder entries.

    The state is only one row per calendar day, so it never needs to expire and late data still updates the totals.
    """
    totals_table = KeyedTable(lake, DAILY_DELIVERIES)
    totals_table.create_view()
    return start_job(
        lake,
        "delivery-monitor",
        daily_totals(listing_df),
        totals_table.upsert,
        interval,
    )
