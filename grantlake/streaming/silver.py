"""Streaming jobs over bronze: qualifying new rows and upserting the latest version of each document."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.core.scratch import materialize, scratch_space
from grantlake.jobs.silver import draft_qualified
from grantlake.operators.current import get_superseding_versions
from grantlake.operators.documents import (
    RULE_FIELDS,
    parse_documents,
    well_formed_documents,
    with_language_rules,
)
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Lake
from grantlake.storage.tables import CURRENT_DOCUMENTS, RAW_DATA, STREAM_QUARANTINE
from grantlake.streaming.runner import start_job

_VERSION_COLUMNS = (
    "filename",
    "file_path",
    "title",
    "publication_year",
    "is_qualified",
)


def start_qualify(
    lake: Lake, files_per_batch: int | None = None, interval: str | None = None
) -> StreamingQuery:
    """Append each new bronze row to the qualified, unqualified or quarantine table.

    Use this instead of the batch jobs that overwrite these tables, so gold jobs can stream from silver.
    Compacting or rebalancing bronze does not redeliver rows. Overwriting it with different data fails the stream.
    """

    def append_batch(batch: DataFrame, batch_no: int) -> None:
        draft_qualified(lake, batch).append(f"stream-{batch_no}")

    return start_job(
        lake,
        "qualify",
        lake.read_stream(RAW_DATA, files_per_batch, job="qualify"),
        append_batch,
        interval,
    )


def _parse_and_qualify(bronze: DataFrame) -> DataFrame:
    return with_language_rules(well_formed_documents(bronze, *RULE_FIELDS))


def upsert_batch(lake: Lake, batch: DataFrame, batch_no: int) -> None:
    """Quarantine a batch's malformed rows and upsert the well-formed rows that are new or supersede stored ones."""
    projected_df = with_language_rules(parse_documents(batch, *RULE_FIELDS)).selectExpr(
        *_VERSION_COLUMNS,
        "is_well_formed",
        "IF(is_well_formed, NULL, xml_value) AS xml_value",
    )
    with scratch_space(lake.spark, "upsert") as scratch:
        parsed_df = materialize(projected_df, scratch, split_by="is_well_formed")
        malformed_df = parsed_df.filter("NOT is_well_formed").select(
            "file_path", "filename", "xml_value"
        )
        lake.append(STREAM_QUARANTINE, malformed_df, load_id=str(batch_no))

        current_table = KeyedTable(lake, CURRENT_DOCUMENTS)
        incoming_df = parsed_df.filter("is_well_formed").select(*_VERSION_COLUMNS)
        changes_df = get_superseding_versions(
            incoming_df,
            current_table.read(only=incoming_df),
            lake.read(RAW_DATA),
            _parse_and_qualify,
            scratch,
        )
        current_table.upsert(changes_df.drop("replaced"), batch_no)


def start_upsert(
    lake: Lake, files_per_batch: int | None = None, interval: str | None = None
) -> StreamingQuery:
    """Parse and upsert bronze rows as they arrive. An older or malformed row never replaces a newer valid one."""
    KeyedTable(lake, CURRENT_DOCUMENTS).create_view()
    return start_job(
        lake,
        "upsert",
        lake.read_stream(RAW_DATA, files_per_batch),
        partial(upsert_batch, lake),
        interval,
    )
