"""Streaming jobs over the qualified table: running word counts, the search feed and search alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlake.core.partitioning import skew_join, deduplicate_within_batches
from grantlake.core.scratch import materialize, scratch_space
from grantlake.functions.keys import digest
from grantlake.operators.current import get_latest_qualified
from grantlake.operators.search import matching_rows
from grantlake.operators.words import count_words, paragraphs
from grantlake.sinks.search_index import ChangeFeed
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Lake
from grantlake.storage.tables import (
    PUBLISHED_VERSIONS,
    QUALIFIED_DATA,
    RUNNING_WORD_FREQUENCY,
    SEARCH_ALERTS,
)
from grantlake.streaming.runner import start_job


def start_word_counts(
    lake: Lake,
    stop_words_df: DataFrame,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Count words per language, deduplicating each document's paragraphs across deliveries.

    The state store holds one digest per paragraph and one count per word. Each batch upserts only changed counts.
    """
    counts_table = KeyedTable(lake, RUNNING_WORD_FREQUENCY)
    counts_table.create_view()
    paragraphs_df = deduplicate_within_batches(
        paragraphs(lake.read_stream(QUALIFIED_DATA, files_per_batch), "filename")
    )
    deduplicated_df = paragraphs_df.withColumn(
        "digest", digest("filename", "lang", "text")
    ).dropDuplicates(["digest"])
    return start_job(
        lake,
        "word-counts",
        count_words(deduplicated_df, stop_words_df),
        counts_table.upsert,
        interval,
    )


def _latest_versions(qualified_df: DataFrame) -> DataFrame:
    return get_latest_qualified(qualified_df).withColumn(
        "digest", digest("title", "abstract", "publication_year")
    )


def _publish_batch(
    lake: Lake, feed: ChangeFeed, batch: DataFrame, batch_no: int
) -> None:
    published_table = KeyedTable(lake, PUBLISHED_VERSIONS)
    with scratch_space(lake.spark, "search-feed") as scratch:
        incoming_df = materialize(_latest_versions(batch), scratch)
        published_df = published_table.read(only=incoming_df).toDF(
            "filename", "published_path", "published_digest"
        )
        joined_df = materialize(
            incoming_df.join(published_df, "filename", "left"), scratch
        )
        changes_df = joined_df.filter(
            "published_path IS NULL OR published_path < file_path"
        )
        conflicts_df = joined_df.filter(
            "published_path = file_path AND published_digest <> digest"
        )
        if partitions := lake.partitions_of(conflicts_df):
            join_keys = ["filename", "file_path"]
            conflicts_df = conflicts_df.select(
                *join_keys, "published_path", "published_digest"
            )
            candidates_df = skew_join(
                lake.read_partitions(QUALIFIED_DATA, partitions),
                conflicts_df,
                join_keys,
            )
            changes_df = changes_df.unionByName(
                _latest_versions(candidates_df).filter("published_digest <> digest")
            )
        # Write the feed first: if the job stops before the upsert, the replay detects the same changes again.
        feed.write(changes_df.withColumn("action", F.lit("index")), batch_no)
        published_table.upsert(
            changes_df.select("filename", "file_path", "digest"), batch_no
        )


def start_search_feed(
    lake: Lake,
    feed: ChangeFeed,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write bulk index files for the documents whose latest version changed in each batch.

    A keyed table tracks the source archive and digest of each published version, and a batch reads only its
    documents' partitions. Text is reread from silver only when one archive has conflicting versions of a document.
    """
    qualified_df = lake.read_stream(QUALIFIED_DATA, files_per_batch)
    return start_job(
        lake, "search-feed", qualified_df, partial(_publish_batch, lake, feed), interval
    )


def start_alerts(
    lake: Lake,
    searches_df: DataFrame,
    stop_words_df: DataFrame,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert when an incoming row matches a saved search, once per search and document.

    Matches are deduplicated against the alerts table, so the stream is stateless. Each batch reads only the
    partitions of its matched documents.
    """
    alert_keys = ["search_id", "filename"]

    def append_new_alerts(batch: DataFrame, batch_no: int) -> None:
        with scratch_space(lake.spark, "alerts") as scratch:
            matches_df = materialize(
                matching_rows(batch, searches_df, stop_words_df)
                .select(*alert_keys)
                .distinct(),
                scratch,
            )
            # Filter the alerts table to this batch's matches first to avoid shuffling it.
            existing_df = lake.read_partitions(
                SEARCH_ALERTS, lake.partitions_of(matches_df)
            ).join(matches_df, alert_keys, "left_semi")
            lake.append(
                SEARCH_ALERTS,
                matches_df.join(existing_df, alert_keys, "left_anti"),
                load_id=str(batch_no),
            )

    return start_job(
        lake,
        "alerts",
        lake.read_stream(QUALIFIED_DATA, files_per_batch),
        append_new_alerts,
        interval,
    )
