"""Streaming recovery tests: each stream is stopped between writing a batch and checkpointing it, then restarted."""

import os
from datetime import date, datetime

import pytest

from grantlake.functions.paths import base_name
from grantlake.jobs import bronze
from grantlake.jobs.gold import get_default_index
from grantlake.sinks.search_index import ChangeFeed
from grantlake.sources.datasets import SCHEMAS
from grantlake.storage import tables
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Draft, Lake
from grantlake.streaming import gold, landing, silver
from tests.support.builders import patent, qualified, tar
from tests.support.compare import assert_same_rows
from tests.support.costs import rows_in_scanned_files
from tests.support.frames import (
    create_bronze_df,
    create_english_stop_words_df,
    create_df,
    create_silver_df,
    unreadable,
)
from tests.support.stops import stopped_after


def _run_with_failure_and_restart(start_query, target_class, method_name):
    with stopped_after(target_class, method_name):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ingest_loads_each_archive_once_even_with_old_modification_time(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def start_query():
        return landing.start_ingest(
            lake, str(landing_dir), archives_per_batch=1, glob="*.tgz", label=base_name
        )

    # The corrupt archive is synthetic test data.
    (landing_dir / "a.tgz").write_bytes(tar([("1.xml", "one"), ("1.xml", "again")]))
    (landing_dir / "b.tgz").write_bytes(b"junk")
    (landing_dir / "c.tmp").write_bytes(tar([("2.xml", "two")]))
    _run_with_failure_and_restart(start_query, Draft, "append")
    os.utime((landing_dir / "c.tmp").rename(landing_dir / "c.tgz"), (1e9, 1e9))
    start_query().awaitTermination()
    start_query().awaitTermination()

    expected = [
        ("a.tgz", "1.xml", "one"),
        ("a.tgz", "1.xml", "again"),
        ("c.tgz", "2.xml", "two"),
    ]
    assert_same_rows(lake.read(tables.RAW_DATA), expected)
    assert_same_rows(
        lake.read(tables.UNPACK_QUARANTINE), [("b.tgz", "Error", "", "archive")]
    )


def test_late_arriving_entry_updates_daily_totals(spark, lake):
    listing = tables.Table(tables.BRONZE, "listing", SCHEMAS["mount_listing"])

    def append_and_process(*entries):
        lake.append(
            listing,
            create_df(
                listing.schema,
                [(name, name, size, timestamp) for name, size, timestamp in entries],
            ),
        )
        _run_with_failure_and_restart(
            lambda: landing.start_delivery_monitor(lake, lake.read_stream(listing)),
            KeyedTable,
            "upsert",
        )

    append_and_process(
        ("a_202401_.tgz", 5, datetime(2024, 1, 3)),
        ("b_202440_.tgz", 7, datetime(2024, 10, 1)),
    )
    append_and_process(
        ("c_202352_.tgz", 0, datetime(2024, 1, 3, 23, 59)),
        ("c.md5", 1, datetime(2024, 1, 3)),
    )

    expected_totals = [(date(2024, 1, 3), 2, 5, 1, 1), (date(2024, 10, 1), 1, 7, 0, 0)]
    assert_same_rows(spark.table(str(tables.DAILY_DELIVERIES)), expected_totals)


def test_each_bronze_row_is_routed_to_one_silver_table_exactly_once(lake):
    for archive in ("a", "b"):
        xml_by_filename = {
            "good.xml": patent(),
            "untitled.xml": patent(titles=[]),
            "null.xml": None,
        }
        lake.append(
            tables.RAW_DATA,
            create_bronze_df(
                *((archive, *member) for member in xml_by_filename.items())
            ),
        )
        _run_with_failure_and_restart(
            lambda: silver.start_qualify(lake), Draft, "append"
        )

    for table, filename in zip(
        (tables.QUALIFIED_DATA, tables.UNQUALIFIED_DATA, tables.PARSE_QUARANTINE),
        xml_by_filename,
    ):
        assert_same_rows(
            lake.read(table).select("file_path", "filename"),
            [("a", filename), ("b", filename)],
        )


def test_bronze_rewrite_causes_no_duplicates_or_data_loss_in_stopped_or_running_stream(
    lake,
):
    def append_document(filename):
        lake.append(tables.RAW_DATA, create_bronze_df(("a", filename, patent())))

    append_document("compacted before the start")
    bronze.compact(lake, n_files=1)
    silver.start_qualify(lake).awaitTermination()
    append_document("unread at the compaction")
    bronze.compact(lake, n_files=1)
    append_document("after it")
    query = silver.start_qualify(lake, interval="1 second")
    try:
        query.processAllAvailable()
        bronze.rebalance(lake, n_files=1)
        append_document("while running")
        query.processAllAvailable()
    finally:
        query.stop()
    filenames = lake.read(tables.RAW_DATA).select("filename").collect()
    assert len(filenames) == 4
    assert_same_rows(lake.read(tables.QUALIFIED_DATA).select("filename"), filenames)

    lake.replace(tables.RAW_DATA, lake.read(tables.RAW_DATA))
    with pytest.raises(Exception, match="was replaced"):
        silver.start_qualify(lake).awaitTermination()
    assert lake.read(tables.QUALIFIED_DATA).count() == 4


def test_micro_batch_reads_only_affected_partitions(spark, lake, tmp_path):
    feed = ChangeFeed(spark, get_default_index(lake), "stream")
    searches_df = create_df(SCHEMAS["saved_searches"], [(1, "pump", None, None)])

    def append_and_process(filename):
        lake.append(tables.RAW_DATA, create_bronze_df(("a", filename, patent())))
        lake.append(
            tables.QUALIFIED_DATA, create_silver_df(qualified(filename, "pump"))
        )
        silver.start_upsert(lake).awaitTermination()
        gold.start_search_feed(lake, feed).awaitTermination()
        gold.start_alerts(
            lake, searches_df, create_english_stop_words_df()
        ).awaitTermination()

    append_and_process("EP2001.xml")
    with unreadable(tmp_path, "**/period=2001/*.parquet"):
        append_and_process("EP2020.xml")
    for result_df in (
        KeyedTable(lake, tables.CURRENT_DOCUMENTS).read(),
        feed.replay(),
        lake.read(tables.SEARCH_ALERTS),
    ):
        assert_same_rows(
            result_df.select("filename"), [("EP2001.xml",), ("EP2020.xml",)]
        )
    assert not (lake.progress("search-feed") / "state").exists()


def test_upsert_replaces_document_only_with_newer_well_formed_row(spark, lake):
    def append_and_process(*rows):
        documents = [
            (path, name, title and patent(titles=[("en", title)]))
            for path, name, title in rows
        ]
        lake.append(tables.RAW_DATA, create_bronze_df(*documents))
        _run_with_failure_and_restart(
            lambda: silver.start_upsert(lake), KeyedTable, "upsert"
        )

    append_and_process(
        *(("2", name, "M") for name in ("late", "broken", "newer", "greater", "lesser"))
    )
    append_and_process(
        ("1", "late", "Z"),
        ("3", "broken", None),
        ("3", "newer", "A"),
        ("2", "greater", "Z"),
        ("2", "lesser", "A"),
    )

    titles = dict(
        spark.table(str(tables.CURRENT_DOCUMENTS)).select("filename", "title").collect()
    )
    assert titles == {
        "late": "M",
        "broken": "M",
        "newer": "A",
        "greater": "Z",
        "lesser": "M",
    }
    assert lake.read(tables.STREAM_QUARANTINE).collect() == [("3", "broken", None)]


def test_quarantine_write_scans_only_malformed_rows(lake, monkeypatch):
    # The truncated XML is synthetic test data.
    rows = [
        ("1", "cut.xml", "<cut"),
        *(("1", f"{number}.xml", patent()) for number in range(20)),
    ]
    batch_df = lake.append(tables.RAW_DATA, create_bronze_df(*rows))
    scanned_row_counts = {}
    original_append = Lake.append

    def spy_append(lake, table, df, load_id):
        scanned_row_counts[table] = rows_in_scanned_files(df)
        return original_append(lake, table, df, load_id)

    monkeypatch.setattr(Lake, "append", spy_append)
    silver.upsert_batch(lake, batch_df, 0)
    assert scanned_row_counts[tables.STREAM_QUARANTINE] == 1
    assert KeyedTable(lake, tables.CURRENT_DOCUMENTS).read().count() == 20


def test_upsert_handles_empty_fully_malformed_and_duplicate_batches(lake):
    valid_row = ("1", "x", patent())
    malformed_rows = [
        ("2", "x", None),
        ("2", "y", ""),
        ("2", "y", ""),
        (None, None, None),
    ]
    for batch_id, rows in enumerate(
        [[], malformed_rows, [valid_row, valid_row], [valid_row]]
    ):
        silver.upsert_batch(
            lake, lake.append(tables.RAW_DATA, create_bronze_df(*rows)), batch_id
        )
    assert KeyedTable(lake, tables.CURRENT_DOCUMENTS).read().collect() == [
        ("x", "1", "Pump", 2019, True)
    ]
    assert_same_rows(lake.read(tables.STREAM_QUARANTINE), malformed_rows)


def test_word_counts_deduplicate_redelivered_paragraphs(lake):
    def append_and_count_words(*rows):
        lake.append(tables.QUALIFIED_DATA, create_silver_df(*rows))
        _run_with_failure_and_restart(
            lambda: gold.start_word_counts(lake, create_english_stop_words_df("the")),
            KeyedTable,
            "upsert",
        )
        return {
            row.word: row.n
            for row in KeyedTable(lake, tables.RUNNING_WORD_FREQUENCY).read().collect()
        }

    assert append_and_count_words(*[qualified("1.xml", "the pump seal")] * 9) == {
        "pump": 1,
        "seal": 1,
    }
    redelivered_row = qualified("1.xml", "the pump seal", archive="b")
    assert append_and_count_words(redelivered_row, qualified("2.xml", "pump")) == {
        "pump": 2,
        "seal": 1,
    }


def test_search_feed_publishes_only_newer_versions(spark, lake):
    feed = ChangeFeed(spark, get_default_index(lake), "stream")

    def append_and_process(*rows):
        lake.append(
            tables.QUALIFIED_DATA,
            create_silver_df(
                *(
                    qualified(name, text, archive=archive)
                    for name, text, archive in rows
                )
            ),
        )
        _run_with_failure_and_restart(
            lambda: gold.start_search_feed(lake, feed), ChangeFeed, "write"
        )

    append_and_process(
        *(
            (name, "Kept", "2")
            for name in ("late", "repeated", "corrected", "lesser", "greater")
        )
    )
    tied_rows = [("lesser", "A", "2"), ("greater", "Z", "2")]
    append_and_process(
        ("late", "Stale", "1"),
        ("repeated", "Kept", "2"),
        ("corrected", "New", "3"),
        *tied_rows,
    )

    assert sorted(row.filename for row in feed.read(1).collect()) == [
        "corrected",
        "greater",
    ]
    index_df = feed.replay().select("filename", "abstract")
    unchanged_rows = [(name, "Kept") for name in ("late", "repeated", "lesser")]
    assert_same_rows(
        index_df, [*unchanged_rows, ("corrected", "New"), ("greater", "Z")]
    )


def test_alert_fires_once_and_only_when_single_row_matches_all_terms(lake):
    searches_df = create_df(
        SCHEMAS["saved_searches"], [(1, "the heat pump", 2020, None)]
    )
    stop_words_df = create_english_stop_words_df("the")

    def append_and_process(*rows):
        lake.append(tables.QUALIFIED_DATA, create_silver_df(*rows))
        _run_with_failure_and_restart(
            lambda: gold.start_alerts(lake, searches_df, stop_words_df), Draft, "append"
        )

    append_and_process(
        qualified("twice", "heat pump"),
        qualified("apart", "heat"),
        qualified("early", "heat pump", 2019),
    )
    append_and_process(
        qualified("twice", "pump for heat"),
        qualified("apart", "pump"),
        qualified("titled", "heat", title="Pump"),
    )
    assert_same_rows(lake.read(tables.SEARCH_ALERTS), [(1, "twice"), (1, "titled")])


def test_word_count_stream_resumes_after_source_table_is_replaced(lake):
    for rows in (
        [qualified("1.xml", "pump")],
        [qualified("1.xml", "pump"), qualified("2.xml", "pump")],
    ):
        lake.replace(tables.QUALIFIED_DATA, create_silver_df(*rows))
        gold.start_word_counts(lake, create_english_stop_words_df()).awaitTermination()
    assert KeyedTable(lake, tables.RUNNING_WORD_FREQUENCY).read().collect() == [
        ("en", "pump", 2)
    ]
