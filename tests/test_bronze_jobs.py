"""Tests for bronze ingestion, recovery and compaction. All corrupt data is synthetic."""

import hashlib
from collections import Counter

import duckdb
import pytest

from grantlake.core.folders import Folder
from grantlake.errors import AuditError
from grantlake.jobs import bronze
from grantlake.operators.profiling import file_balance
from grantlake.plans.housekeeping import bronze_compaction, bronze_file_balance
from grantlake.sources.datasets import read_dataset
from grantlake.storage.tables import RAW_DATA, UNPACK_QUARANTINE
from tests.support import brute_force
from tests.support.builders import tar
from tests.support.compare import assert_same_rows
from tests.support.frames import create_bronze_df, create_df
from tests.support.stops import stopped_after


def _create_archives_df(**contents):
    return create_df("path string, content binary", contents.items())


def test_ingest_loads_valid_members_and_quarantines_corrupt_data(spark, lake, data):
    bronze.ingest(lake, read_dataset(spark, data.path, "archives"))
    assert_same_rows(lake.read(RAW_DATA), brute_force.good_members(data))
    assert_same_rows(
        lake.read(UNPACK_QUARANTINE),
        [row for row in brute_force.unpacked_rows(data) if row[3]],
    )


def test_ingest_distributes_large_archive_evenly_across_files(lake):
    bronze.ingest(
        lake,
        _create_archives_df(large=tar((f"{n}.xml", "<x/>") for n in range(300))),
        n_files=6,
    )
    assert [row.n_rows for row in file_balance(lake.read(RAW_DATA)).collect()] == [
        50
    ] * 6


def test_filename_bloom_filter_enables_file_skipping(lake, tmp_path):
    bronze.ingest(
        lake,
        _create_archives_df(
            a=tar(
                (f"{region}{n}.xml", "<x/>")
                for region in ("DE", "US")
                for n in range(200)
            )
        ),
    )
    parquet_glob = f"{tmp_path}/lake/l_bronze/raw_data/**/*.parquet"
    skipped_count_sql = "SELECT count_if(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'filename', ?)"
    assert [
        duckdb.execute(skipped_count_sql, [parquet_glob, name]).fetchone()
        for name in ("Error", "US7.xml")
    ] == [(10,), (9,)]


def test_ingest_resumes_without_duplicates_after_failure_between_table_writes(lake):
    archives_df = _create_archives_df(
        half=tar([("1.xml", "one"), ("2.xml", "draft"), ("2.xml", "two")]),
        broken=b"junk",
    )
    lake.append(RAW_DATA, create_bronze_df(("half", "1.xml", "as loaded")))
    lake.register(UNPACK_QUARANTINE)
    with stopped_after(Folder, "move_to"):
        bronze.ingest_missing(lake, archives_df)
    assert lake.read(UNPACK_QUARANTINE).isEmpty()

    for _ in range(2):
        assert bronze.ingest_missing(lake, archives_df).isEmpty()
    assert_same_rows(
        lake.read(RAW_DATA), [("half", "1.xml", "as loaded"), ("half", "2.xml", "two")]
    )
    assert_same_rows(lake.read(UNPACK_QUARANTINE), [("broken", "Error", "", "archive")])


def test_compaction_removes_duplicates(spark, data):
    expected = [
        (
            *row[:2],
            (
                None
                if row.xml_value is None
                else hashlib.sha256(row.xml_value.encode()).hexdigest()
            ),
            n,
        )
        for row, n in Counter(data.raw_data).items()
    ]
    compacted_df = bronze_compaction(spark, data.path)
    assert_same_rows(compacted_df.drop("file_no"), expected)
    rows_per_file = Counter(row.file_no for row in compacted_df.collect())
    assert sorted(rows_per_file) == list(range(10))
    assert all(0.08 <= n / len(expected) <= 0.12 for n in rows_per_file.values())


def test_compaction_does_not_replace_table_on_data_loss(lake, monkeypatch):
    rows = [("a", "1.xml", "one"), ("a", "1.xml", "one"), ("a", "2.xml", None)]
    lake.replace(RAW_DATA, create_bronze_df(*rows))
    monkeypatch.setattr(bronze, "even_out", lambda df, n_files: df.dropna())
    with pytest.raises(AuditError):
        bronze.compact(lake)
    assert_same_rows(lake.read(RAW_DATA), rows)


def test_rebalance_distributes_all_rows_evenly_across_files(spark, data):
    coalescing_session = spark.newSession()
    coalescing_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = bronze_file_balance(coalescing_session, data.path).collect()
    assert len(files) > 1 and sorted(file.file_no for file in files) == list(
        range(len(files))
    )
    assert all(
        file.n_rows == pytest.approx(len(data.raw_data) / len(files), abs=1)
        for file in files
    )
    assert sum(file.n_rows for file in files) == len(data.raw_data)
    assert sum(file.xml_bytes for file in files) == sum(
        len((row.xml_value or "").encode()) for row in data.raw_data
    )
    assert sum(file.relative_load for file in files) == pytest.approx(len(files))


def test_probed_archives_can_be_queried_from_another_session(spark, awkward):
    probed_df = bronze.probe_archives(read_dataset(spark, awkward.path, "archives"))
    assert_same_rows(probed_df, brute_force.probed_members(awkward))
    other_session = spark.newSession()
    assert_same_rows(
        other_session.table(f"global_temp.{bronze.UNPACKED_VIEW}"),
        brute_force.good_members(awkward),
    )
    assert (
        other_session.table(f"global_temp.{bronze.PROBED_VIEW}").count()
        == probed_df.count()
    )
