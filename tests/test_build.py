"""Tests for multi-table jobs, with failures injected after each commit point."""

import pytest

from grantlake.jobs import bronze, gold, silver
from grantlake.jobs.build import build_lake
from grantlake.jobs.word_refresh import refresh_word_counts
from grantlake.operators import current
from grantlake.session import default_settings
from grantlake.sinks.search_index import read_published
from grantlake.storage import tables
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Draft, Lake
from tests.support.builders import patent, tar
from tests.support.compare import assert_same_rows
from tests.support.costs import rows_in_scanned_files
from tests.support.frames import (
    create_bronze_df,
    create_english_stop_words_df,
    get_physical_plan,
)
from tests.support.stops import stopped_after

PUMP_DOCUMENT = ("A pump moves water.", "Pump", 2019)


def _make_patent_with_abstract(text: str, lang: str = "en") -> str:
    return patent(abstracts=[(lang, [text])])


@pytest.fixture
def landing(tmp_path):
    """Create a landing folder with two archives. All corrupt data is synthetic."""
    folder = tmp_path / "landing"
    folder.mkdir()
    members = [
        ("1.xml", patent()),
        ("2.xml", patent()),
        ("3.xml", _make_patent_with_abstract("Rohr", "de")),
        ("4.xml", "<cut"),
    ]
    (folder / "a.tgz").write_bytes(tar(members))
    (folder / "b.tgz").write_bytes(b"junk")
    return folder


@pytest.mark.parametrize(
    ("stop", "times_written"),
    [
        ((Draft, "replace"), [2, 1, 1]),
        ((silver, "qualify"), [1, 2, 1]),
        ((gold, "count_words"), [1, 1, 2]),
    ],
    ids=["bronze", "silver", "gold"],
)
def test_restarted_build_reruns_only_incomplete_layer(
    spark, lake, landing, stop, times_written
):
    def run_build():
        return build_lake(
            spark,
            str(landing),
            lake.root.path,
            create_english_stop_words_df("a", "moves"),
        )

    with stopped_after(*stop):
        run_build()
    for _ in range(2):
        assert read_published(spark, run_build()).collect() == [
            PUMP_DOCUMENT,
            PUMP_DOCUMENT,
        ]

    layer_tables = (tables.RAW_DATA, tables.QUALIFIED_DATA, tables.WORD_FREQUENCY)
    assert [lake.versions(table).number() for table in layer_tables] == times_written
    assert_same_rows(
        lake.read(tables.WORD_FREQUENCY), [("en", "pump", 2), ("en", "water", 2)]
    )
    assert [
        lake.read(table).count()
        for table in (tables.UNPACK_QUARANTINE, tables.PARSE_QUARANTINE)
    ] == [1, 1]


def _ingest_and_get_word_counts(lake, *rows):
    refresh_word_counts(
        lake,
        lake.append(tables.RAW_DATA, create_bronze_df(*rows)),
        create_english_stop_words_df("the"),
    )
    return dict(lake.read(tables.ENGLISH_WORD_COUNTS).collect())


def test_word_counts_apply_corrections_and_ignore_late_arriving_stale_versions(lake):
    assert _ingest_and_get_word_counts(
        lake,
        ("2", "x", _make_patent_with_abstract("the pump seal")),
        ("2", "y", _make_patent_with_abstract("pump")),
    ) == {"pump": 2, "seal": 1}
    assert _ingest_and_get_word_counts(
        lake,
        ("2", "x", _make_patent_with_abstract("valve pump")),
        ("1", "y", _make_patent_with_abstract("stale")),
    ) == {"pump": 2, "valve": 1}
    # The truncated XML is synthetic.
    assert _ingest_and_get_word_counts(
        lake, ("3", "x", "<cut"), ("3", "y", _make_patent_with_abstract("Pumpe", "de"))
    ) == {"pump": 1, "valve": 1}


def test_tie_breaking_does_not_rescan_batch_or_shuffle_bronze(spark, lake, monkeypatch):
    captured = {}
    original_narrow_scan = current.narrow_scan
    original_upsert = KeyedTable.upsert

    def spy_narrow_scan(scan, tied_df, column):
        captured["n_read"] = rows_in_scanned_files(tied_df)
        return original_narrow_scan(scan, tied_df, column)

    def spy_upsert(table, changes_df, step):
        captured["plan"] = get_physical_plan(changes_df)
        original_upsert(table, changes_df, step)

    monkeypatch.setattr(current, "narrow_scan", spy_narrow_scan)
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    unique_rows = [
        ("1", f"{number}.xml", _make_patent_with_abstract("pump"))
        for number in range(10_000)
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        counts = _ingest_and_get_word_counts(
            lake,
            ("1", "x", _make_patent_with_abstract("seal")),
            ("1", "x", _make_patent_with_abstract("valve")),
            *unique_rows,
        )
    assert counts == {"pump": 10_000, "valve": 1}
    assert captured["n_read"] == 1
    assert (
        "BroadcastHashJoin" in captured["plan"]
        and "SortMergeJoin" not in captured["plan"]
    )


def test_word_counts_handle_empty_batches_nulls_and_duplicates(lake):
    assert _ingest_and_get_word_counts(lake) == {}
    null_or_empty_rows = [
        ("2", "x", None),
        (None, "y", _make_patent_with_abstract("seal")),
        ("1", "z", _make_patent_with_abstract("")),
    ]
    for _ in range(2):
        assert _ingest_and_get_word_counts(
            lake,
            *null_or_empty_rows,
            *[("1", "x", _make_patent_with_abstract("pump"))] * 2,
        ) == {"pump": 1}
    assert _ingest_and_get_word_counts(
        lake, ("1", None, _make_patent_with_abstract("valve"))
    ) == {"pump": 1, "valve": 1}


@pytest.mark.parametrize(
    "stop", [(KeyedTable, "upsert"), (Lake, "replace")], ids=["ledger", "counts"]
)
def test_batch_replayed_after_failure_is_counted_once(lake, stop):
    with stopped_after(*stop):
        _ingest_and_get_word_counts(
            lake, ("1", "x", _make_patent_with_abstract("pump pump"))
        )
    assert _ingest_and_get_word_counts(
        lake, ("1", "x", _make_patent_with_abstract("pump pump"))
    ) == {"pump": 2}
