"""Tests for bulk file output, search connector writes and partitioned exports."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from grantlake.errors import LakeError
from grantlake.sinks.exports import export_partitioned
from grantlake.sinks.search_index import (
    ELASTICSEARCH,
    ChangeFeed,
    SearchIndex,
    publish,
    read_published,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df

DOCUMENT_SCHEMA = "abstract string, title string, publication_year int"
ACTION_SCHEMA = f"action string, filename string, {DOCUMENT_SCHEMA}"


def _read_bulk_files(folder: Path) -> list[list[dict]]:
    files = (file.read_bytes().split(b"\n") for file in folder.rglob("part-*"))
    return [
        [json.loads(line) for line in lines[:-1]] for lines in files if len(lines) > 1
    ]


def test_each_document_follows_its_action_line_in_the_same_file(spark, tmp_path):
    index = SearchIndex("grants", folder=str(tmp_path), actions_per_file=3)
    documents = [
        (f'line \n{n} "quoted" \\ \U0001d6fc ', None, None) for n in range(20)
    ] + [(None, None, None)]
    publish(create_df(DOCUMENT_SCHEMA, documents), index)

    files = _read_bulk_files(tmp_path)
    assert sum(map(len, files)) == 2 * len(documents)
    for lines in files:
        assert len(lines) in (2, 4, 6)
        assert all(action == {"index": {"_index": "grants"}} for action in lines[::2])
        assert all(
            list(source) == ["abstract", "title", "publication_year"]
            for source in lines[1::2]
        )
    assert_same_rows(read_published(spark, index), documents)


def test_publish_overwrites_existing_index(spark, tmp_path):
    index = SearchIndex(folder=str(tmp_path))
    with pytest.raises(LakeError, match="nothing has been published"):
        read_published(spark, index)
    for documents in ([("Old", "T", 2001)], [("New", "T", 2002)], []):
        assert publish(create_df(DOCUMENT_SCHEMA, documents), index) == len(documents)
        assert read_published(spark, index).collect() == documents


def test_publish_passes_server_options_to_connector(spark, monkeypatch):
    options_by_path = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, path, **options: options_by_path.update({path: options}),
    )
    # The host is a placeholder; no connection is made.
    publish(
        create_df(DOCUMENT_SCHEMA, []),
        SearchIndex(
            "grants", ELASTICSEARCH, nodes="search.invalid", port=1, wan_only=False
        ),
    )
    server_options = {
        "es.nodes": "search.invalid",
        "es.port": 1,
        "es.nodes.wan.only": False,
    }
    assert options_by_path == {
        "grants": {"format": ELASTICSEARCH, "mode": "overwrite", **server_options}
    }


def test_change_feed_writes_each_batch_to_connector_once(spark, tmp_path, monkeypatch):
    save_calls = []

    def fake_save(writer, path, **options):
        save_calls.append(
            (path, options["mode"], options["es.write.operation"], writer._df.collect())
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    feed = ChangeFeed(
        spark, SearchIndex("grants", ELASTICSEARCH, str(tmp_path)), "sync"
    )
    for _ in range(2):
        feed.write(
            create_df(
                ACTION_SCHEMA,
                [("update", "a", "New", "T", 2002), ("delete", "b", None, None, None)],
            ),
            0,
        )
    assert save_calls == [
        ("grants", "append", "index", [("a", "New", "T", 2002)]),
        ("grants", "append", "delete", [("b",)]),
    ]


def test_publish_rejects_file_format_as_connector(spark, tmp_path):
    with pytest.raises(LakeError, match="no search connector"):
        publish(create_df(DOCUMENT_SCHEMA, []), SearchIndex(str(tmp_path), "json"))


@pytest.mark.parametrize(
    ("action", "following"),
    [
        ("create", [{"abstract": "A", "title": None, "publication_year": 2001}]),
        (
            "update",
            [{"doc": {"abstract": "A", "title": None, "publication_year": 2001}}],
        ),
        ("delete", []),
    ],
)
def test_change_feed_writes_bulk_api_format(spark, tmp_path, action, following):
    feed = ChangeFeed(spark, SearchIndex("grants", folder=str(tmp_path)), "sync")
    feed.write(
        create_df(ACTION_SCHEMA, [(action, "1.xml", "A", None, 2001)]),
        feed.next_batch_no(),
    )
    assert _read_bulk_files(tmp_path) == [
        [{action: {"_index": "grants", "_id": "1.xml"}}, *following]
    ]
    assert feed.next_batch_no() == 1


def test_change_feed_applies_batches_in_order_exactly_once(spark, tmp_path):
    feed = ChangeFeed(spark, SearchIndex(folder=str(tmp_path)), "sync")
    feed.write(
        create_df(
            ACTION_SCHEMA, [("create", name, "First", "T", 2001) for name in "abc"]
        ),
        9,
    )
    feed.write(
        create_df(
            ACTION_SCHEMA,
            [("update", "a", "Second", None, 2002), ("delete", "b", None, None, None)],
        ),
        10,
    )
    feed.write(create_df(ACTION_SCHEMA, [("delete", "c", None, None, None)]), 10)
    assert_same_rows(
        feed.replay(), [("a", "Second", None, 2002), ("c", "First", "T", 2001)]
    )


def test_export_writes_one_subfolder_per_partition_value(spark, tmp_path):
    rows = [("heat", 1), ("heat", 2), ("a/b", 3), ("", 4)]
    assert_same_rows(
        export_partitioned(
            create_df("list_name string, n int", rows), "list_name", str(tmp_path)
        ),
        rows,
    )
    assert len(list(tmp_path.glob("v1/subfolder=*"))) == 3
