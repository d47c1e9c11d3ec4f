"""End-to-end CLI tests, from ingesting a landing folder to querying the lake with SQL."""

import json

import pytest

from grantlake.cli import main
from grantlake.plans.contents import grant_dates
from grantlake.storage.tables import DAILY_DELIVERIES, QUALIFIED_DATA, RAW_DATA
from tests.support.builders import patent, tar


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    for week in (202401, 202402):
        (tmp_path / "landing" / f"feed_{week}_upd_1_1.tgz").write_bytes(
            tar([(f"{week}.xml", patent())])
        )
    return str(tmp_path / "landing")


def test_build_creates_lake_queryable_with_sql(spark, lake, landing, tmp_path):
    main(["build", landing, lake.root.path])
    output_path = str(tmp_path / "counts")
    main(
        [
            "sql",
            lake.root.path,
            "SELECT word, n FROM l_gold.word_frequency",
            "--output",
            output_path,
        ]
    )
    assert dict(spark.read.parquet(output_path).collect()) == {
        "pump": 2,
        "moves": 2,
        "water": 2,
    }


def test_named_queries_read_current_table_versions(spark, lake, landing):
    main(["ingest", landing, lake.root.path])
    main(["rebalance", lake.root.path])
    assert [
        row.publication_year for row in grant_dates(spark, lake.root.path).collect()
    ] == [2019, 2019]


def test_landing_folder_is_monitored_and_reconciled_with_bronze(
    spark, lake, landing, capsys
):
    main(["monitor", landing, lake.root.path])
    assert spark.sql(
        f"SELECT sum(n_archives), sum(n_late) FROM {DAILY_DELIVERIES}"
    ).first() == (2, 2)
    main(["ingest", landing, lake.root.path, "--first", "1"])
    main(["reconcile", landing, lake.root.path])
    stdout = capsys.readouterr().out
    assert stdout.count("not_loaded") == 1 and "unlisted" not in stdout


def test_merge_syncs_by_document_id_and_rejects_index_without_ids(
    lake, landing, tmp_path
):
    main(["build", landing, lake.root.path, "--glob", "*_202401_*"])
    main(["resume", landing, lake.root.path])
    main(["merge", lake.root.path])

    def read_bulk_actions(folder):
        files = (tmp_path / "lake/search/patents" / folder).rglob("part-*")
        return [
            json.loads(line)
            for file in files
            for line in file.read_text().splitlines()[::2]
        ]

    assert read_bulk_actions("v1") == [
        {"index": {"_index": "patents", "_id": "202401.xml"}}
    ]
    assert read_bulk_actions("sync") == [
        {"create": {"_index": "patents", "_id": "202402.xml"}}
    ]
    assert lake.read(QUALIFIED_DATA).count() == 2
    main(["publish", lake.root.path, "--no-by-filename"])
    with pytest.raises(SystemExit, match="no ids"):
        main(["merge", lake.root.path])


def test_orc_lake_adopts_existing_table_and_exposes_nested_documents(
    spark, lake, landing, tmp_path, capsys
):
    orc_lake_path = str(tmp_path / "other")
    main(["ingest", landing, lake.root.path])
    main(
        [
            "create",
            orc_lake_path,
            "--table-format",
            "orc",
            "--databases",
            "raw",
            "clean",
            "served",
        ]
    )
    main(["adopt", orc_lake_path, "--raw-data", lake.name(RAW_DATA)])
    main(["nest", orc_lake_path])
    main(
        [
            "sql",
            orc_lake_path,
            "SELECT parsed_xml.abstract.p FROM clean.nested_documents",
        ]
    )
    assert capsys.readouterr().out.count("A pump moves water.") == 2


def test_resume_completes_partial_load_and_compact_removes_duplicates(lake, landing):
    steps = [
        (["ingest", landing, lake.root.path, "--first", "1"], 1),
        (["resume", landing, lake.root.path], 2),
        (["watch", landing, lake.root.path], 4),
        (["compact", lake.root.path], 2),
    ]
    for arguments, expected_count in steps:
        main(arguments)
        assert lake.read(RAW_DATA).count() == expected_count


def test_list_and_query_commands_print_results(spark, landing, awkward, capsys):
    main(["list", landing])
    assert "202402" in capsys.readouterr().out
    main(["query", "path_bad_dates", awkward.path, "--rows", "500"])
    assert "no_folder" in capsys.readouterr().out


def test_unknown_query_exits_and_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        main(["query", "everything", "data"])
    assert "gold_word_frequency" in capsys.readouterr().err
