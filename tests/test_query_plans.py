"""Tests for the physical plan properties that determine query cost on large tables."""

import re

import pytest

from grantlake.operators import contents, quality, topic_lists, words
from grantlake.operators.current import current_documents
from grantlake.sources.datasets import read_dataset
from tests.support.frames import get_physical_plan


@pytest.fixture
def table(spark, sample):
    return lambda name: read_dataset(spark, sample.path, name)


def _get_plan_nodes(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def _get_read_schemas(df) -> str:
    return " ".join(
        re.findall(r"^ReadSchema: (.*)", get_physical_plan(df), re.MULTILINE)
    )


def test_list_coverage_prunes_document_scans_to_filename(table):
    coverage_df = topic_lists.list_coverage(
        table("path_lists"), table("qualified_data"), table("raw_data")
    )
    assert _get_read_schemas(coverage_df).count("struct<filename:string>") == 2


@pytest.mark.parametrize(
    "report",
    [
        contents.all_titles,
        contents.titles_in_language,
        contents.display_titles,
        contents.heading_formulas,
        contents.all_paragraphs,
        contents.checked_grant_dates,
        quality.positional_rejects,
        quality.rule_disagreements,
        quality.broken_field_rules,
    ],
)
def test_flat_reports_parse_once_without_shuffle(table, report):
    nodes = _get_plan_nodes(report(table("raw_data")))
    assert [node for node in nodes if "Python" in node] == ["ArrowEvalPython"]
    assert "Exchange" not in nodes


def test_current_documents_prunes_versions_and_drops_xml_before_shuffle(table):
    documents_df = current_documents(table("raw_data"), "titles")
    assert _get_plan_nodes(documents_df).count("WindowGroupLimit") == 2
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", get_physical_plan(documents_df), re.MULTILINE
    )
    assert exchange_inputs and not any(
        "xml_value" in columns for columns in exchange_inputs
    )


def test_count_words_uses_one_shuffle_and_no_python_udf(table):
    counts_df = words.count_words(
        words.paragraphs(table("qualified_data")), table("stop_words")
    )
    assert _get_plan_nodes(counts_df).count("Exchange") == 1
    assert "Python" not in get_physical_plan(
        counts_df
    ) and "title" not in _get_read_schemas(counts_df)
