"""Tests that every query succeeds with the expected columns on empty input, as in a new lake."""

import json
from pathlib import Path

import pytest

from grantlake.plans import named_queries
from grantlake.plans.housekeeping import lake_table_profile
from tests.support.compare import assert_columns

EXPECTED_COLUMNS = json.loads(
    Path(__file__).with_name("result_columns.json").read_text()
)


@pytest.mark.parametrize(
    "query",
    [query for query in named_queries().values() if query is not lake_table_profile],
)
def test_empty_input_returns_expected_columns_and_no_rows(spark, empty, query):
    result_df = query(spark, empty.path)
    assert_columns(result_df, EXPECTED_COLUMNS[query.__name__])
    assert result_df.collect() == []


def test_profile_includes_columns_of_empty_tables(spark, empty):
    profile_df = lake_table_profile(spark, empty.path)
    assert_columns(profile_df, EXPECTED_COLUMNS["lake_table_profile"])
    assert [
        (row.n_rows, row.n_null, row.max_chars) for row in profile_df.collect()
    ] == [(0, 0, None)] * 8
