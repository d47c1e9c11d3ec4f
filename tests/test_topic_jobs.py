"""Tests for the tables that topic list profiling writes in addition to the parsed lines."""

from datetime import date

from grantlake.jobs import topics
from grantlake.storage.tables import LIST_LINES_PER_DATE, UNDATED_LIST_LINES
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def test_profile_lists_writes_undated_lines_and_counts_per_date(lake):
    paths = [
        "f/EP201907a.xml",
        "f/EP201907a.xml",
        "g/US202001b.xml",
        "f/EP201913c.xml",
        "no folder",
    ]
    topics.profile_lists(
        lake,
        create_df(
            "list_name string, path string",
            [("heat.positive.txt", path) for path in paths],
        ),
    )
    assert_same_rows(
        lake.read(UNDATED_LIST_LINES).select("path"),
        [("f/EP201913c.xml",), ("no folder",)],
    )
    assert_same_rows(
        lake.read(LIST_LINES_PER_DATE),
        [(date(2019, 7, 1), 2), (date(2020, 1, 1), 1), (None, 2)],
    )
