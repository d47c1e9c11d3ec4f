"""DataFrame assertion helpers that ignore row order."""

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def assert_same_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def assert_columns(result_df: DataFrame, expected_schema: str) -> None:
    """Assert that the column names, types and order match the expected schema."""
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in result_df.dtypes)
        == expected_schema
    )
