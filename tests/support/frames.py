"""Small DataFrames and their plans."""

import contextlib
import io
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantlake.storage.tables import QUALIFIED_DATA, RAW_DATA


def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Return the rows in the active session. Going through Arrow spares every scan a Python worker."""
    columns = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(columns.names, row, strict=True)) for row in rows],
        to_arrow_schema(columns),
    )
    return SparkSession.active().createDataFrame(table, columns)


def create_bronze_df(*rows: tuple) -> DataFrame:
    """Return rows of archive, member name and XML as bronze."""
    return create_df(RAW_DATA.schema, rows)


def create_silver_df(*rows: tuple) -> DataFrame:
    """Return rows of the qualified table."""
    return create_df(QUALIFIED_DATA.schema, rows)


def create_english_stop_words_df(*words: str) -> DataFrame:
    """Return a stop list for English alone."""
    return create_df("lang string, word string", [("en", word) for word in words])


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan with the details of its nodes."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


@contextlib.contextmanager
def unreadable(folder: Path, pattern: str) -> Iterator[None]:
    """Fill the matching files with zeros during the block, so that a job which opens one of them fails."""
    contents = {file: file.read_bytes() for file in folder.glob(pattern)}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)
