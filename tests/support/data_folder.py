"""Access to a folder of Parquet datasets as Python rows and DuckDB views."""

from collections import namedtuple
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_ABSTRACTS_TYPE = pa.list_(pa.struct({"_lang": _TEXT, "p": pa.list_(_TEXT)}))
_COLUMN_TYPES_BY_TABLE = {
    "archives": {
        "path": _TEXT,
        "modification_time": _TIME,
        "length": pa.int64(),
        "content": pa.binary(),
    },
    "mount_listing": {
        "path": _TEXT,
        "name": _TEXT,
        "size": pa.int64(),
        "modification_time": _TIME,
    },
    "raw_data": {"file_path": _TEXT, "filename": _TEXT, "xml_value": _TEXT},
    "xml_files": {"path": _TEXT, "content": _TEXT},
    "qualified_data": {
        "filename": _TEXT,
        "file_path": _TEXT,
        "title": _TEXT,
        "abstract": _ABSTRACTS_TYPE,
        "publication_year": pa.int32(),
    },
    "path_lists": {"list_name": _TEXT, "path": _TEXT},
    "stop_words": {"lang": _TEXT, "word": _TEXT},
    "saved_searches": {
        "search_id": pa.int64(),
        "query_text": _TEXT,
        "year_from": pa.int32(),
        "year_to": pa.int32(),
    },
}


class DataFolder:
    """A folder of test datasets, each exposed as an attribute holding a list of named tuples."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        for name, columns in _COLUMN_TYPES_BY_TABLE.items():
            row_type = namedtuple(name, columns)
            setattr(
                self,
                name,
                [
                    row_type(**row)
                    for row in pq.read_table(f"{path}/{name}.parquet").to_pylist()
                ],
            )

    @classmethod
    def write(cls, path: Path, tables: dict[str, list[tuple]]) -> "DataFolder":
        """Write each dataset to ``path`` as Parquet. Datasets missing from ``tables`` are written empty."""
        for name, columns in _COLUMN_TYPES_BY_TABLE.items():
            rows = [
                dict(zip(columns, row, strict=True)) for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)), path / f"{name}.parquet"
            )
        return cls(path)

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query against the datasets and return the column names and rows."""
        with duckdb.connect() as connection:
            for name in _COLUMN_TYPES_BY_TABLE:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            result = connection.sql(query)
            return result.columns, result.fetchall()
