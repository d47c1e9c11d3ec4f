"""Path and filename parsing: mount points, delivery metadata and topic list entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".tgz"

# Archive names end in _<ISO week>_<delivery kind>_<first record>_<last record>.tgz.
_DELIVERY_PATTERN = r"_([0-9]{6})_([a-z]+)_([0-9]{1,18})_([0-9]{1,18})[.]tgz\z"


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def is_archive(path: Column | str) -> Column:
    """Return whether a filename or path ends with the archive suffix."""
    return F.endswith(path, F.lit(ARCHIVE_SUFFIX))


def strip_uri_scheme(path: Column | str) -> Column:
    """Remove the leading URI scheme from a path."""
    return F.regexp_replace(path, "^[a-z]+:", "")


def to_local_path(path: Column | str) -> Column:
    """Convert a ``dbfs:`` URI to its local mount path. Bronze stores archive paths in this form."""
    return F.regexp_replace(path, "^dbfs:", "/dbfs")


def base_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def delivery_week(path: Column | str) -> Column:
    """Extract the delivery week (the first six-digit token between underscores), or null if absent."""
    return _extract_or_null(path, "_([0-9]{6})_", 1)


def parse_delivery_metadata(path: Column | str) -> dict[str, Column]:
    """Extract week, kind and record range from an archive name, keyed by column name; all null if no match."""
    return {
        "delivery_week": _extract_or_null(path, _DELIVERY_PATTERN, 1),
        "delivery_kind": _extract_or_null(path, _DELIVERY_PATTERN, 2),
        "first_record": _extract_or_null(path, _DELIVERY_PATTERN, 3).cast("bigint"),
        "last_record": _extract_or_null(path, _DELIVERY_PATTERN, 4).cast("bigint"),
    }


def extract_listed_filename(line: Column | str) -> Column:
    """Extract the untrimmed second segment of a ``<folder>/<file>`` topic list line, or null if absent."""
    return F.get(F.split(line, "/", 3), 1)


def region(filename: Column | str) -> Column:
    """Extract the patent office's region code from the first two characters of a document's filename."""
    return F.substring(filename, 1, 2)
