"""Strict date parsing. Malformed input returns null; it never raises an error or gets coerced to a valid date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(text: Column | str) -> Column:
    """Parse exactly eight ASCII digits as a yyyyMMdd date, or return null if invalid."""
    digits = F.regexp_extract(text, r"\A(?!0000)[0-9]{8}\z", 0)
    # Unlike pattern-based parsing, the cast does not depend on the session's time parser policy.
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_compact_month(text: Column | str) -> Column:
    """Parse exactly six ASCII digits (yyyyMM) as the first day of that month, or return null if invalid."""
    return parse_compact_date(F.concat(text, F.lit("01")))


def iso_week(date: Column | str) -> Column:
    """Format a date as its ISO week-year and week number (yyyyww)."""
    return F.format_string(
        "%04d%02d", F.extract(F.lit("YEAROFWEEK"), date), F.weekofyear(date)
    )
