"""Hash and sort keys for values that only need to be compared or ordered."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of the combined columns, to avoid shuffling long strings or storing them in state.

    Nulls compare equal to each other and differ from every non-null value.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a decimal ratio that preserves the exact fraction's ordering and ties for counts below 10^12."""
    return numerator.cast("decimal(37, 25)") / denominator.cast("decimal(12, 0)")


def rounded_score_desc(score_col: str) -> Column:
    """Sort descending by a score rounded to nine decimals, so floating-point summation order cannot break ties."""
    return F.rint(F.col(score_col) * 1e9).desc()
