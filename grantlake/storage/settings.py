"""Lake settings, which are fixed at creation time."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.errors import LakeError
from grantlake.storage.tables import BRONZE, GOLD, SILVER

#: Formats that preserve nested values, distinguish null from empty, and allow moving files between tables.
TABLE_FORMATS = ("parquet", "orc")
#: For each partition granularity, the regex for the date that follows the region code in a document's filename.
PERIODS = {"year": "(?:19|20)[0-9]{2}", "month": "(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])"}


@dataclass(frozen=True)
class LakeSettings:
    """The table file format, the database names of the three layers, and the partition granularity."""

    table_format: str = "parquet"
    bronze: str = BRONZE
    silver: str = SILVER
    gold: str = GOLD
    period: str = "year"

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS or self.period not in PERIODS:
            raise LakeError(
                f"the format must be one of {TABLE_FORMATS}, and the period one of {tuple(PERIODS)}"
            )
        database_names = {self.bronze, self.silver, self.gold}
        if len(database_names) < 3 or not all(
            re.fullmatch("[a-z][a-z0-9_]*", name) for name in database_names
        ):
            raise LakeError(
                "the databases need three different names of lower-case letters, digits and underscores"
            )

    def database(self, layer: str) -> str:
        """Return the configured database name for a table's declared layer."""
        return {BRONZE: self.bronze, SILVER: self.silver, GOLD: self.gold}.get(
            layer, layer
        )

    def partition(self) -> Column:
        """Return the period in ``filename``, or ``other``. This limits a table to a few thousand partitions."""
        period = F.regexp_extract("filename", f"^..({PERIODS[self.period]})", 1)
        return F.when(period != "", period).otherwise("other")
