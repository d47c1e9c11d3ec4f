"""Reader for manually curated topic lists: text files with one ``<folder>/<file>`` line per document."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.functions.paths import base_name
from grantlake.sources.binary_files import FileLabel


def read_topic_lists(
    spark: SparkSession,
    folder: str,
    label: FileLabel = base_name,
    line_sep: str | None = None,
) -> DataFrame:
    """Return ``list_name`` and ``path`` for every line of every file under ``folder``, including blank lines.

    Each list is named after its file. If ``line_sep`` is not set, LF, CR and CRLF are all line separators.
    """
    lines_df = spark.read.text(
        folder, lineSep=line_sep, recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS location",
        "value AS path",
    )
    return lines_df.select(label("location").alias("list_name"), "path")
