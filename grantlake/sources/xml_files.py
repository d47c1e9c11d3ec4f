"""Reader for standalone XML files that each contain multiple documents."""

from pyspark.sql import DataFrame

from grantlake.functions.xml import XmlField, iter_elements
from grantlake.sources.binary_files import expand_files


def read_xml_rows(
    files_df: DataFrame, row_tag: str, schema: XmlField, encoding: str | None = None
) -> DataFrame:
    """Return ``path`` and a record parsed with ``schema`` for each outermost ``row_tag`` element in each file.

    Files are parsed incrementally, so they can be of any size. A malformed file yields the elements completed
    before the first parse error. ``encoding`` overrides the encoding declared in the files.
    """
    parse_element = schema.read
    return expand_files(
        files_df,
        lambda file: map(parse_element, iter_elements(file, row_tag, encoding)),
        schema.data_type,
    )
