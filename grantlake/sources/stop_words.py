"""Reader for the stop word table, with columns ``lang`` and lowercase ``word``."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from grantlake.sources.datasets import SCHEMAS

# Maps the abstracts' language codes to the names of Spark's built-in stop word lists.
_LANGUAGES = {"en": "english", "de": "german", "fr": "french", "es": "spanish"}


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stop words from a Parquet table, or use Spark's built-in lists if no path is given."""
    if path is not None:
        return spark.read.schema(SCHEMAS["stop_words"]).parquet(path)
    rows = [
        (lang, word)
        for lang, name in _LANGUAGES.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return spark.createDataFrame(rows, SCHEMAS["stop_words"]).hint("broadcast")
