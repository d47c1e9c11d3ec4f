"""Vocabulary statistics and unsupervised text analysis of the qualified documents."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.partitioning import ensure_parallelism
from grantlake.jobs import gold
from grantlake.operators import corpus, sketches, themes, words
from grantlake.sources.datasets import create_scratch_lake, read_dataset, read_silver
from grantlake.storage.tables import (
    DOCUMENT_CLUSTERS,
    QUALIFIED_DATA,
    VOCABULARY_SKETCHES,
    WORD_FREQUENCY,
)


def gold_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold table of abstract word counts per language, excluding stop words."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    gold.count_words(lake, read_dataset(spark, data_dir, "stop_words"))
    return lake.read(WORD_FREQUENCY)


def title_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in English titles, which describe the subject more concisely than abstracts."""
    return words.count_title_words(read_silver(spark, data_dir))


def top_words_by_language_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most frequent words per language and publication year."""
    return words.top_words(
        ensure_parallelism(read_silver(spark, data_dir)),
        read_dataset(spark, data_dir, "stop_words"),
    )


def emerging_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the English words with the highest year-over-year growth in document frequency."""
    return words.fastest_growing_words(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recurring bigrams and trigrams in English abstracts."""
    return words.recurring_phrases(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate words whose document frequency is high enough to add them to their language's stop words."""
    return words.find_stop_word_candidates(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five English keywords for each document."""
    return corpus.keywords(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size and growth per language and year from stored sketches."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    gold.sketch_vocabulary(lake)
    return sketches.vocabulary_growth(lake.read(VOCABULARY_SKETCHES))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among English words (0.1% frequency threshold) without counting every word."""
    return sketches.find_heavy_hitters(
        ensure_parallelism(read_silver(spark, data_dir)),
        read_dataset(spark, data_dir, "stop_words"),
    )


def abstract_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to twelve technology clusters, and write the cluster summaries to a separate table."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    gold.cluster_documents(lake, read_dataset(spark, data_dir, "stop_words"))
    return lake.read(DOCUMENT_CLUSTERS)


def abstract_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the English abstracts, and track each theme's share by year.

    Returns one row per ``theme`` and ``publication_year``, with the theme's ``leading_words``, the year's
    ``n_documents`` and the theme's mean ``share`` across them. Documents without words have a null theme.
    """
    return themes.theme_trends(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )
