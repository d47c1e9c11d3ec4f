"""Queries on the manually curated topic lists: data quality, document lookup and classification."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.scratch import create_scratch_folder
from grantlake.jobs import topics
from grantlake.operators import corpus, topic_lists
from grantlake.sinks.exports import export_partitioned
from grantlake.sources.datasets import create_scratch_lake, read_dataset, read_silver
from grantlake.storage.tables import LIST_CLOSENESS, QUALIFIED_DATA, TOPIC_SCORES


def path_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed files per month, overall and per region."""
    return topic_lists.monthly_counts(read_dataset(spark, data_dir, "path_lists"))


def path_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list entries whose month cannot be parsed, with the reason, so they can be corrected."""
    return topic_lists.undated_lines(read_dataset(spark, data_dir, "path_lists"))


def listed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each list's qualified documents, partitioned by list name, and read them back."""
    path_lists = read_dataset(spark, data_dir, "path_lists")
    documents = topic_lists.resolve_lists(path_lists, read_silver(spark, data_dir))
    return export_partitioned(
        documents, "list_name", create_scratch_folder(spark, "listed-documents").path
    )


def path_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's files by status: in silver, in bronze only, missing or conflicting."""
    return topic_lists.list_coverage(
        read_dataset(spark, data_dir, "path_lists"),
        read_silver(spark, data_dir),
        read_dataset(spark, data_dir, "raw_data"),
    )


def topic_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's listed documents per publication year, with their share of all documents."""
    return topic_lists.yearly_shares(
        read_dataset(spark, data_dir, "path_lists"), read_silver(spark, data_dir)
    )


def topic_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty words that best distinguish each positive list's documents from the rest of the corpus."""
    return corpus.distinctive_words(
        read_silver(spark, data_dir),
        read_dataset(spark, data_dir, "path_lists"),
        read_dataset(spark, data_dir, "stop_words"),
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on each topic's two lists, score every document, and write test AUCs to a gold table."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    path_lists = read_dataset(spark, data_dir, "path_lists")
    topics.classify_documents(
        lake, path_lists, read_dataset(spark, data_dir, "stop_words")
    )
    return lake.read(TOPIC_SCORES)


def topic_positive_only_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's similarity to each positive list, and write held-out AUCs to a gold table."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    path_lists = read_dataset(spark, data_dir, "path_lists")
    topics.suggest_additions(
        lake, path_lists, read_dataset(spark, data_dir, "stop_words")
    )
    return lake.read(LIST_CLOSENESS)
