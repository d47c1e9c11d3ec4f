"""Queries that publish the qualified documents to a search index or search them within the lake."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.partitioning import ensure_parallelism
from grantlake.jobs import gold
from grantlake.operators import search, similar_documents, synonyms
from grantlake.sinks.search_index import read_published
from grantlake.sources.datasets import (
    create_scratch_lake,
    read_bronze,
    read_dataset,
    read_silver,
)
from grantlake.storage.tables import INVERTED_INDEX, QUALIFIED_DATA


def gold_search_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the search index's bulk files with all qualified rows, and read the documents back."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    index = gold.get_default_index(lake)
    lake.register(QUALIFIED_DATA)
    gold.publish_search_index(lake, index, source=lake.name(QUALIFIED_DATA))
    return read_published(spark, index)


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the create, update and delete actions that sync the index with bronze."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    actions = gold.sync_search_index(
        lake, read_bronze(spark, data_dir), gold.get_default_index(lake)
    )
    return actions.select("filename", "action", "title", "abstract", "publication_year")


def search_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index as a gold table, so the lake can be searched without a server."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    gold.build_inverted_index(lake, read_dataset(spark, data_dir, "stop_words"))
    return lake.read(INVERTED_INDEX)


def search_ranked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches and return the top ten hits for each, ranked by BM25."""
    searches = read_dataset(spark, data_dir, "saved_searches")
    return search.ranked_hits(
        read_silver(spark, data_dir),
        searches,
        read_dataset(spark, data_dir, "stop_words"),
    )


def search_year_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that match each saved search per publication year."""
    qualified_df = ensure_parallelism(read_silver(spark, data_dir))
    searches = read_dataset(spark, data_dir, "saved_searches")
    return search.year_facets(
        qualified_df, searches, read_dataset(spark, data_dir, "stop_words")
    )


def saved_search_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose saved searches that return no results, so their owners know why no alerts are triggered."""
    qualified_df = ensure_parallelism(read_silver(spark, data_dir))
    searches = read_dataset(spark, data_dir, "saved_searches")
    return search.diagnose_searches(
        qualified_df, searches, read_dataset(spark, data_dir, "stop_words")
    )


def search_synonym_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five most contextually similar words for each word in the abstracts, for query expansion.

    Returns ``word``, ``rank``, ``suggestion`` and the cosine ``similarity`` of the two words' contexts.
    """
    return synonyms.related_words(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )


def prior_art_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five textually similar documents from earlier years for each document, for prior-art review."""
    stop_words = read_dataset(spark, data_dir, "stop_words")
    return similar_documents.closest_earlier_documents(
        read_silver(spark, data_dir), stop_words
    )
