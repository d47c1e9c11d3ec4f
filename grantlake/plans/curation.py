"""Queries that run the silver jobs and read back their output tables."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.partitioning import ensure_parallelism
from grantlake.functions.text import english_abstract
from grantlake.jobs import gold, silver
from grantlake.jobs.build import update_lake
from grantlake.operators.versions import weekly_corrections
from grantlake.sinks.search_index import read_index
from grantlake.sources.datasets import create_scratch_lake, read_bronze, read_dataset
from grantlake.storage.tables import (
    CURATED_DATA,
    DESCRIPTION_SECTIONS,
    DOCUMENT_HISTORY,
    QUALIFIED_DATA,
    RAW_DATA,
)


def silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each bronze row's title, language marker, grant date and qualification status by the positional rules."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.curate(lake)
    return lake.read(CURATED_DATA).drop("titles", "abstract")


def silver_qualified_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source table for gold: rows with an English title and abstract, plus their publication year."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.qualify(lake)
    qualified_df = lake.read(QUALIFIED_DATA).withColumn("abstract", english_abstract())
    return qualified_df.select(
        "file_path", "filename", "title", "abstract", "publication_year"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into the qualified table: upsert new and corrected documents and delete disqualified ones."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    silver.merge(lake, read_bronze(spark, data_dir))
    return lake.read(QUALIFIED_DATA).withColumn("abstract", english_abstract())


def lake_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake from the given bronze and silver, ingest the archives, and return the updated index contents."""
    lake = create_scratch_lake(spark, data_dir, QUALIFIED_DATA)
    stop_words = read_dataset(spark, data_dir, "stop_words")
    lake.replace(RAW_DATA, read_dataset(spark, data_dir, "raw_data"))
    gold.count_words(lake, stop_words)
    gold.publish_search_index(lake, gold.get_default_index(lake), by_filename=True)
    archives = ensure_parallelism(read_dataset(spark, data_dir, "archives"))
    return read_index(
        spark, update_lake(lake, archives, stop_words, update_id="newest")
    )


def document_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the history of each document's English title, abstract and grant date across redeliveries."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.record_history(lake)
    return lake.read(DOCUMENT_HISTORY)


def corrections_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and corrected documents per delivery week to detect upstream changes to a field."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.record_history(lake)
    return weekly_corrections(lake.read(DOCUMENT_HISTORY))


def silver_bibliography_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current documents' classes, applicants, citations and priorities into child tables."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.split_bibliography(lake)
    return silver.read_bibliography(lake)


def silver_description_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-text table by splitting each current document's description into headings and bodies."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.split_descriptions(lake)
    return lake.read(DESCRIPTION_SECTIONS)
