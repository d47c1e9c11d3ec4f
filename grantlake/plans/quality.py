"""Data quality queries for the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.jobs import silver
from grantlake.operators import quality
from grantlake.sources.datasets import create_scratch_lake, read_bronze
from grantlake.storage.tables import RAW_DATA, REJECTED_XML


def xml_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that cannot be parsed as patent documents, and return them with the rejection reason."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.screen(lake)
    return lake.read(REJECTED_XML)


def unqualified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows rejected by the positional rules, with the rejection reason."""
    return quality.positional_rejects(read_bronze(spark, data_dir))


def title_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows where positional and language-based title selection disagree on the title or qualification status."""
    return quality.rule_disagreements(read_bronze(spark, data_dir))


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field validation failures for each document."""
    return quality.broken_field_rules(read_bronze(spark, data_dir))


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by language sequence to show unexpected codes and how often the standard order is used."""
    return quality.language_sequences(read_bronze(spark, data_dir))


def archive_qualification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per archive that pass each stage from bronze to a dated, qualified document."""
    return quality.qualification_funnel(read_bronze(spark, data_dir))


def qualified_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and qualified documents by region and publication year, with subtotals."""
    return quality.qualified_counts(read_bronze(spark, data_dir))


def miscoded_english_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that would qualify if codes such as ``EN`` or ``en-GB`` were treated as English."""
    return quality.miscoded_english(read_bronze(spark, data_dir))
