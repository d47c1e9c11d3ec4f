"""Queries on the titles, abstracts, formulas and dates of bronze documents."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import contents, glossary
from grantlake.sources.datasets import read_bronze, read_dataset


def document_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all titles with their position, language and attributes."""
    return contents.all_titles(read_bronze(spark, data_dir))


def english_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles whose language code contains ``en``, with the strictest match rule the code satisfies."""
    return contents.titles_in_language(
        read_bronze(spark, data_dir), language="en", loosest_test="contains"
    )


def english_title_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display title per bronze row: the English title or a fallback value."""
    return contents.display_titles(read_bronze(spark, data_dir))


def title_if_english_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first title of each document that has an English abstract."""
    return contents.get_first_titles(read_bronze(spark, data_dir))


def fourth_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourth title of each document that has more than the usual three."""
    return contents.get_titles_at_position(read_bronze(spark, data_dir), position=3)


def formula_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of the formulas in description headings."""
    return contents.heading_formulas(read_bronze(spark, data_dir))


def abstract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abstract paragraphs in all languages as plain text."""
    return contents.all_paragraphs(read_bronze(spark, data_dir))


def grant_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's raw grant date into a date and a publication year."""
    return contents.checked_grant_dates(read_bronze(spark, data_dir))


def title_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive English-German and English-French word pairs from the parallel titles."""
    return glossary.find_translations(
        read_bronze(spark, data_dir), read_dataset(spark, data_dir, "stop_words")
    )
