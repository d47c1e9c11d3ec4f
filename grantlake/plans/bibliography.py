"""Queries on the grants, applicants, citations and patent families of bronze documents."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import bibliography, citations, families
from grantlake.sources.datasets import read_bronze, read_dataset


def grants_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grants and the time from filing to grant per technical subclass and year."""
    return bibliography.grants_per_subclass(read_bronze(spark, data_dir))


def top_applicants_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten applicants with the most grants in each year."""
    return bibliography.top_applicants(read_bronze(spark, data_dir))


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each publication is cited, including publications missing from the lake."""
    return citations.citation_totals(read_bronze(spark, data_dir))


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each publication's influence using twenty iterations of PageRank."""
    return citations.compute_pagerank(read_bronze(spark, data_dir))


def topic_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's prior art: all documents reachable from its positive list in the citation graph."""
    return citations.find_prior_art(
        read_bronze(spark, data_dir), read_dataset(spark, data_dir, "path_lists")
    )


def citation_flows_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report citation flows between technical subclasses and the age of the cited filings."""
    return citations.subclass_flows(read_bronze(spark, data_dir))


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into extended families by shared priority claims."""
    return families.assign_extended_families(read_bronze(spark, data_dir))


def family_english_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing English titles from other members of the same patent family."""
    return families.impute_titles_from_family(read_bronze(spark, data_dir))
