"""Tests for exact queries, using DuckDB as the reference where SQL can express them and Python otherwise."""

from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover

from grantlake.plans import (
    bibliography,
    contents,
    curation,
    housekeeping,
    quality,
    schema,
    search,
    topics,
    vocabulary,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL_REFERENCE = [
    housekeeping.lake_table_profile,
    vocabulary.gold_word_frequency,
    vocabulary.top_words_by_language_year,
    vocabulary.emerging_words,
    vocabulary.frequent_phrases,
    vocabulary.stop_word_candidates,
    vocabulary.document_keywords,
    search.gold_search_publish,
    search.search_inverted_index,
    search.search_ranked_results,
    search.search_year_facets,
    search.saved_search_health,
    topics.path_counts_by_month,
    topics.path_bad_dates,
    topics.listed_documents,
    topics.path_list_coverage,
    topics.topic_share_by_year,
    topics.topic_distinctive_words,
]
QUERIES_WITH_REFERENCE_MODEL = [
    schema.xml_schema_inference,
    schema.silver_nested_view,
    schema.xml_schema_drift,
    contents.document_titles,
    contents.english_titles,
    contents.english_title_or_fallback,
    contents.title_if_english_abstract,
    contents.fourth_title,
    contents.formula_titles,
    contents.abstract_paragraphs,
    contents.grant_dates,
    contents.title_glossary,
    quality.xml_parse_quarantine,
    quality.unqualified_documents,
    quality.title_rule_disagreement,
    quality.document_validation,
    quality.language_coverage,
    quality.archive_qualification_funnel,
    quality.qualified_by_region_year,
    quality.miscoded_english_documents,
    curation.silver_curate,
    curation.silver_qualified_data,
    curation.silver_upsert,
    curation.lake_incremental_update,
    curation.document_version_history,
    curation.corrections_by_week,
    curation.silver_bibliography_tables,
    curation.silver_description_sections,
    bibliography.grants_by_class_year,
    bibliography.top_applicants_by_year,
    bibliography.citation_counts,
    bibliography.citation_rank,
    bibliography.topic_citation_reach,
    bibliography.citation_flows_by_class,
    bibliography.patent_families,
    bibliography.family_english_titles,
    search.search_index_sync,
]


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_MODEL)
def test_query_matches_reference_model(spark, data, query):
    expected = list(getattr(brute_force, query.__name__)(data))
    assert expected
    assert_same_rows(query(spark, data.path), expected)


def test_title_word_frequency_excludes_spark_default_stop_words(spark, data):
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    counts = Counter(
        word for row in data.qualified_data for word in brute_force.words(row.title)
    )
    expected = [(word, n) for word, n in counts.items() if word not in stop_words]
    assert_same_rows(vocabulary.title_word_frequency(spark, data.path), expected)
