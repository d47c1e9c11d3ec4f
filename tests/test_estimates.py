"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter

import pytest

from grantlake.jobs import gold
from grantlake.operators import layout, sketches
from grantlake.plans.housekeeping import approx_document_sizes
from grantlake.plans.schema import xml_schema_sampled
from grantlake.plans.vocabulary import approx_frequent_words, approx_vocabulary_size
from grantlake.sources.datasets import create_scratch_lake
from grantlake.storage.tables import QUALIFIED_DATA, RAW_DATA, VOCABULARY_SKETCHES
from tests.support import brute_force
from tests.support.brute_force import (
    content_words,
    english_abstract,
    group_by_key,
    words,
)
from tests.support.builders import qualified
from tests.support.compare import assert_same_rows
from tests.support.data_folder import DataFolder


def _group_words_by_language_and_year(data):
    return group_by_key(
        (
            (
                "und" if abstract["_lang"] is None else abstract["_lang"],
                row.publication_year,
            ),
            word,
        )
        for row in data.qualified_data
        for abstract in row.abstract or []
        if abstract and row.publication_year is not None
        for paragraph in abstract["p"] or []
        for word in words(paragraph)
    )


def _expected_distinct_word_count(words_by_lang_year, lang, start_year, end_year):
    distinct_words = {
        word
        for (code, year), tokens in words_by_lang_year.items()
        if code == lang and start_year <= year <= end_year
        for word in tokens
    }
    return pytest.approx(len(distinct_words), rel=0.05, abs=2)


def test_vocabulary_estimates_are_within_five_percent(spark, data):
    words_by_lang_year = _group_words_by_language_and_year(data)
    rows = approx_vocabulary_size(spark, data.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(words_by_lang_year)
    for lang, year, n_occurrences, approx_words, approx_words_to_date in rows:
        assert n_occurrences == len(words_by_lang_year[lang, year])
        assert approx_words == _expected_distinct_word_count(
            words_by_lang_year, lang, year, year
        )
        assert approx_words_to_date == _expected_distinct_word_count(
            words_by_lang_year, lang, 0, year
        )


def test_stored_sketches_estimate_vocabulary_for_year_range(spark, sample):
    lake = create_scratch_lake(spark, sample.path, QUALIFIED_DATA)
    gold.sketch_vocabulary(lake)
    rows = sketches.vocabulary_between(
        lake.read(VOCABULARY_SKETCHES), 2010, 2015
    ).collect()
    assert len(rows) > 2
    for row in rows:
        assert row.approx_words == _expected_distinct_word_count(
            _group_words_by_language_and_year(sample), row.lang, 2010, 2015
        )


def _check_frequent_words(spark, data):
    counts = Counter(
        w
        for row in data.qualified_data
        for w in content_words(data, english_abstract(row.abstract))
    )
    total = counts.total()
    rows = approx_frequent_words(spark, data.path).collect()
    assert {row.n_total for row in rows} == {total}
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for row in rows:
        assert counts[row.word] >= total / 2000
        assert abs(row.approx_n - counts[row.word]) <= total / 2000


def test_frequent_word_counts_are_within_error_bounds(spark, data):
    _check_frequent_words(spark, data)


def test_frequent_words_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def make_text(n):
        return " ".join(
            [f"rare{n}x{i}" for i in range(100)]
            + [f"common{k}" for k in range(1, 40) if n % k == 0]
        )

    rows = [qualified(f"{n}.xml", make_text(n)) for n in range(2000)]
    _check_frequent_words(spark, DataFolder.write(tmp_path, {"qualified_data": rows}))


def test_size_percentiles_are_observed_values_within_rank_error(spark, data):
    sizes_by_week = group_by_key(
        (brute_force.week_of(row.file_path) or "unknown", len(row.xml_value.encode()))
        for row in data.raw_data
        if row.xml_value
    )
    rows = approx_document_sizes(spark, data.path).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (w, len(s), sum(s), max(s)) for w, s in sizes_by_week.items()
    )
    for row in rows:
        sizes = sizes_by_week[row.delivery_week]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in sizes
            assert (
                sum(size <= estimate for size in sizes) / len(sizes) >= quantile - 0.005
            )
            assert (
                sum(size < estimate for size in sizes) / len(sizes) <= quantile + 0.005
            )


def test_sampling_includes_all_rows_of_small_table(spark, data):
    n_documents = len(brute_force.well_formed(data))
    expected = [
        (path, n / n_documents, is_array)
        for path, n, is_array, _ in brute_force.xml_schema_inference(data)
    ]
    assert_same_rows(xml_schema_sampled(spark, data.path), expected)


def test_sampling_is_unbiased_with_duplicates_and_independent_of_partitioning(spark):
    rows = [
        ("a", f"{n}.xml", "<r><few/><few/></r>" if n % 20 == 0 else "<r><most/></r>")
        for n in range(20_000)
    ]
    bronze_df = spark.createDataFrame(
        rows + [("a", "copy.xml", "<r><copied/></r>")] * 10_000, RAW_DATA.schema
    )

    estimates = sorted(layout.sample_layout(bronze_df, seed=1).collect())

    expected_shares = [
        ("/r", 1, False),
        ("/r/copied", 1 / 3, False),
        ("/r/few", 1 / 30, True),
        ("/r/most", 19 / 30, False),
    ]
    assert estimates == [
        (path, pytest.approx(share, abs=0.03), is_array)
        for path, share, is_array in expected_shares
    ]
    assert (
        sorted(layout.sample_layout(bronze_df.repartition(7), seed=1).collect())
        == estimates
    )
    assert sorted(layout.sample_layout(bronze_df, seed=2).collect()) != estimates
