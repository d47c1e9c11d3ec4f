"""Tests that results stay correct and partitions stay balanced under key skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantlake.algorithms.evaluation import roc_auc
from grantlake.core.ordering import OrderedGroups
from grantlake.core.partitioning import (
    KeySkew,
    apply_per_key,
    skew_join,
    ensure_parallelism,
    deduplicate_within_batches,
)
from grantlake.operators import citations, corpus, families, search
from grantlake.operators.current import with_tie_breaker
from grantlake.operators.search import inverted_index
from grantlake.session import default_settings
from grantlake.sources.datasets import SCHEMAS
from tests.support.builders import patent, qualified
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    create_bronze_df,
    create_english_stop_words_df,
    create_df,
    create_silver_df,
)

SKEWED_ROWS = [("hot" if n % 3 == 0 else f"key{n}", n) for n in range(6000)]


@pytest.fixture(autouse=True)
def many_tasks_and_no_broadcast(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def _get_largest_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_ensure_parallelism_repartitions_large_file_with_single_row_group(
    spark, tmp_path
):
    create_df("key string, n int", SKEWED_ROWS).coalesce(1).write.parquet(
        str(tmp_path / "one")
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = spark.read.parquet(str(tmp_path / "one"))
        assert (
            df.rdd.getNumPartitions() > 4 and _get_largest_partition_fraction(df) == 1
        )
        assert _get_largest_partition_fraction(ensure_parallelism(df)) == 0.25


def test_uniform_keys_are_not_flagged_as_skewed():
    assert KeySkew(create_df("key string, n int", SKEWED_ROWS), "n").is_even


def test_salted_join_splits_hot_key_and_preserves_all_matches():
    skewed_df = create_df("key string, n int", SKEWED_ROWS)
    lookup_df = create_df(
        "key string, tag int",
        itertools.product({key for key, _ in SKEWED_ROWS}, (1, 2)),
    )
    joined_df = KeySkew(skewed_df, "key").join(skewed_df, lookup_df)
    assert_same_rows(joined_df, [(*row, tag) for row in SKEWED_ROWS for tag in (1, 2)])
    assert (
        _get_largest_partition_fraction(joined_df)
        < 0.2
        < _get_largest_partition_fraction(skewed_df.join(lookup_df, "key"))
    )


def test_salted_anti_join_on_composite_key_returns_each_unmatched_row_once():
    skewed_df = create_df("key string, n int", SKEWED_ROWS).withColumn(
        "kind", F.lit("a")
    )
    lookup_df = create_df("key string, kind string", [("hot", "b"), ("key1", "a")])
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key", "kind"], "left_anti").select(
            "key", "n"
        ),
        SKEWED_ROWS[:1] + SKEWED_ROWS[2:],
    )


def _create_skewed_silver_inputs():
    return (
        create_silver_df(
            *(qualified(f"{n}.xml", f"pump a{n} b{n}") for n in range(1500))
        ),
        create_english_stop_words_df(),
    )


def _create_skewed_bronze_df():
    documents = (
        patent(
            f"N{n}", claims=[f"P{n % 3 and n}"], cites=[(f"N{n % 3 and n - 1}", "X")]
        )
        for n in range(3000)
    )
    return create_bronze_df(
        *(("a", f"{n}.xml", document) for n, document in enumerate(documents))
    )


def _build_skewed_search_query():
    documents_df, stop_words_df = _create_skewed_silver_inputs()
    return search.ranked_hits(
        documents_df,
        create_df(SCHEMAS["saved_searches"], [(1, "pump", None, None)]),
        stop_words_df,
    )


@pytest.mark.parametrize(
    ("report", "key", "n_rows"),
    [
        (lambda: corpus.keywords(*_create_skewed_silver_inputs()), "word", 4500),
        (_build_skewed_search_query, "word", 10),
        (
            lambda: citations.compute_pagerank(
                _create_skewed_bronze_df(), iterations=1
            ),
            "cited",
            3000,
        ),
        (
            lambda: families.assign_extended_families(_create_skewed_bronze_df()),
            "component",
            3000,
        ),
    ],
    ids=["keywords", "search", "citations", "families"],
)
def test_report_joins_distribute_hot_key_across_partitions(
    monkeypatch, report, key, n_rows
):
    join_results, original_join = [], KeySkew.join

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(KeySkew, "join", spy_join)
    assert report().count() == n_rows
    joined_df = next(df for df in reversed(join_results) if df.columns[0] == key)
    key_partition_counts = Counter(
        map(tuple, joined_df.select(key, F.spark_partition_id()).collect())
    )
    ((hot_key, hot_key_count),) = Counter(
        value for value, _ in key_partition_counts.elements()
    ).most_common(1)
    assert hot_key_count >= 999
    assert (
        max(n for (value, _), n in key_partition_counts.items() if value == hot_key)
        < hot_key_count / 2
    )


def test_apply_per_key_distributes_hot_key_across_partitions():
    distinct_df = apply_per_key(
        create_df("key string, n int", SKEWED_ROWS * 2), "key", lambda df: df.distinct()
    )
    assert_same_rows(distinct_df, SKEWED_ROWS)
    assert _get_largest_partition_fraction(distinct_df) < 0.2


def test_deduplicate_within_batches_reduces_duplicates_before_shuffle():
    deduplicated_rows = deduplicate_within_batches(
        create_df("key string, n int", [("copy", None)] * 3000 + SKEWED_ROWS)
    ).collect()
    assert set(deduplicated_rows) == {("copy", None), *SKEWED_ROWS}
    assert len(deduplicated_rows) < len(SKEWED_ROWS) + 10


def test_ordered_groups_compute_running_total_lag_and_lead_across_slices():
    groups = OrderedGroups(["key"], ["n"])
    sliced_df = groups.slice(
        create_df(
            "key string, n int", random.Random(0).sample(SKEWED_ROWS, len(SKEWED_ROWS))
        )
    )
    result_df = groups.following(
        groups.previous(groups.running_total(sliced_df, "total", "n"), "before", "n"),
        "after",
        "n",
    )

    hot_values = [n for key, n in SKEWED_ROWS if key == "hot"]
    expected = [(n, n, None, None) for key, n in SKEWED_ROWS if key != "hot"]
    expected += zip(
        hot_values,
        itertools.accumulate(hot_values),
        [None, *hot_values],
        [*hot_values[1:], None],
    )
    assert_same_rows(result_df.select("n", "total", "before", "after"), expected)
    assert sliced_df.filter("key = 'hot'").select("slice_no").distinct().count() > 3


def test_tie_breaker_uses_xml_only_for_duplicate_archive_members():
    bronze_df = create_bronze_df(
        ("a", "1.xml", "<x/>"), ("a", "1.xml", "<y/>"), ("b", "1.xml", "<z/>")
    )
    assert_same_rows(
        with_tie_breaker(bronze_df).select("tie_breaker"), [("<x/>",), ("<y/>",), ("",)]
    )


@pytest.mark.parametrize(
    ("block_size", "section_bits"), [(3, 4), (50, 2)], ids=["long runs", "short runs"]
)
def test_inverted_index_builds_full_sorted_posting_blocks_for_frequent_word(
    block_size, section_bits
):
    texts = {
        f"{n}.xml": "pump " * (1 + n % 2) + "seal" * (n % 7 == 0) for n in range(200)
    }
    documents_df = create_silver_df(
        *(qualified(name, text) for name, text in texts.items())
    )
    expected = []
    for word in ("pump", "seal"):
        postings = [
            f"{name}:{texts[name].count(word)}"
            for name in sorted(texts)
            if word in texts[name]
        ]
        blocks = [
            postings[start : start + block_size]
            for start in range(0, len(postings), block_size)
        ]
        expected += [
            (word, n, len(block), len(postings), ",".join(block))
            for n, block in enumerate(blocks)
        ]
    assert_same_rows(
        inverted_index(
            documents_df, create_english_stop_words_df(), block_size, section_bits
        ),
        expected,
    )


def test_roc_auc_gives_ties_half_credit_and_requires_both_classes():
    rows = [
        ("a", 0.9, 1),
        ("a", 0.5, 1),
        ("a", 0.5, 0),
        ("a", 0.0, 0),
        ("a", 0.7, None),
        ("b", 0.1, 1),
    ]
    auc_df = roc_auc(create_df("topic string, score double, label int", rows), "topic")
    assert_same_rows(auc_df, [("a", 2, 2, 0.875), ("b", 1, 0, None)])
