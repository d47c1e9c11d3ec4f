"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from grantlake.llm import jaccard_join, queries
from grantlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    apply_random_edits,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support.frames import get_physical_plan


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    )


def all_similar_pairs(shingle_sets, threshold):
    exact_threshold = Fraction(str(threshold))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if min(len(a), len(b)) > 0.99 * threshold * max(len(a), len(b)):
            n_shared = len(a & b)
            if (
                n_shared
                and Fraction(n_shared, len(a) + len(b) - n_shared) >= exact_threshold
            ):
                yield i, j, n_shared / (len(a) + len(b) - n_shared)


def brute_force(rows, similarity):
    """Yield (doc_id, n_shingles, component_id) for each row."""
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j, _ in all_similar_pairs(shingle_sets, similarity.threshold):
        old_label, new_label = labels[i], labels[j]
        labels = [new_label if label == old_label else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicate_rows(seed):
    """Generate near-duplicate clusters, revision chains and short small-vocabulary texts, many near the threshold."""
    rng = random.Random(seed)
    texts = [
        " ".join(rng.choices("aAbcdefg", k=rng.randrange(1, 12))) for _ in range(80)
    ]
    for _ in range(8):
        base_text = random_text(rng, rng.randrange(30, 200))
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(15)
        ]
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8), SimilarityConfig(1, 0.75)],
)
def test_components_match_brute_force(spark, similarity):
    rows = [
        *make_near_duplicate_rows(similarity.width),
        *EDGE_CASE_ROWS,
        (None, "A row that is here\ttwice"),
        (-1, "É"),
        (-2, "é"),
    ]
    result = similarity_components(make_documents_df(spark, rows), similarity)
    assert_rows(
        result.select("doc_id", "n_shingles", "component_id"),
        brute_force(rows, similarity),
    )


def test_pairs_and_membership_match_brute_force(spark):
    rows = [
        *make_near_duplicate_rows(7),
        (900, "a b c d e f g h i j k l"),
        (901, "a b c d e f g h i j k"),
    ]
    set_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    ids = list(set_ids.values())
    expected = [
        (*sorted([ids[i], ids[j]]), jaccard)
        for i, j, jaccard in all_similar_pairs(list(set_ids), 0.9)
    ]
    pairs, membership = similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert (900, 901, 0.9) in expected
    assert_rows(pairs, expected)
    assert_rows(
        membership, [(doc_id, set_ids[shingles(text, 3)]) for doc_id, text in rows]
    )


@pytest.fixture
def n_block_pairs(monkeypatch):
    """Record how many block pairs each join still has to verify after its initial links."""
    counts = []
    original_connecting_links = jaccard_join.connecting_links

    def spy_connecting_links(block_pairs, similarity):
        counts.append(block_pairs.count())
        return original_connecting_links(block_pairs, similarity)

    monkeypatch.setattr(jaccard_join, "connecting_links", spy_connecting_links)
    return counts


def test_initial_links_resolve_large_duplicate_clusters(spark, n_block_pairs):
    rng = random.Random(1)
    base_text = random_text(rng, 300)
    duplicate_text = random_text(rng, 50)
    rows = [
        (
            doc_id,
            apply_random_edits(rng, base_text, 2) if doc_id % 2 else duplicate_text,
        )
        for doc_id in range(2000)
    ]
    result = similarity_components(make_documents_df(spark, rows))
    assert_rows(
        result.select("doc_id", "component_id"),
        [(doc_id, doc_id % 2) for doc_id in range(2000)],
    )
    assert n_block_pairs == [0]


def test_near_misses_do_not_cause_candidate_pair_explosion(spark, n_block_pairs):
    # Two variants match only if their edit positions are close. Words 40-59 are never edited, giving two components.
    words = random_text(random.Random(2), 100).split()
    edit_positions = [*range(5, 40), *range(60, 95)] * 70
    rows = [
        (doc_id, " ".join([*words[:pos], f"own{doc_id}", *words[pos + 1 :]]))
        for doc_id, pos in enumerate(edit_positions)
    ]
    result = similarity_components(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert_rows(
        result.select("doc_id", "component_id"),
        [(doc_id, 35 * (pos > 50)) for doc_id, pos in enumerate(edit_positions)],
    )
    assert 0 < n_block_pairs[0] < len(rows)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame the joins materialize, keyed by its column names."""
    plans, original_store = {}, jaccard_join.store

    def spy_store(df, within=None):
        plans[tuple(df.columns)] = get_physical_plan(df)
        return original_store(df, within)

    monkeypatch.setattr(jaccard_join, "store", spy_store)
    return plans


def test_deduplicates_rows_without_reshuffling_texts(
    spark, no_broadcasts, stored_plans
):
    text = random_text(random.Random(3), 60)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (None, text),
            (0, f"{text} more"),
            (None, f"{text} more"),
            (0, f"{text} other"),
        ]
        * 2,
    ]
    result = similarity_components(make_documents_df(spark, rows))
    assert_rows(
        result.select("doc_id", "n_shingles", "component_id"),
        brute_force(rows, SimilarityConfig()),
    )
    plan_above_join, join_node, _ = stored_plans["node", "shingles"].partition(
        "SortMergeJoin"
    )
    assert join_node and "Exchange" not in plan_above_join


def test_shuffles_only_candidate_sets_and_reuses_exchange_for_hot_keys(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_text = random_text(rng, 100)
    header = random_text(rng, 70)
    texts = [f"{base_text} own{doc_id}" for doc_id in range(300)] + [
        f"{header} {random_text(rng, 25)}" for _ in range(100)
    ]
    captured = {}
    original_first_links = jaccard_join.first_links

    def spy_first_links(members, sets, *args):
        links = original_first_links(members, sets, *args)
        links.collect()
        captured.update(n_sets=sets.count(), plan=get_physical_plan(links))
        return links

    monkeypatch.setattr(jaccard_join, "first_links", spy_first_links)
    result = similarity_components(make_documents_df(spark, list(enumerate(texts))))
    assert_rows(
        result.select("doc_id", "component_id"),
        [(doc_id, doc_id * (doc_id >= 300)) for doc_id in range(400)],
    )
    assert captured["n_sets"] == 300
    assert "salt" in captured["plan"] and "ReusedExchange" in captured["plan"]


def test_keeps_one_document_per_component(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 30_000)
    deduplicated = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                (None, long_text),
                (7, long_text),
                (5, apply_random_edits(rng, long_text, 50)),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    assert_rows(
        deduplicated.select("doc_id"),
        [(5,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS))],
    )
    assert_extra_columns_kept(deduplicated)


def test_empty_input(spark):
    assert similarity_components(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(
        read_table_rows(sample, "documents", "doc_id", "text"), SimilarityConfig(3, 0.9)
    )
    assert_rows(queries.jaccard_components(spark, sample.path), expected)
