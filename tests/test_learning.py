"""Tests for ML queries, evaluated on held-out documents and texts with known structure."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantlake.algorithms.neighbours import nearest_neighbours
from grantlake.operators.term_vectors import hashed_vectors
from grantlake.operators.topic_scores import rank_by_similarity
from grantlake.plans.search import prior_art_candidates, search_synonym_suggestions
from grantlake.plans.topics import topic_classifier, topic_positive_only_ranking
from grantlake.plans.vocabulary import abstract_clusters, abstract_topic_trends
from grantlake.storage.tables import CLUSTER_SUMMARIES, LIST_AUC, TOPIC_AUC
from tests.support.brute_force import (
    content_words,
    english_abstract,
    english_paragraphs,
    group_by_key,
    listed_files,
    words,
)
from tests.support.builders import qualified
from tests.support.compare import assert_same_rows
from tests.support.data_folder import DataFolder
from tests.support.frames import (
    create_english_stop_words_df,
    create_df,
    create_silver_df,
)

N_FIELDS = 12


def _is_held_out(filename):
    return hashlib.sha256(filename.encode()).hexdigest()[0] in "0123"


def _compute_auc(positives, negatives):
    return np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])


def _build_bags_of_words(data):
    texts_by_filename = group_by_key(
        (r.filename, t)
        for r in data.qualified_data
        for t in [r.title, *english_paragraphs(r.abstract)]
    )
    bags = {
        name: Counter(w for text in set(texts) for w in content_words(data, text))
        for name, texts in texts_by_filename.items()
    }
    return {name: bag for name, bag in bags.items() if bag}


@pytest.fixture(scope="module")
def fields(tmp_path_factory):
    """Generate documents for twelve technical fields, each with its own vocabulary. Field 0 appears only in 2021."""
    rng = random.Random(1)
    rows = []
    for n in range(720):
        field = n % N_FIELDS
        text = (
            " the ".join(f"field{field}w{rng.randrange(25)}" for _ in range(15))
            + " claimed 12"
        )
        rows.append(
            qualified(
                f"{n}.xml", text, 2021 if field == 0 else rng.choice([2020, 2021, None])
            )
        )
    tables = {
        "qualified_data": [*rows, qualified("textless.xml", None)],
        "stop_words": [("en", "the")],
    }
    return DataFolder.write(tmp_path_factory.mktemp("fields"), tables)


def test_classifier_scores_all_documents_and_meets_auc_threshold(spark, data, sample):
    files_by_list = listed_files(data)
    filenames = {row.filename for row in data.qualified_data}
    topics = [
        name.removesuffix(".positive.txt")
        for name in files_by_list
        if name.endswith(".positive.txt")
    ]
    topics = [topic for topic in topics if f"{topic}.negative.txt" in files_by_list]

    def get_label(topic, filename):
        is_positive, is_negative = (
            filename in files_by_list[f"{topic}.{class_name}.txt"]
            for class_name in ("positive", "negative")
        )
        return None if is_positive == is_negative else int(is_positive)

    result_df = topic_classifier(spark, data.path)
    assert_same_rows(
        result_df.drop("score"),
        [(t, f, get_label(t, f), _is_held_out(f)) for t in topics for f in filenames],
    )
    rows = result_df.collect()
    reported_auc = dict(spark.table(str(TOPIC_AUC)).select("topic", "auc").collect())
    assert all(0 <= row.score <= 1 for row in rows)
    for topic in topics:
        auc = _compute_auc(
            *(
                [
                    r.score
                    for r in rows
                    if (r.topic, r.label, r.is_test) == (topic, label, True)
                ]
                for label in (1, 0)
            )
        )
        assert reported_auc[topic] == pytest.approx(auc)
        assert data is not sample or auc >= 0.85


def test_similarity_ranks_held_out_documents_above_unlisted_documents(
    spark, data, sample
):
    positive_lists = {
        name: files
        for name, files in listed_files(data).items()
        if name.endswith(".positive.txt")
    }
    expected_roles = [
        (
            name,
            f,
            (
                "unlisted"
                if f not in files
                else "held_out" if _is_held_out(f) else "example"
            ),
        )
        for name, files in positive_lists.items()
        for f in {row.filename for row in data.qualified_data}
    ]
    result_df = topic_positive_only_ranking(spark, data.path)
    assert_same_rows(result_df.drop("score"), expected_roles)
    rows = result_df.collect()
    reported_auc = dict(spark.table(str(LIST_AUC)).select("list_name", "auc").collect())
    assert all(math.isfinite(row.score) for row in rows)
    for name in positive_lists:
        scores_by_role = group_by_key(
            (row.role, row.score) for row in rows if row.list_name == name
        )
        auc = _compute_auc(scores_by_role["held_out"], scores_by_role["unlisted"])
        assert reported_auc[name] == pytest.approx(auc)
        assert data is not sample or auc >= 0.8


@pytest.mark.parametrize("query", [topic_classifier, topic_positive_only_ranking])
def test_scores_do_not_depend_on_held_out_labels(spark, awkward, tmp_path, query):
    training_entries = [
        entry
        for entry in awkward.path_lists
        if not _is_held_out((entry.path + "/").split("/")[1])
    ]
    tables = {
        "qualified_data": awkward.qualified_data,
        "stop_words": awkward.stop_words,
        "path_lists": training_entries,
    }
    result_dfs = [
        query(spark, folder.path)
        for folder in (awkward, DataFolder.write(tmp_path, tables))
    ]
    with_test_labels_df, without_test_labels_df = (
        df.drop("label", "role") for df in result_dfs
    )
    assert_same_rows(with_test_labels_df, without_test_labels_df.collect())


def test_held_out_text_does_not_leak_into_classifier_training(spark, awkward, tmp_path):
    training_rows = [
        row for row in awkward.qualified_data if not _is_held_out(row.filename)
    ]
    tables = {
        "qualified_data": training_rows,
        "stop_words": awkward.stop_words,
        "path_lists": awkward.path_lists,
    }
    expected_df = topic_classifier(spark, DataFolder.write(tmp_path, tables).path)
    assert_same_rows(
        topic_classifier(spark, awkward.path).filter("NOT is_test"),
        expected_df.collect(),
    )


def test_similarity_ranking_has_no_topic_limit(spark):
    training_filename = next(name for name in "abc" if not _is_held_out(name))
    path_lists_df = create_df(
        "list_name string, path string",
        [(f"{n}.positive.txt", f"f/{training_filename}") for n in range(10_001)],
    )
    documents_df = create_silver_df(
        qualified(training_filename, "pump"),
        qualified("other", "seal"),
        qualified("textless", None),
    )
    assert (
        rank_by_similarity(
            documents_df, path_lists_df, create_english_stop_words_df()
        ).count()
        == 3 * 10_001
    )


def test_hashed_vectors_use_sublinear_tf_and_keep_rare_terms(spark):
    terms_df = create_df(
        "filename string, word string, tf bigint",
        [("a", "pump", 9), ("b", "pump", 900), ("c", "rare", 1)],
    )
    weights = {
        row.filename: row.features.values.sum()
        for row in hashed_vectors(terms_df, 64).collect()
    }
    assert weights["b"] / weights["a"] == pytest.approx(
        (1 + math.log(900)) / (1 + math.log(9))
    )
    assert weights["c"] > 0.1


def test_clusters_are_balanced_and_contain_similar_documents(spark, sample):
    bags = _build_bags_of_words(sample)
    doc_freqs = Counter(word for bag in bags.values() for word in bag)
    rows = abstract_clusters(spark, sample.path).collect()

    vectors = np.array(
        [[bags[row.filename][word] for word in doc_freqs] for row in rows]
    )
    vectors = vectors * np.log(len(bags) / np.array(list(doc_freqs.values())))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    off_diagonal = ~np.eye(len(rows), dtype=bool)
    clusters = np.array([row.cluster for row in rows])
    assert (
        similarities[off_diagonal & (clusters[:, None] == clusters)].mean()
        >= 1.4 * similarities[off_diagonal].mean()
    )

    sizes = Counter(clusters.tolist())
    assert (
        len(sizes) >= 8
        and set(sizes) <= set(range(12))
        and max(sizes.values()) <= len(rows) / 2
    )
    summaries = spark.table(str(CLUSTER_SUMMARIES)).collect()
    assert {row.cluster: row.n_documents for row in summaries} == sizes
    assert all(len(row.leading_words.split()) == 10 for row in summaries)


def test_every_non_empty_document_is_assigned_a_cluster(spark, awkward):
    result_df = abstract_clusters(spark, awkward.path).selectExpr(
        "filename", "n_words", "cluster BETWEEN 0 AND 11"
    )
    assert_same_rows(
        result_df,
        [
            (name, bag.total(), True)
            for name, bag in _build_bags_of_words(awkward).items()
        ],
    )


def test_clustering_handles_single_document(spark, tmp_path):
    folder = DataFolder.write(
        tmp_path, {"qualified_data": [qualified("a.xml", "pump pump")]}
    )
    assert_same_rows(abstract_clusters(spark, folder.path), [("a.xml", 2, 0)])


def test_topic_trends_recover_technical_fields_and_detect_emerging_field(spark, fields):
    rows = abstract_topic_trends(spark, fields.path).collect()
    rows.remove((None, None, 2020, 1, None))

    for shares in group_by_key(
        (row.publication_year, row.share) for row in rows
    ).values():
        assert sum(shares) == pytest.approx(1)
    assert sum(row.n_documents for row in rows if row.theme == 0) == 720
    field_counts_by_theme = {
        row.theme: Counter(word.split("w")[0] for word in row.leading_words.split())
        for row in rows
    }
    dominant_fields = {
        theme: counts.most_common(1)[0][0]
        for theme, counts in field_counts_by_theme.items()
    }
    assert len(set(dominant_fields.values())) >= 9
    assert (
        np.mean(
            [
                max(counts.values()) / counts.total()
                for counts in field_counts_by_theme.values()
            ]
        )
        >= 0.8
    )

    def get_emerging_field_share(year):
        return sum(
            row.share
            for row in rows
            if "field0" in field_counts_by_theme[row.theme]
            and row.publication_year == year
        )

    assert get_emerging_field_share(2021) > get_emerging_field_share(2020) + 0.1


def test_synonym_suggestions_come_from_same_technical_field(spark, fields):
    rows = search_synonym_suggestions(spark, fields.path).collect()
    suggestions_by_word = group_by_key((row.word, row) for row in sorted(rows))
    assert (
        suggestions_by_word.pop("claimed")
        and suggestions_by_word.pop("12")
        and len(suggestions_by_word) == N_FIELDS * 25
    )
    for word, suggestions in suggestions_by_word.items():
        assert [row.rank for row in suggestions] == [1, 2, 3, 4, 5]
        assert suggestions == sorted(suggestions, key=lambda row: -row.similarity)
        assert all(
            row.suggestion != word
            and row.suggestion.split("w")[0] == word.split("w")[0]
            for row in suggestions
        )


def _build_context_vectors(data):
    """Yield each word with its L2-normalized context vector of positive PMI values weighted by log count."""
    cooccurrences = defaultdict(Counter)
    for rows in group_by_key(
        (row.filename, row) for row in data.qualified_data
    ).values():
        versions = [
            (row.file_path, row.title, english_abstract(row.abstract)) for row in rows
        ]
        text = max(
            versions,
            key=lambda version: [(value is not None, value) for value in version],
        )[2]
        tokens = words(text)
        content_tokens = set(content_words(data, text))
        for position, word in enumerate(tokens):
            for context in tokens[position + 1 : position + 13]:
                if (
                    word != context
                    and word in content_tokens
                    and context in content_tokens
                ):
                    cooccurrences[word][context] += 1
                    cooccurrences[context][word] += 1
    totals = Counter({word: counts.total() for word, counts in cooccurrences.items()})
    grand_total = totals.total()
    for word, counts in cooccurrences.items():
        weights = {
            c: math.log1p(n) * math.log(n * grand_total / totals[word] / totals[c])
            for c, n in counts.items()
        }
        positive_weights = {c: weight for c, weight in weights.items() if weight > 0}
        norm = math.hypot(*positive_weights.values())
        yield word, {c: weight / norm for c, weight in positive_weights.items()}


def test_synonym_suggestions_match_exact_nearest_neighbours(spark, sample):
    context_vectors = dict(_build_context_vectors(sample))
    vocabulary = sorted(context_vectors)
    vectors = np.array(
        [
            [context_vectors[word].get(context, 0.0) for context in vocabulary]
            for word in vocabulary
        ]
    )
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)
    expected = []
    for word, row in zip(vocabulary, similarities):
        top_indices = np.argsort(-row.round(9), kind="stable")[:5]
        expected += [
            (word, rank, vocabulary[idx], float(row[idx]))
            for rank, idx in enumerate(top_indices, start=1)
            if row[idx]
        ]
    assert_same_rows(search_synonym_suggestions(spark, sample.path), expected)


def test_synonym_suggestions_cover_all_words_sharing_a_frequent_context(
    spark, tmp_path
):
    terms = [f"part{n:03}" for n in range(100)]
    folder = DataFolder.write(
        tmp_path,
        {"qualified_data": [qualified(f"{w}.xml", f"pump {w}") for w in terms]},
    )
    neighbours = {
        word: [other for other in terms if other != word][:5] for word in terms
    }
    expected = [
        (word, rank, other, 1.0)
        for word in terms
        for rank, other in enumerate(neighbours[word], start=1)
    ]
    assert_same_rows(search_synonym_suggestions(spark, folder.path), expected)


@pytest.mark.parametrize("block_size", [70, 1000])
def test_nearest_neighbours_combine_rare_and_common_features_and_break_ties_across_blocks(
    spark, block_size
):
    rng = np.random.default_rng(1)
    vectors = rng.random((300, 200)) * (
        rng.random((300, 200)) < 0.5 / np.arange(1, 201) ** 0.8
    )
    vectors[::10] = vectors[0] + np.eye(200)[0]
    entries = [
        (n, feature, weight)
        for (n, feature), weight in np.ndenumerate(vectors)
        if weight
    ]
    neighbours_df = nearest_neighbours(
        create_df("id int, feature int, weight double", [*entries, (300, 200, 1.0)]),
        4,
        block_size,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
    expected = []
    for n, row in enumerate((vectors @ vectors.T).tolist()):
        ranked_ids = sorted(
            (other for other in range(300) if other != n and row[other]),
            key=lambda idx: -round(row[idx], 9),
        )
        expected += [
            (n, other, row[other], rank)
            for rank, other in enumerate(ranked_ids[:4], start=1)
        ]
    assert_same_rows(neighbours_df, expected)


def test_nearest_neighbours_are_exact_when_common_features_span_blocks(spark):
    vectors = np.random.default_rng(0).random((300, 6))
    entries = [(n, feature, weight) for (n, feature), weight in np.ndenumerate(vectors)]
    neighbours_df = nearest_neighbours(
        create_df("id int, feature int, weight double", entries), 3, block_size=20
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [
        (n, int(other))
        for n, row in enumerate(vectors @ vectors.T)
        for other in np.argsort(-row)[1:4]
    ]
    assert_same_rows(neighbours_df.select("id", "neighbour"), expected)


def test_prior_art_candidates_are_earlier_with_exact_scores_and_near_optimal_ranking(
    spark, data
):
    bags = _build_bags_of_words(data)
    n_documents = len({row.filename for row in data.qualified_data})
    doc_freqs = Counter(word for bag in bags.values() for word in bag)
    years_by_filename = group_by_key(
        (row.filename, row.publication_year)
        for row in data.qualified_data
        if row.publication_year
    )
    filenames = sorted(bags.keys() & years_by_filename.keys())
    years = np.array([max(years_by_filename[name]) for name in filenames])
    vectors = np.array([[bags[name][word] for word in doc_freqs] for name in filenames])
    vectors = vectors * np.log(n_documents / np.array(list(doc_freqs.values())))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (vectors @ vectors.T) * (years[:, None] > years)

    candidates_by_filename = group_by_key(
        (row.filename, row)
        for row in sorted(prior_art_candidates(spark, data.path).collect())
    )
    for name, year, doc_similarities in zip(filenames, years, similarities):
        rows = candidates_by_filename[name]
        assert [row.rank for row in rows] == list(
            range(1, 1 + min(5, np.count_nonzero(doc_similarities)))
        )
        assert rows == sorted(
            set(rows), key=lambda row: (-round(row.similarity, 9), row.prior_filename)
        )
        for row in rows:
            assert row.publication_year == year
            assert (
                0
                < row.similarity
                == pytest.approx(doc_similarities[filenames.index(row.prior_filename)])
            )
    assert candidates_by_filename.keys() == set(filenames)
    assert (
        sum(row.similarity for rows in candidates_by_filename.values() for row in rows)
        >= 0.98 * np.sort(similarities)[:, -5:].sum()
        > 0
    )
