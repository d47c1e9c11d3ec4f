"""Tests for the noisy-OR toxicity model on held-out documents. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import queries
from grantlake.llm.datasets import build_toxicity_model
from grantlake.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
    random_text,
    read_table_rows,
)

INSULTS = ["grxblat", "Snorkwad", "ÜGLOB"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_labelled_text(rng, is_toxic):
    """Return a random text and its single toxic sentence (None for non-toxic text)."""
    # Lowercasing changes the length of "İ", which must not shift the sentence offsets.
    sentences = [
        f" İ {random_text(rng, rng.randrange(3, 12))}{rng.choice('.!?')}"
        for _ in range(rng.randrange(2, 15))
    ]
    if not is_toxic:
        return "".join(sentences), None
    toxic_sentence = (
        f" İ {random_text(rng, 2)} {rng.choice(INSULTS)} {random_text(rng, 2)}."
    )
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return "".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark,
        [
            *(
                (doc_id, make_labelled_text(rng, doc_id % 4 == 0)[0])
                for doc_id in range(800)
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    labels += [
        (0, 0),
        (None, 1),
        (1, None),
        (9000, 1),
        (9004, 0),
        (9004, 0),
        (12345, 1),
    ]
    return train_toxicity(docs_df, make_labels_df(spark, labels), max_examples=300)


def test_learns_toxic_sentences_from_document_labels(spark, model):
    rng = random.Random(2)
    examples = [make_labelled_text(rng, doc_id % 2) for doc_id in range(200)]
    for row in score_toxicity(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        ),
        model,
    ).collect():
        text, toxic_sentence = examples[row.doc_id]
        assert row.is_toxic == bool(toxic_sentence)
        assert [text[span.start : span.stop] for span in row.offending_sentences] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_combines_sentence_scores_with_noisy_or(spark, model):
    rows = [(0, "you grxblat."), (1, "what a day."), (2, "you grxblat. what a day.")]
    first_score, second_score, combined_score = (
        row.score
        for row in score_toxicity(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert 1 - combined_score == pytest.approx(
        (1 - first_score) * (1 - second_score), rel=1e-9
    )


def test_handles_edge_cases_and_insult_at_end_of_long_text(spark, model):
    long_text = ". ".join(random_text(random.Random(seed), 100) for seed in range(1000))
    result_df = score_toxicity(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} snorkwad")]
        ),
        model,
    )
    assert_rows(
        result_df.select("doc_id", "is_toxic"),
        [*((row[0], False) for row in EDGE_CASE_ROWS), (1, False), (2, True)],
    )
    assert_rows(
        result_df.filter("doc_id BETWEEN 9000 AND 9002").select("score"), [(0.0,)] * 3
    )
    assert_extra_columns_kept(result_df)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(9003, 0)], [(9000, 1)]])
def test_insufficient_labels_yield_zero_scores(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert (
        score_toxicity(docs_df, train_toxicity(docs_df, make_labels_df(spark, labels)))
        .filter("score != 0")
        .isEmpty()
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample.path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{sample.path}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert np.array_equal(
        build_toxicity_model(spark, str(tmp_path)).weights,
        build_toxicity_model(spark, sample.path).weights,
    )


def test_query_meets_held_out_auc_and_accuracy_thresholds(spark, sample):
    labels = dict(read_table_rows(sample, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample.path).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    clean_scores, toxic_scores = (
        [row.score for row in held_out if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95
