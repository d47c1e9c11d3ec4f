"""End-to-end pipeline tests on a synthetic corpus with one case per stage. The toxic term is a made-up word."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grantlake.llm.bpe import decode_tokens
from grantlake.llm.datasets import load_corpus_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
    random_text,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

RESULT_NAMES = ["score", "is_toxic", "n_removed_lines", "component_id", "contaminated"]


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    extra_columns = {"n_chars": F.length("text").cast("long")} | {
        name: F.lit("mine") for name in RESULT_NAMES
    }
    make_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    footer = "home\nabout us\ncontact"
    benchmark_text = random_text(rng, 25)
    body = random_text(rng, 40)
    clean_rows = [
        *((doc_id, random_text(rng, 100)) for doc_id in range(40)),
        (40, f"{random_text(rng, 40)}\n{footer}"),
    ]
    toxic_rows = [
        (doc_id, f"{random_text(rng, 30)} grxblat {random_text(rng, 30)}")
        for doc_id in range(100, 120)
    ]
    dirty_rows = [
        (200, f"{body}\n{footer}"),
        (201, footer),
        (202, clean_rows[0][1]),
        (203, f"{clean_rows[1][1]} more"),
    ]
    dirty_rows.append(
        (204, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}")
    )
    labels = [(doc_id, 0) for doc_id, _ in clean_rows[:30]] + [
        (doc_id, 1) for doc_id, _ in toxic_rows[:15]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *dirty_rows, *EDGE_CASE_ROWS],
        labels,
        [(1, benchmark_text)],
    )

    result = decode_tokens(
        corpus_pipeline.run(spark, data_dir), load_corpus_tokenizer()
    )
    retained_rows = [*clean_rows, (200, body), *set(EDGE_CASE_ROWS)]
    expected = [
        (doc_id, text or "", None if text is None else len(text), True)
        for doc_id, text in retained_rows
    ]
    assert_rows(result.select("doc_id", "decoded", "n_chars", "is_lossless"), expected)
    assert_extra_columns_kept(result)
    assert set(result.select(*RESULT_NAMES).first()) == {"mine"}


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
