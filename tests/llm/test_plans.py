"""Tests that the operators' physical plans contain no unnecessary shuffles or Python UDF evaluations."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm.bpe import round_trip
from grantlake.llm.chat_format import rotate_perspectives
from grantlake.llm.datasets import load_corpus_tokenizer, read_table
from grantlake.llm.decontamination import find_leaks
from grantlake.llm.host_quality import compute_document_metrics
from grantlake.llm.license_scan import scan_licenses
from grantlake.llm.line_dedup import remove_repeated_lines
from grantlake.llm.noisy_or import NoisyOrModel
from grantlake.llm.toxicity import score_toxicity


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def docs(spark, sample):
    return read_table(spark, sample.path, "documents")


def test_native_operators_avoid_python_udfs_and_extra_shuffles(spark, sample, docs):
    examples = rotate_perspectives(read_table(spark, sample.path, "conversations"))
    for df in (
        examples,
        scan_licenses(docs),
        compute_document_metrics(docs, F.col("source")),
        remove_repeated_lines(docs),
    ):
        assert not re.search("Python|Pandas|Arrow", plan_of(df))
    assert plan_of(examples).count("Exchange") == 1
    assert "Exchange" not in plan_of(scan_licenses(docs))


def test_filters_on_udf_output_do_not_shuffle_or_reevaluate_udf(
    spark, sample, docs, tokenizer_dir
):
    filtered_dfs = [
        score_toxicity(docs, NoisyOrModel(np.zeros(1), 0)).where("NOT is_toxic"),
        find_leaks(docs, read_table(spark, sample.path, "benchmark")).where(
            "NOT contaminated"
        ),
        round_trip(docs, load_corpus_tokenizer(tokenizer_dir)).where("n_tokens > 5"),
    ]
    for plan in map(plan_of, filtered_dfs):
        assert plan.count("ArrowEvalPython") == 1
        assert "Exchange" not in plan
