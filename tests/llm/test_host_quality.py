"""Tests for quality metrics against a pure-Python reference, and for filtering hosts of known quality."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import queries
from grantlake.llm.host_quality import fit_beta_prior, evaluate_documents, extract_host
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    make_documents_df,
    random_text,
    read_table_rows,
)

MEASURES = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(rows):
    word_pattern = re.compile("[^ \t-\r]+")
    for doc_id, text in rows:
        text = text or ""
        words = word_pattern.findall(text)
        lines = [line for line in text.split("\n") if word_pattern.search(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        failed = len(words) < 50 or 2 * n_repeated > len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def test_metrics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab🙂#  \n\r\x0b ", k=rng.randrange(400))))
        for doc_id in range(100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (100, "a a a a"),
        (101, "ab c d a bc d"),
        (102, "spam\n" * 50_000 + random_text(rng, 50_000)),
    ]
    assert_rows(
        evaluate_documents(make_documents_df(spark, rows), F.lit("one")).select(
            *MEASURES
        ),
        brute_force(rows),
    )


def test_rejects_hosts_only_with_sufficient_evidence(spark):
    rng = random.Random(2)
    host_counts = {
        "large": (900, 100),
        "farm": (10, 90),
        "unlucky": (1, 2),
        None: (1, 50),
    }
    host_counts |= {f"usual{i}": (18 - i % 4, 2 + i % 4) for i in range(40)}
    good_text = random_text(rng, 60)
    rows = [
        (host, text)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [good_text] * n_good + ["short"] * n_bad
    ]
    docs = spark.createDataFrame(rows, "source string, text string").withColumn(
        "doc_id", F.lit(1)
    )
    result = evaluate_documents(docs, F.col("source"))
    expected_counts = {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "farm"
    }
    assert_rows(result.filter("kept").groupBy("host").count(), expected_counts.items())
    failure_rates = dict(
        result.select("host", "host_failure_rate").distinct().collect()
    )
    assert failure_rates["large"] == pytest.approx(0.1, abs=0.01)
    assert 0.2 < failure_rates["unlucky"] < 0.5 < failure_rates["farm"] < 0.9
    assert failure_rates[None] is None


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 100, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 5000))
    hosts = spark.createDataFrame(
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "n_docs long, n_failed long",
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_host_extraction_and_empty_input(spark):
    host_by_url = {
        "https://WWW.Example.org:8080/a?b": "example.org",
        "http://m.example.com": "example.com",
        "no url": None,
    }
    assert_rows(
        make_documents_df(spark, list(enumerate(host_by_url))).select(
            "text", extract_host(F.col("text"))
        ),
        host_by_url.items(),
    )
    assert (
        evaluate_documents(make_documents_df(spark, []), F.lit("one")).collect() == []
    )


def test_query_matches_brute_force(spark, sample):
    expected = [
        (*row, not row[-1])
        for row in brute_force(read_table_rows(sample, "documents", "doc_id", "text"))
    ]
    assert_rows(
        queries.host_quality(spark, sample.path).select(*MEASURES, "kept"), expected
    )
