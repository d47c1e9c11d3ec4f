"""Tests for document joins under data skew, where duplicates of one row make up a third of the table."""

import pytest
from pyspark.sql import functions as F

from grantlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_texts,
    join_document_results,
    anti_join_documents,
)
from grantlake.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
)

N_REPEATS = 1000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def most_repeats_in_a_task(rows):
    hot_key_rows = rows.select("text", F.spark_partition_id().alias("task")).filter(
        "text = 'again'"
    )
    return max(count for _, count in hot_key_rows.groupBy("task").count().collect())


@pytest.mark.parametrize("doc_id", [7, None])
def test_joins_spread_hot_key_across_partitions_without_fan_out(spark, doc_id):
    rows = [
        (i, f"text {i}") if i % 3 else (doc_id, "again") for i in range(3 * N_REPEATS)
    ]
    docs = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    doc_results = (
        make_documents_df(spark, rows)
        .select(*document_key(), F.upper("text").alias("found"))
        .distinct()
    )

    joined = join_document_results(
        docs, doc_results, lambda result: F.struct(result["found"].alias("found"))
    )
    expected = [
        *((*row, row[1].upper()) for row in rows),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    assert_rows(joined.select("doc_id", "text", "found"), expected)
    assert joined.columns == [*docs.columns, "found"]
    assert_extra_columns_kept(joined)

    texts = join_texts(docs, doc_results.select(*DOCUMENT_KEY))
    assert_rows(texts.select("doc_id", "text"), rows)
    assert_rows(
        anti_join_documents(docs, doc_results).select("doc_id", "text"), EDGE_CASE_ROWS
    )
    assert max(map(most_repeats_in_a_task, (joined, texts))) < N_REPEATS
