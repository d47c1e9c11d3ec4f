"""Jobs that load the topic lists and score all documents against their topics."""

from pyspark.sql import DataFrame

from grantlake.algorithms.evaluation import roc_auc
from grantlake.operators import topic_lists, topic_scores
from grantlake.storage import tables
from grantlake.storage.lake import Lake


def profile_lists(lake: Lake, lines: DataFrame) -> None:
    """Write the parsed list lines, the lines without a parseable date, and the line count per date."""
    lake.replace(tables.LIST_LINES, topic_lists.parse_list_lines(lines))
    parsed_lines = lake.read(tables.LIST_LINES)
    lake.replace(tables.UNDATED_LIST_LINES, parsed_lines.filter("date IS NULL"))
    lake.replace(
        tables.LIST_LINES_PER_DATE,
        parsed_lines.groupBy("date").count().toDF("date", "n"),
    )


def classify_documents(lake: Lake, lines: DataFrame, stop_words: DataFrame) -> None:
    """Write all document scores and the test-set AUC for each topic with both a positive and a negative list."""
    qualified = lake.read(tables.QUALIFIED_DATA)
    lake.replace(
        tables.TOPIC_SCORES, topic_scores.classify(qualified, lines, stop_words)
    )
    eval_scores = lake.read(tables.TOPIC_SCORES).selectExpr(
        "topic", "score", "IF(is_test, label, NULL) AS label"
    )
    lake.replace(tables.TOPIC_AUC, roc_auc(eval_scores, "topic"))


def suggest_additions(lake: Lake, lines: DataFrame, stop_words: DataFrame) -> None:
    """Write every document's similarity to each positive list, and the AUC of held-out versus unlisted documents."""
    qualified = lake.read(tables.QUALIFIED_DATA)
    lake.replace(
        tables.LIST_CLOSENESS,
        topic_scores.rank_by_similarity(qualified, lines, stop_words),
    )
    eval_scores = lake.read(tables.LIST_CLOSENESS).selectExpr(
        "list_name",
        "score",
        "CASE role WHEN 'held_out' THEN 1 WHEN 'unlisted' THEN 0 END AS label",
    )
    lake.replace(tables.LIST_AUC, roc_auc(eval_scores, "list_name"))
