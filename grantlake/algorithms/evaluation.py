"""Evaluation metrics for binary classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.ordering import OrderedGroups


def roc_auc(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group from ``score`` and ``label``.

    The AUC is the probability that a positive row (label 1) scores higher than a negative row (label 0), with ties
    counted as half. It is null unless both classes are present. Rows with a null label are ignored.
    """
    label = F.col("label")
    score_order = OrderedGroups([group_col], ["score"])
    counts_df = scored_df.groupBy(
        group_col, F.nvl2(label, "score", F.lit(0.0)).alias("score")
    ).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )
    concordant_pairs = F.col("positives") * (
        F.col("negatives_so_far") - F.col("negatives") / 2
    )
    return (
        score_order.running_total(
            score_order.slice(counts_df), "negatives_so_far", "negatives"
        )
        .groupBy(group_col)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(
                F.sum(concordant_pairs),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("auc"),
        )
    )
