"""Synonym suggestions based on word co-occurrence in the English abstracts.

A word's context vector holds every context with positive pointwise mutual information (PMI). Words are compared
by exact cosine similarity of their full vectors. No word or context is pruned by frequency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.algorithms.neighbours import nearest_neighbours
from grantlake.core.partitioning import skew_join, ensure_parallelism
from grantlake.core.scratch import materialize
from grantlake.functions.text import words
from grantlake.operators.current import get_latest_qualified
from grantlake.operators.words import drop_english_stop_words

_SYMMETRIC_PAIRS_EXPR = "stack(2, a, b, b, a) AS (word, context)"


def _canonical_pair() -> tuple[Column, Column]:
    return F.least("word", "context").alias("a"), F.greatest("word", "context").alias(
        "b"
    )


def _cooccurrence_counts(
    qualified: DataFrame, stop_words: DataFrame, window_size: int
) -> DataFrame:
    """Count co-occurrences ``n`` of each ``word`` with a different ``context`` word up to ``window_size`` away."""
    abstracts = materialize(
        get_latest_qualified(qualified).select(words("abstract").alias("words"))
    )
    right_contexts = (
        ensure_parallelism(abstracts)
        .select("words", F.posexplode("words").alias("position", "word"))
        .select(
            "word",
            F.slice("words", F.col("position") + 2, window_size).alias("following"),
        )
    )
    pairs = drop_english_stop_words(right_contexts, stop_words).select(
        "word", F.explode("following").alias("context")
    )
    # Count and store each pair in canonical order only, which halves the shuffle.
    pair_counts = materialize(
        drop_english_stop_words(pairs.filter("word <> context"), stop_words, "context")
        .groupBy(*_canonical_pair())
        .agg(F.count("*").alias("n"))
    )
    return pair_counts.selectExpr(_SYMMETRIC_PAIRS_EXPR, "n")


def build_context_vectors(
    qualified: DataFrame, stop_words: DataFrame, window_size: int = 12
) -> DataFrame:
    """Return every ``word`` and ``context`` pair with a positive ``weight``.

    The weight is the pair's PMI, scaled by its log co-occurrence count to downweight rare pairs.
    """
    counts = _cooccurrence_counts(qualified, stop_words, window_size)
    totals = materialize(
        counts.groupBy("word").agg(F.sum("n").cast("double").alias("n_word"))
    )
    expected = (
        F.col("n_word") * F.col("n_context") / totals.agg(F.sum("n_word")).scalar()
    )
    with_totals = skew_join(
        skew_join(counts, totals, "word"),
        totals.toDF("context", "n_context"),
        "context",
    )
    weighted = with_totals.withColumn(
        "weight", F.log1p("n") * F.ln(F.col("n") / expected)
    ).filter("weight > 0")
    return weighted.select("word", "context", "weight")


def related_words(qualified: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """Return each word's ``k`` nearest neighbours by cosine similarity of their context vectors."""
    neighbours = nearest_neighbours(
        build_context_vectors(qualified, stop_words).toDF("id", "feature", "weight"), k
    )
    return neighbours.selectExpr(
        "id AS word", "rank", "neighbour AS suggestion", "similarity"
    )
