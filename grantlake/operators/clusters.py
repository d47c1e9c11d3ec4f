"""Unsupervised clustering of documents by technology, based on their English terms."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.core.ranking import top_k_per_group
from grantlake.functions.keys import rounded_score_desc
from grantlake.operators.term_vectors import hashed_vectors


def assign_clusters(
    terms: DataFrame,
    k: int = 12,
    n_features: int = 1 << 15,
    iterations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return ``filename``, ``n_words`` and one of ``k`` clusters for each document in a term frequency table.

    Uses k-means with cosine distance on TF-IDF vectors. Centroids are initialized from random documents,
    deduplicated by ``wording``, because Spark's default initialization averages many unrelated texts into one
    centroid, which then absorbs most other documents.
    """
    documents = hashed_vectors(terms, n_features)
    if documents.isEmpty():
        return documents.select("filename", "n_words", F.lit(0).alias("cluster"))

    # Sort within partitions so that the seeded initialization, and therefore the clustering, is deterministic.
    distinct_docs = documents.dropDuplicates(["wording"]).sortWithinPartitions(
        "wording"
    )
    model = KMeans(
        k=k, initMode="random", maxIter=iterations, seed=seed, distanceMeasure="cosine"
    ).fit(distinct_docs)
    return model.transform(documents).selectExpr(
        "filename", "n_words", "prediction AS cluster"
    )


def leading_words(
    memberships: DataFrame, terms: DataFrame, group_col: str, n_top_words: int
) -> DataFrame:
    """Return each group's top words, favouring those that are both frequent in the group and specific to it.

    ``memberships`` holds the ``weight`` of each ``filename`` in the group identified by ``group_col``.
    """
    scored = (
        terms.join(memberships, "filename")
        .groupBy(group_col, "word")
        .agg(F.sum("weight").alias("n_docs"))
        .withColumn(
            "score",
            F.pow("n_docs", 2) / F.sum("n_docs").over(Window.partitionBy("word")),
        )
    )
    return (
        top_k_per_group(
            scored, [group_col], [rounded_score_desc("score"), "word"], n_top_words
        )
        .groupBy(group_col)
        .agg(
            F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY rank)").alias(
                "leading_words"
            )
        )
    )


def summarise_clusters(
    clusters: DataFrame, terms: DataFrame, n_top_words: int = 10
) -> DataFrame:
    """Return each cluster's size and top words."""
    top_words = leading_words(
        clusters.withColumn("weight", F.lit(1)), terms, "cluster", n_top_words
    )
    return (
        clusters.groupBy("cluster")
        .agg(F.count("*").alias("n_documents"))
        .join(top_words, "cluster")
    )
