"""Unsupervised topic modelling of the English abstracts: themes (LDA topics) and their yearly trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.algorithms.lda import compute_topic_mixtures
from grantlake.core.partitioning import ensure_parallelism
from grantlake.core.scratch import materialize
from grantlake.operators.clusters import leading_words
from grantlake.operators.current import get_latest_qualified
from grantlake.operators.term_vectors import hashed_vectors
from grantlake.operators.words import drop_english_stop_words, explode_words


def _theme_weights(vectors: DataFrame, k: int, iterations: int, seed: int) -> DataFrame:
    """Return the ``weight`` of each ``theme`` per ``filename``. Every iteration samples from the full corpus."""
    mixture = F.lit([]).cast("array<double>")
    if not vectors.isEmpty():
        vectors = compute_topic_mixtures(
            ensure_parallelism(vectors), "filename", k, iterations, seed
        )
        mixture = F.col("mixture")
    return materialize(
        vectors.select("filename", F.posexplode(mixture).alias("theme", "weight"))
    )


def theme_trends(
    qualified: DataFrame,
    stop_words: DataFrame,
    k: int = 12,
    n_features: int = 1 << 15,
    iterations: int = 20,
    n_top_words: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model with ``k`` themes and return each theme's top words and share per year.

    Each document uses the latest version of its abstract and is distributed across the themes, so a year's shares
    sum to 1. Documents left empty after stop word removal are counted in a separate row with a null theme.
    """
    documents = materialize(
        get_latest_qualified(qualified).select(
            "filename", "publication_year", "abstract"
        )
    )
    tokens = drop_english_stop_words(
        explode_words(ensure_parallelism(documents), "abstract"), stop_words
    )
    term_counts = materialize(
        tokens.groupBy("filename", "word").agg(F.count("*").alias("tf"))
    )
    weights = _theme_weights(
        hashed_vectors(term_counts, n_features), k, iterations, seed
    )
    return (
        documents.join(weights, "filename", "left")
        .groupBy("theme", "publication_year")
        .agg(F.count("*").alias("n_documents"), F.avg("weight").alias("share"))
        .join(
            leading_words(weights, term_counts, "theme", n_top_words), "theme", "left"
        )
        .select("theme", "leading_words", "publication_year", "n_documents", "share")
    )
