"""Bag-of-words statistics over the English text of qualified documents.

A document is identified by filename and consists of its distinct titles and English paragraphs across all
versions, so duplicate rows do not affect the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.partitioning import apply_per_key, skew_join
from grantlake.core.ranking import top_k_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.keys import rounded_score_desc
from grantlake.functions.text import english_paragraphs
from grantlake.operators.topic_lists import positive_entries
from grantlake.operators.words import drop_english_stop_words, explode_words


def term_frequencies(
    qualified: DataFrame, stop_words: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the term frequency ``tf`` per ``filename`` and ``word``, excluding English stop words.

    If ``wanted``, a vocabulary of distinct words, is given, out-of-vocabulary words count under a null ``word``.
    """

    def count_terms(df: DataFrame) -> DataFrame:
        texts = df.select("filename", F.explode_outer("texts").alias("text")).distinct()
        tokens = drop_english_stop_words(explode_words(texts), stop_words)
        if wanted is not None:
            joined = tokens.join(
                wanted.selectExpr("word", "word AS wanted"), "word", "left"
            )
            tokens = joined.selectExpr("filename", "wanted AS word")
        return tokens.groupBy("filename", "word").agg(F.count("*").alias("tf"))

    texts = F.array_append(english_paragraphs(), F.col("title"))
    return apply_per_key(
        qualified.select("filename", texts.alias("texts")), "filename", count_terms
    )


def document_frequencies(terms: DataFrame) -> DataFrame:
    """Return the document frequency ``df`` of each ``word``, materialized so that it is safe to join."""
    return materialize(terms.groupBy("word").agg(F.count("*").alias("df")))


def document_count(qualified: DataFrame) -> Column:
    """Return the document count as a scalar subquery, including documents with no words."""
    return qualified.agg(F.count_distinct("filename")).scalar()


def keywords(qualified: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF."""
    terms = materialize(term_frequencies(qualified, stop_words))
    score = F.col("tf") * F.ln(document_count(qualified) / F.col("df"))
    scored = skew_join(terms, document_frequencies(terms), "word").withColumn(
        "score", score
    )
    ranked = top_k_per_group(
        scored, ["filename"], [rounded_score_desc("score"), "word"], k
    )
    return ranked.select("filename", "rank", "word", "tf", "df", "score")


def _log_odds(n_matching: Column, n_total: Column) -> Column:
    return F.ln((n_matching + 0.5) / (n_total - n_matching + 0.5))


def distinctive_words(
    qualified: DataFrame,
    lines: DataFrame,
    stop_words: DataFrame,
    k: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Return each positive list's top ``k`` words by log odds ratio against all other documents."""
    documents = qualified.select("filename").distinct()
    # Also assign every document to a null list to get corpus-wide document frequencies in the same pass.
    memberships = materialize(
        union_all([positive_entries(lines).join(documents, "filename"), documents])
    )
    counts = materialize(
        term_frequencies(qualified, stop_words)
        .join(memberships, "filename")
        .groupBy("list_name", "word")
        .agg(F.count("*").alias("n_listed"))
        .filter(F.col("n_listed") >= min_docs)
    )
    list_size = F.col("list_size")
    list_log_odds = _log_odds(F.col("n_listed"), list_size)
    other_log_odds = _log_odds(F.col("n_other"), document_count(qualified) - list_size)
    scored = (
        counts.join(
            counts.filter("list_name IS NULL").selectExpr("word", "n_listed AS df"),
            "word",
        )
        .join(
            memberships.groupBy("list_name").agg(F.count("*").alias("list_size")),
            "list_name",
        )
        .withColumn("n_other", F.col("df") - F.col("n_listed"))
        .withColumn("log_odds", list_log_odds - other_log_odds)
    )
    ranked = top_k_per_group(
        scored, ["list_name"], [rounded_score_desc("log_odds"), "word"], k
    )
    return ranked.select("list_name", "rank", "word", "n_listed", "n_other", "log_odds")
