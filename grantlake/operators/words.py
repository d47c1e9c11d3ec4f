"""Word statistics over the qualified documents.

Word counts are partially aggregated within each task before any shuffle, so very frequent words do not cause
skew. Stop words are removed with an anti join, which Spark broadcasts if the list is small.
"""

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.core.partitioning import apply_per_key
from grantlake.core.ranking import top_k_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.keys import exact_ratio
from grantlake.functions.text import UNDETERMINED, WORD_PATTERN, words


def explode_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokenize ``text_col`` and replace it with a ``word`` column, with one row per occurrence."""
    return df.withColumn("word", F.explode(words(text_col))).drop(text_col)


def drop_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is a stop word for their ``lang``."""
    return df.join(stop_words, ["lang", "word"], "left_anti").select(*df.columns)


def drop_english_stop_words(
    df: DataFrame, stop_words: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop rows where ``word_col`` is an English stop word."""
    english_stop_words = stop_words.filter("lang = 'en'").select(
        F.col("word").alias(word_col)
    )
    return df.join(english_stop_words, word_col, "left_anti").select(*df.columns)


def paragraphs(qualified_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``lang``, ``text`` and ``keep_cols`` for each non-null paragraph of each abstract."""
    return (
        qualified_df.select(*keep_cols, F.inline("abstract"))
        .select(
            *keep_cols,
            F.coalesce("_lang", F.lit(UNDETERMINED)).alias("lang"),
            F.explode("p").alias("text")
        )
        .filter("text IS NOT NULL")
    )


def english_texts(qualified_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``text`` and ``keep_cols`` for each English paragraph."""
    return paragraphs(qualified_df, *keep_cols).filter("lang = 'en'").drop("lang")


def count_words(texts: DataFrame, stop_words: DataFrame, *group_cols: str) -> DataFrame:
    """Return word counts (``n``) for ``text`` by ``lang`` and ``group_cols``. Supports batch and streaming input."""
    filtered_words = drop_stop_words(explode_words(texts), stop_words)
    return filtered_words.groupBy("lang", *group_cols, "word").agg(
        F.count("*").alias("n")
    )


def count_title_words(qualified_df: DataFrame) -> DataFrame:
    """Return word counts (``n``) for English titles. Uses Spark's built-in stop words, so no table is needed."""
    tokenizer = RegexTokenizer(
        inputCol="title", outputCol="tokens", pattern=WORD_PATTERN, gaps=False
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US")
    titles = remover.transform(
        tokenizer.transform(qualified_df.filter("title IS NOT NULL"))
    )
    return (
        titles.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def top_words(qualified_df: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """Rank the ``k`` most frequent words per language and year, with their share of the group's word count."""
    group_cols = ["lang", "publication_year"]
    counts = materialize(
        count_words(
            paragraphs(qualified_df, "publication_year"), stop_words, "publication_year"
        )
    )
    totals = (
        counts.groupBy(*group_cols).sum("n").toDF("total_lang", "total_year", "total")
    )
    return (
        top_k_per_group(counts, group_cols, [F.desc("n"), "word"], k)
        .join(totals, F.expr("lang = total_lang AND publication_year <=> total_year"))
        .selectExpr(*group_cols, "rank", "word", "n", "n / total AS share")
    )


def fastest_growing_words(
    qualified_df: DataFrame, stop_words: DataFrame, k: int = 10, min_docs: int = 3
) -> DataFrame:
    """Rank each year's top ``k`` English words by year-over-year growth in document frequency.

    ``growth`` is normalized by the change in the total document count.
    """

    def extract_distinct_words(df: DataFrame) -> DataFrame:
        tokens = explode_words(english_texts(df, "filename", "publication_year"))
        return drop_english_stop_words(tokens, stop_words).distinct()

    dated_docs = qualified_df.filter("publication_year IS NOT NULL")
    year_totals = dated_docs.groupBy("publication_year").agg(
        F.count_distinct("filename").alias("n_all")
    )
    prev_year_totals = year_totals.selectExpr(
        "publication_year + 1L AS publication_year", "n_all AS n_all_before"
    )

    prev_year_window = (
        Window.partitionBy("word").orderBy("publication_year").rangeBetween(-1, -1)
    )
    counts = (
        apply_per_key(dated_docs, "filename", extract_distinct_words)
        .groupBy("publication_year", "word")
        .agg(F.count("filename").alias("n_docs"))
        .withColumn(
            "n_docs_before", F.zeroifnull(F.sum("n_docs").over(prev_year_window))
        )
        .filter(F.col("n_docs") >= min_docs)
    )
    smoothed_freq = F.col("n_docs") + 1
    prev_smoothed_freq = F.col("n_docs_before") + 1
    return (
        top_k_per_group(
            counts,
            ["publication_year"],
            [exact_ratio(smoothed_freq, prev_smoothed_freq).desc(), "word"],
            k,
        )
        .join(
            year_totals.join(prev_year_totals, "publication_year"), "publication_year"
        )
        .withColumn(
            "growth",
            smoothed_freq / prev_smoothed_freq * F.col("n_all_before") / F.col("n_all"),
        )
        .select("publication_year", "rank", "word", "n_docs", "n_docs_before", "growth")
    )


def recurring_phrases(
    qualified_df: DataFrame, stop_words: DataFrame, min_docs: int = 5
) -> DataFrame:
    """Count English bigrams and trigrams that have no stop words and occur in at least ``min_docs`` documents."""

    def count_per_document(df: DataFrame) -> DataFrame:
        shifted_words = (
            F.slice("words", start, F.size("words")) for start in (1, 2, 3)
        )
        ngrams = (
            english_texts(df, "filename")
            .withColumn("words", words("text"))
            .select(
                "filename",
                F.inline(F.arrays_zip(*shifted_words)).alias("one", "two", "three"),
            )
            .filter("two IS NOT NULL")
        )
        for word_col in ("one", "two"):
            ngrams = drop_english_stop_words(ngrams, stop_words, word_col)
        candidates = ngrams.selectExpr(
            "filename",
            """stack(2, concat(one, ' ', two), 2, NULL,
                        concat(one, ' ', two, ' ', three), 3, three) AS (phrase, n_words, three)""",
        )
        phrases = drop_english_stop_words(
            candidates.filter("phrase IS NOT NULL"), stop_words, "three"
        )
        return phrases.groupBy("filename", "phrase", "n_words").count()

    return (
        apply_per_key(qualified_df, "filename", count_per_document)
        .groupBy("phrase", "n_words")
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )


def find_stop_word_candidates(
    qualified_df: DataFrame,
    stop_words: DataFrame,
    min_docs: int = 5,
    share_denominator: int = 5,
) -> DataFrame:
    """Return non-stop words that occur in at least ``1 / share_denominator`` of their language's documents."""

    def extract_distinct_words(df: DataFrame) -> DataFrame:
        # Append an empty-string sentinel to each non-empty word array; its count is the language's document count.
        words_with_sentinel = F.when(
            F.size("words") > 0, F.array_append("words", F.lit(""))
        )
        texts = paragraphs(df, "filename").withColumn("words", words("text"))
        return texts.select(
            "filename", "lang", F.explode(words_with_sentinel).alias("word")
        ).distinct()

    lang_tagged_df = qualified_df.withColumn(
        "abstract", F.filter("abstract", lambda entry: entry["_lang"].isNotNull())
    )
    counts = materialize(
        apply_per_key(lang_tagged_df, "filename", extract_distinct_words)
        .groupBy("lang", "word")
        .agg(F.count("filename").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )
    totals = counts.filter("word = ''").selectExpr("lang", "n_docs AS n_lang_docs")
    return (
        drop_stop_words(counts.filter("word <> ''"), stop_words)
        .join(totals, "lang")
        .filter(share_denominator * F.col("n_docs") >= F.col("n_lang_docs"))
        .withColumn("doc_share", F.col("n_docs") / F.col("n_lang_docs"))
    )
