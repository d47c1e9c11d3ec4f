"""Build a bilingual glossary from parallel document titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.ordering import assign_ordered_ids
from grantlake.core.partitioning import skew_join
from grantlake.core.ranking import first_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.keys import exact_ratio
from grantlake.functions.rules import title_in
from grantlake.functions.text import words
from grantlake.operators.documents import well_formed_documents
from grantlake.operators.words import drop_stop_words


def _title_pairs(bronze: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Deduplicate English/foreign title pairs and tokenize each title into its distinct words."""
    sides = {"english": title_in("en"), "foreign": title_in(F.col("glossary"))}
    return (
        well_formed_documents(bronze, "titles")
        .withColumn("glossary", F.explode(F.lit(list(languages))))
        .select(
            "glossary", *(F.lower(title).alias(side) for side, title in sides.items())
        )
        .dropna()
        .distinct()
        .select(
            "glossary",
            *(F.array_distinct(words(side)).alias(f"{side}_words") for side in sides),
        )
    )


def _vocabulary(pairs: DataFrame, stop_words: DataFrame, min_pairs: int) -> DataFrame:
    """Return each glossary's frequent words with their title pair ``count`` and an alphabetical ID, ``number``."""
    stacked = pairs.selectExpr(
        "glossary",
        "stack(2, 'en', english_words, glossary, foreign_words) AS (lang, words)",
    )
    counts = (
        stacked.withColumn("word", F.explode("words"))
        .groupBy("glossary", "lang", "word")
        .count()
    )
    return assign_ordered_ids(
        drop_stop_words(counts.filter(F.col("count") >= min_pairs), stop_words),
        "number",
    )


def _prefix_vocabulary_columns(vocabulary: DataFrame, side: str) -> DataFrame:
    return vocabulary.select(
        "glossary",
        *(F.col(name).alias(f"{side}_{name}") for name in ("word", "count", "number")),
    )


def find_translations(
    bronze: DataFrame,
    stop_words: DataFrame,
    languages: tuple[str, ...] = ("de", "fr"),
    min_pairs: int = 3,
) -> DataFrame:
    """Find the best translation of each English title word per language, ranked by Dice coefficient.

    Co-occurrences are counted only within a title pair, so the cost is linear in the number of titles. Words
    in fewer than ``min_pairs`` pairs are pruned first, since they cannot co-occur that often. The aggregation
    uses numeric word IDs, which are much cheaper to group by than two strings.
    """
    pairs = materialize(_title_pairs(bronze, languages))
    vocabulary = _vocabulary(pairs, stop_words, min_pairs)
    english_vocab = _prefix_vocabulary_columns(
        vocabulary.filter("lang = 'en'"), "english"
    )
    foreign_vocab = _prefix_vocabulary_columns(
        vocabulary.filter("lang <> 'en'"), "foreign"
    )
    n_pairs = F.col("n_pairs")
    n_total = F.col("english_count") + F.col("foreign_count")
    for word, vocab in (
        ("english_word", english_vocab),
        ("foreign_word", foreign_vocab),
    ):
        pairs = skew_join(
            pairs.withColumn(word, F.explode(f"{word}s")).drop(f"{word}s"),
            vocab,
            ["glossary", word],
        )
    cooccurrences = (
        pairs.groupBy("english_number", "foreign_number")
        .agg(F.count("*").alias("n_pairs"))
        .filter(n_pairs >= min_pairs)
        .join(foreign_vocab.withColumnRenamed("glossary", "lang"), "foreign_number")
        .join(english_vocab, "english_number")
    )
    best = first_per_group(
        cooccurrences,
        ["english_number"],
        [exact_ratio(n_pairs, n_total).desc(), "foreign_number"],
    )
    return best.select(
        "lang",
        "english_word",
        "foreign_word",
        "n_pairs",
        (2 * n_pairs / n_total).alias("dice"),
    )
