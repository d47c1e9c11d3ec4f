"""Approximate aggregations using fixed-size, mergeable sketches that avoid shuffling the raw data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.core.scratch import materialize
from grantlake.functions.paths import delivery_week
from grantlake.operators.words import (
    drop_english_stop_words,
    english_texts,
    explode_words,
    paragraphs,
)

# Per-partition word sketches are merged into this many, so no single task receives a sketch from every partition.
_N_SKETCHES = 256
_SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def vocabulary_sketches(qualified: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the words per language and year, with their exact occurrence count.

    At the default size, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    texts = paragraphs(
        qualified.filter("publication_year IS NOT NULL"), "publication_year"
    )
    return (
        explode_words(texts)
        .groupBy("lang", "publication_year")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_agg("word", lg_config_k).alias("sketch"),
        )
    )


def vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct word counts per language."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("lang").orderBy("publication_year")
    )
    return sketches.select(
        "lang",
        "publication_year",
        "n_occurrences",
        F.hll_sketch_estimate("sketch").alias("approx_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_words_to_date"),
    )


def vocabulary_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate the distinct word count per language over an inclusive range of years."""
    return (
        sketches.filter(F.col("publication_year").between(first_year, last_year))
        .groupBy("lang")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_words"),
        )
    )


def find_heavy_hitters(
    qualified: DataFrame, stop_words: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find English words with a relative frequency of at least 1/``inverse_support``, using frequent-items sketches.

    With ``21 * inverse_support`` counters, each sketch's frequency error on its own input is at most a quarter of
    that threshold, and the same bound holds for the sum of all sketches. A cutoff at 75% of the threshold
    therefore has no false negatives and reports no word below half of the threshold.
    """
    n_counters = F.lit(21 * inverse_support)
    estimates = F.call_function("approx_top_k", "word", n_counters, n_counters)
    sketches = materialize(
        drop_english_stop_words(explode_words(english_texts(qualified)), stop_words)
        .withColumn("sketch_no", F.spark_partition_id() % _N_SKETCHES)
        .groupBy("sketch_no")
        .agg(estimates.alias("estimates"), F.count("*").alias("n"))
    )
    return (
        sketches.select(F.inline("estimates").alias("word", "estimate"))
        .groupBy("word")
        .agg(F.sum("estimate").alias("approx_n"))
        .withColumn("n_total", sketches.agg(F.sum("n")).scalar())
        .filter(F.col("approx_n") >= 0.75 * F.col("n_total") / inverse_support)
    )


def size_percentiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarize document size in bytes per delivery week. Percentiles have a rank error of at most 1/``accuracy``."""
    percentiles = F.percentile_approx("size", list(_SIZE_QUANTILES.values()), accuracy)
    return (
        bronze.filter("xml_value <> ''")
        .withColumn("size", F.octet_length("xml_value").cast("bigint"))
        .groupBy(
            F.coalesce(delivery_week("file_path"), F.lit("unknown")).alias(
                "delivery_week"
            )
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_SIZE_QUANTILES)
            ),
        )
    )
