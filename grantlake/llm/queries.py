"""Named queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.bpe import round_trip
from grantlake.llm.chat_format import rotate_perspectives
from grantlake.llm.datasets import (
    load_corpus_tokenizer,
    read_documents,
    read_table,
    build_toxicity_model,
)
from grantlake.llm.decontamination import find_leaks
from grantlake.llm.host_quality import evaluate_documents
from grantlake.llm.jaccard_join import SimilarityConfig, similarity_components
from grantlake.llm.license_scan import scan_licenses
from grantlake.llm.line_dedup import remove_repeated_lines
from grantlake.llm.sharding import assign_shards
from grantlake.llm.suffix_dedup import remove_repeated_substrings
from grantlake.llm.toxicity import is_held_out, score_toxicity


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal stats and remaining-text digest."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows and return each document's remaining text and which lines were removed."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"),
        load_corpus_tokenizer(),
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size.

    ``law`` is the balancing criterion. Balancing by bytes does not determine where a row would move if a shard were
    added, so ``grown_shard`` is null.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), n_shards=16)
    balance_criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the location of each leak."""
    results = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return results.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using three-word shingles and a Jaccard threshold of 0.9."""
    components = similarity_components(
        read_documents(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "dice", "licenses"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one masked training example per conversation and participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, and whether it was held out from training."""
    return score_toxicity(
        read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        "offending_sentences",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    evaluated = evaluate_documents(
        read_documents(spark, data_dir), host=F.col("source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected"
    )
