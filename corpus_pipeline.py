"""Clean, deduplicate and tokenize raw documents for training.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. Each stage takes the Spark session, the
previous stage's output and the corpus directory. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.core.partitioning import ensure_parallelism
from grantlake.core.scratch import release_scratch, create_scratch_folder
from grantlake.llm.bpe import round_trip
from grantlake.llm.datasets import (
    load_corpus_tokenizer,
    read_table,
    build_toxicity_model,
)
from grantlake.llm.decontamination import find_leaks
from grantlake.llm.frames import apply_preserving_columns, store, valid_utf8_text
from grantlake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from grantlake.llm.line_dedup import remove_repeated_lines
from grantlake.llm.toxicity import score_toxicity
from grantlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    model = build_toxicity_model(spark, sf_dir)
    return apply_preserving_columns(
        ensure_parallelism(docs),
        lambda df: score_toxicity(df, model).filter("NOT is_toxic"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed if present. Texts that were already null or blank are kept.
    """
    is_emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    deduped_df = apply_preserving_columns(
        ensure_parallelism(docs),
        lambda df: remove_repeated_lines(df).filter(~is_emptied),
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster. Texts without words are kept."""
    return drop_near_duplicates(
        ensure_parallelism(docs), SimilarityConfig(width=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        ensure_parallelism(docs),
        lambda df: find_leaks(df, benchmark_df).filter("NOT contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag lossless round trips. Null is treated as empty."""
    tokenized_df = round_trip(ensure_parallelism(docs), load_corpus_tokenizer())
    return tokenized_df.withColumn(
        "is_lossless", F.col("decoded") == valid_utf8_text()
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids that are fit for training."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the Parquet result")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
