"""Load the corpus tables and models used by the named queries and the pipeline.

A corpus directory contains one Parquet file or directory, ``<name>.parquet``, per table.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.bpe_transducer import Tokenizer
from grantlake.llm.noisy_or import NoisyOrModel
from grantlake.llm.tokenizer_file import load_tokenizer
from grantlake.llm.toxicity import is_held_out, train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if there are so few row groups that most cores would be idle."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) > n_cores / 2
        or docs.select(F.spark_partition_id()).distinct().count() > n_cores / 2
    ):
        return docs
    return docs.repartition(n_cores)


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> NoisyOrModel:
    """Train the toxicity model on the corpus labels, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)
