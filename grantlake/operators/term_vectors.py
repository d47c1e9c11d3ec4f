"""Sparse document vectors for Spark ML. Feature hashing bounds the dimension without pruning the vocabulary."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlake.core.partitioning import skew_join
from grantlake.core.scratch import materialize
from grantlake.operators.corpus import document_count, document_frequencies

# Document frequency at which a word's IDF is halved. Rarer words link too few documents to indicate a subject area.
_SHRINKAGE_PRIOR_DOCS = 5


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector from sorted ``feature`` and ``weight`` pairs. Only JSON avoids a Python UDF here."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": entries["feature"],
        "values": entries["weight"],
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def hashed_vectors(term_counts: DataFrame, n_features: int) -> DataFrame:
    """Materialize each document's ``filename``, ``n_words`` and hashed TF-IDF ``features`` from term frequencies.

    ``wording`` is a hash of the features. All vectors are nonzero.
    """
    df = F.col("df")
    weight = (
        (1 + F.ln("tf"))
        * F.ln((document_count(term_counts) + 1) / df)
        * df
        / (df + _SHRINKAGE_PRIOR_DOCS)
    )
    # Cast to float so that floating-point summation order does not give identical texts different hashes.
    entries = F.sort_array(
        F.collect_list(
            F.struct("feature", F.col("weight").cast("float").alias("weight"))
        )
    )
    return materialize(
        skew_join(term_counts, document_frequencies(term_counts), "word")
        .withColumn("weight", weight)
        .groupBy("filename", F.pmod(F.hash("word"), n_features).alias("feature"))
        .agg(F.sum("weight").alias("weight"), F.sum("tf").alias("tf"))
        .groupBy("filename")
        .agg(F.sum("tf").alias("n_words"), entries.alias("entries"))
        .withColumns(
            {
                "wording": F.xxhash64("entries"),
                "features": _sparse_vector(F.col("entries"), n_features),
            }
        )
        .drop("entries")
    )
