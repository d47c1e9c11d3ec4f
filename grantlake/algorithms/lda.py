"""Latent Dirichlet allocation using online variational Bayes with vectorized inference.

The model, updates and random sampling match Spark ML's ``LDA(subsamplingRate=1.0, learningOffset=1.0)``, so the same
seed gives the same topics. Spark ML spends most of its time inferring one document at a time; here each task infers
blocks of documents in NumPy. Spark aggregates the per-task counts, and only a topic-by-feature matrix is collected.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.scratch import materialize, scratch_space

# Words per block of documents, sized so the corresponding rows of the topic matrix fit in the CPU cache.
_BLOCK_WORDS = 1 << 14
_TOLERANCE = 1e-3
_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
_GAMMA_SHAPE = 100.0
# A fitted Spark ML model always initializes inference with this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
_EPSILON = 1e-100
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)


class _SparseDocuments(NamedTuple):
    """Sparse document vectors concatenated into flat arrays."""

    lengths: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _to_sparse_documents(vectors: pa.StructArray) -> _SparseDocuments:
    indices = vectors.field("indices")
    values = vectors.field("values")
    features = indices.flatten().to_numpy().astype(np.intp)
    return _SparseDocuments(
        indices.value_lengths().to_numpy(), features, values.flatten().to_numpy()
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from the asymptotic series at ``x + 6``, applying the six recurrence steps in pairs."""
    inverse, pair_product = 1 / (x + 6), x * (x + 5)
    inverse_sq = inverse * inverse
    series = np.zeros_like(x)
    for n in range(len(_BERNOULLI), 0, -1):
        series += _BERNOULLI[n - 1] / (2 * n)
        series *= inverse_sq
    # Match Spark ML's digamma, which is lower by this term (at most 3e-9), enough to change a mixture's last digits.
    series += 1 / 60 / np.square(np.square(np.maximum(x, 49 + x - np.floor(x))))
    return (
        (-5 - 2 * x)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
        - np.log(inverse)
        - 0.5 * inverse
        - series
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 10
    series = sum(
        bernoulli / shifted ** (2 * n + 1) for n, bernoulli in enumerate(_BERNOULLI, 1)
    )
    return (
        sum(1 / (x + step) ** 2 for step in range(10))
        + 1 / shifted
        + 0.5 / shifted**2
        + series
    )


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _batch_by_length(
    doc_indices: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Split ``doc_indices``, sorted longest first, into blocks of about ``_BLOCK_WORDS`` words including padding."""
    while len(doc_indices):
        size = max(1, _BLOCK_WORDS // lengths[doc_indices[0]])
        yield doc_indices[:size]
        doc_indices = doc_indices[size:]


def _infer_topic_distributions(
    documents: _SparseDocuments,
    feature_topics: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer each document's Dirichlet parameters over topics (gamma), iterating from ``start`` until convergence.

    Each block runs until at least half of its documents converge. The rest are then rebatched across all blocks.
    """
    lengths = documents.lengths
    doc_offsets = np.cumsum(lengths) - lengths
    gammas = np.broadcast_to(start, (len(lengths), len(prior))).copy()

    def update_block(block: np.ndarray) -> np.ndarray:
        word_offsets = np.arange(lengths[block[0]])
        word_mask = word_offsets < lengths[block, None]
        positions = (doc_offsets[block, None] + word_offsets) * word_mask
        weights = documents.weights[positions] * word_mask
        topics = feature_topics.take(documents.features[positions], 0)
        gamma = gammas[block]
        is_active = np.ones(len(block), bool)
        while 2 * np.count_nonzero(is_active) > len(block):
            topic_weights = np.exp(_digamma(gamma))
            ratios = weights / (
                (topics @ topic_weights[:, :, None])[:, :, 0] + _EPSILON
            )
            new_gamma = topic_weights * (ratios[:, None] @ topics)[:, 0] + prior
            change = np.einsum("dk->d", np.abs(new_gamma - gamma))
            np.copyto(gamma, new_gamma, where=is_active[:, None])
            is_active &= change > _TOLERANCE * len(prior)
        gammas[block] = gamma
        return block[is_active]

    pending = np.argsort(-lengths)
    while len(pending):
        pending = np.concatenate(
            [update_block(block) for block in _batch_by_length(pending, lengths)]
        )
    return gammas


def _sample_initial_gammas(
    spark: SparkSession, first_seed: int, n_starts: int, k: int
) -> np.ndarray:
    """Sample initial gamma vectors for inference, using consecutive seeds and the same RNG as Spark ML."""
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma_dist = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Py4J passes a small seed as an int, which seeds differently from a long. Its two 32-bit halves act as the long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    samples = []
    for seed in range(first_seed, first_seed + n_starts):
        seed_halves[0], seed_halves[1] = np.frombuffer(
            (seed % (1 << 64)).to_bytes(8, "big"), ">i4"
        ).tolist()
        rng.setSeed(seed_halves)
        samples.append(gamma_dist.sample(k).mkString(" ").split())
    return np.array(samples, float)


def _expected_counts(
    drawn: DataFrame, topics: np.ndarray, prior: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the E-step on the ``drawn`` sample. Return topic-feature counts, summed log mixtures and the sample size."""
    k, n_features = topics.shape
    topic_cols = [f"topic_{topic}" for topic in range(k)]
    exp_elog_beta = np.exp(_dirichlet_expectation(topics))
    topics_broadcast = drawn.sparkSession.sparkContext.broadcast(exp_elog_beta)

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_topics = topics_broadcast.value.T.copy()
        totals = np.zeros((k, n_features + 2))
        for batch in batches:
            lengths, features, weights = documents = _to_sparse_documents(
                batch["features"]
            )
            elog_theta = _dirichlet_expectation(
                _infer_topic_distributions(
                    documents, feature_topics, prior, starts[batch["origin"].to_numpy()]
                )
            )
            topic_weights, n_draws = np.exp(elog_theta).T, batch["n_draws"].to_numpy()
            norms = sum(
                np.repeat(topic_weight, lengths) * topic.take(features)
                for topic_weight, topic in zip(topic_weights, topics_broadcast.value)
            )
            ratios = weights * np.repeat(n_draws, lengths) / (norms + _EPSILON)
            for total, topic_weight in zip(totals, topic_weights):
                total[:-2] += np.bincount(
                    features, np.repeat(topic_weight, lengths) * ratios, n_features
                )
            totals[:, -2] += n_draws @ elog_theta
            totals[:, -1] += n_draws.sum()
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([slots, *totals[:, slots]], ["slot", *topic_cols])

    schema = ", ".join(["slot bigint", *(f"{name} double" for name in topic_cols)])
    try:
        slots, *sums = (
            drawn.mapInArrow(compute_partition_stats, schema)
            .groupBy("slot")
            .sum(*topic_cols)
            .toArrow()
            .columns
        )
    finally:
        topics_broadcast.destroy()
    totals = np.zeros((k, n_features + 2))
    totals[:, slots.to_numpy()] = [column.to_numpy() for column in sums]
    return totals[:, :-2] * exp_elog_beta, totals[:, -2], totals[0, -1]


def _update_prior(
    prior: np.ndarray, mean_elog_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, provided all values stay positive."""
    gradient = mean_elog_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    offset = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - offset) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _with_sample_counts(
    documents_df: DataFrame, seeds: list[int], n_partitions: int
) -> DataFrame:
    """Add each document's sample count per seed (``draws_0``, ``draws_1``, ...) and repartition evenly."""
    samples_df = union_all(
        documents_df.select("document")
        .sample(True, 1.0, seed)
        .withColumn("update", F.lit(update))
        for update, seed in enumerate(seeds)
    )
    count_exprs = (
        F.count_if(F.col("update") == update).alias(f"draws_{update}")
        for update in range(len(seeds))
    )
    counts_df = (
        samples_df.repartition(n_partitions, "document")
        .groupBy("document")
        .agg(*count_exprs)
    )
    return documents_df.repartition(n_partitions, "document").join(
        counts_df.hint("merge"), "document"
    )


def _fit_online_lda(
    vectors_df: DataFrame, k: int, iterations: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the topic-feature Dirichlet parameters and the document-topic prior."""
    spark = vectors_df.sparkSession
    topics = (
        LDA(k=k, maxIter=0, seed=seed)
        .fit(vectors_df.limit(1))
        .topicsMatrix()
        .toArray()
        .T
    )
    prior = np.full(k, 1 / k)
    seed_rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed: it initialized the random topics above, where one vector was needed only for its size.
    seed_rng.nextLong()

    documents_df = vectors_df.select(
        F.monotonically_increasing_id().alias("document"),
        F.spark_partition_id().alias("origin"),
        "features",
    )
    sample_seeds, init_seeds = [], []
    for _ in range(iterations):
        # A very small corpus can produce an empty sample, in which case the iteration is skipped.
        if (
            not documents_df.select("document")
            .sample(True, 1.0, sample_seed := seed_rng.nextLong())
            .isEmpty()
        ):
            sample_seeds.append(sample_seed)
            init_seeds.append(seed_rng.nextLong())
    if not sample_seeds:
        return topics, prior

    n_input_partitions = documents_df.rdd.getNumPartitions()
    n_cores = spark.sparkContext.defaultParallelism
    with scratch_space(spark, "lda") as scratch:
        training_df = materialize(
            _with_sample_counts(
                documents_df,
                sample_seeds,
                math.ceil(n_input_partitions / n_cores) * n_cores,
            ),
            scratch,
        )
        for update, init_seed in enumerate(init_seeds):
            sample_df = training_df.selectExpr(
                "origin", "features", f"draws_{update} AS n_draws"
            ).filter("n_draws > 0")
            initial_gammas = _sample_initial_gammas(
                spark, init_seed, n_input_partitions, k
            )
            counts, elog_theta_sum, sample_size = _expected_counts(
                sample_df, topics, prior, initial_gammas
            )
            learning_rate = (_LEARNING_OFFSET + update + 1) ** -_LEARNING_DECAY
            topics = (1 - learning_rate) * topics + learning_rate * (counts + 1 / k)
            prior = _update_prior(prior, elog_theta_sum / sample_size, learning_rate)
    return topics, prior


def compute_topic_mixtures(
    vectors_df: DataFrame, key: str, k: int, iterations: int, seed: int
) -> DataFrame:
    """Fit ``k`` topics to sparse ``features`` and return each row's ``key`` and topic ``mixture``.

    The input must be non-empty and contain no zero vectors. Each iteration samples documents with replacement,
    with a sample size roughly equal to the corpus size.
    """
    topics, prior = _fit_online_lda(vectors_df, k, iterations, seed)
    feature_topics = np.exp(_dirichlet_expectation(topics)).T.copy()
    (initial_gamma,) = _sample_initial_gammas(
        vectors_df.sparkSession, _INFERENCE_SEED, 1, k
    )

    def infer_mixtures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gammas = _infer_topic_distributions(
                _to_sparse_documents(batch["features"]),
                feature_topics,
                prior,
                initial_gamma,
            )
            mixtures = pa.FixedSizeListArray.from_arrays(
                (gammas / gammas.sum(axis=1, keepdims=True)).ravel(), k
            )
            yield pa.record_batch(
                [batch[key], mixtures.cast(pa.list_(pa.float64()))], [key, "mixture"]
            )

    schema = vectors_df.select(
        key, F.lit(None).cast("array<double>").alias("mixture")
    ).schema
    return vectors_df.select(key, "features").mapInArrow(infer_mixtures, schema)
