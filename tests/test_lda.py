"""Tests comparing topic mixtures with Spark ML's LDA. All documents are synthetic."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from grantlake.algorithms import lda
from grantlake.core.partitioning import ensure_parallelism
from grantlake.core.scratch import materialize
from grantlake.operators.themes import _theme_weights

N_FEATURES = 600


def _create_features_df(spark, lengths):
    rng = np.random.default_rng(1)
    feature_indices = (
        np.sort(rng.choice(N_FEATURES, length, replace=False)) for length in lengths
    )
    vectors = (
        Vectors.sparse(N_FEATURES, indices, rng.uniform(0.5, 6, len(indices)))
        for indices in feature_indices
    )
    return materialize(
        spark.createDataFrame(list(enumerate(vectors)), ["filename", "features"])
    )


def _compute_spark_ml_topic_distributions(features_df, k, iterations, seed):
    model = LDA(
        k=k, maxIter=iterations, seed=seed, subsamplingRate=1.0, learningOffset=1.0
    ).fit(features_df)
    rows = (
        model.transform(features_df).select("filename", "topicDistribution").collect()
    )
    return np.array([mixture.toArray() for _, mixture in sorted(rows)])


@pytest.mark.parametrize(
    "lengths, seed", [([1, N_FEATURES, *range(2, 90)], -7), ([3], 0)]
)
def test_topic_mixtures_match_spark_ml(spark, lengths, seed):
    features_df = _create_features_df(spark, lengths)
    mixtures = [
        row.mixture
        for row in sorted(
            lda.compute_topic_mixtures(features_df, "filename", 5, 6, seed).collect()
        )
    ]
    np.testing.assert_allclose(
        mixtures,
        _compute_spark_ml_topic_distributions(features_df, 5, 6, seed),
        rtol=0,
        atol=1e-8,
    )


def test_long_document_does_not_increase_padding_of_short_document_batches():
    lengths = np.array([50_000, 5_000, *[2] * 30_000])
    batches = list(lda._batch_by_length(np.arange(len(lengths)), lengths))
    assert np.concatenate(batches).tolist() == list(range(len(lengths)))
    assert max(len(batch) * lengths[batch].max() for batch in batches) == 50_000


def test_training_balances_partitions_and_infers_each_sampled_document_once(
    spark, monkeypatch
):
    skewed_df = materialize(
        _create_features_df(spark, [20] * 800).repartition(
            4, F.least("filename", F.lit(40))
        )
    )
    original_expected_counts = lda._expected_counts
    captured_batches = []

    def spy_expected_counts(sampled_df, *model_args):
        captured_batches.append(
            sampled_df.selectExpr("spark_partition_id() AS task", "n_draws").collect()
        )
        return original_expected_counts(sampled_df, *model_args)

    monkeypatch.setattr(lda, "_expected_counts", spy_expected_counts)
    weights = [
        row.weight for row in sorted(_theme_weights(skewed_df, 4, 2, 0).collect())
    ]
    np.testing.assert_allclose(
        weights,
        _compute_spark_ml_topic_distributions(
            ensure_parallelism(skewed_df), 4, 2, 0
        ).ravel(),
        rtol=0,
        atol=1e-8,
    )
    assert len(captured_batches) == 2
    for rows in captured_batches:
        assert len(rows) < 0.7 * sum(row.n_draws for row in rows)
        assert np.bincount([row.task for row in rows]).max() < len(rows) / 3
