"""Tests that training passes use all cores and avoid recomputation without changing the models."""

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler

from boxspark.ml import classifiers
from boxspark.ml.blocks import BLOCK_ROWS, Vectors
from boxspark.ml.margins import fit_linear_svms
from boxspark.ml.network import fit_network


def spy_on_passes(monkeypatch, capture_fn):
    """Return a list that records ``capture_fn(blocks, result)`` on each ``Vectors.reduce`` call."""
    captured, original_reduce = [], Vectors.reduce

    def reduce_spy(vectors, summarise):
        result = original_reduce(vectors, summarise)
        captured.append(capture_fn(vectors._blocks, result))
        return result

    monkeypatch.setattr(Vectors, "reduce", reduce_spy)
    return captured


def test_skewed_partitions_are_rebalanced_and_network_matches_mllib(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, 2 * num_cores * BLOCK_ROWS, 1, 1).union(
        spark.range(-50 * num_cores, 0, 1, num_cores)
    )
    train_df = ids_df.selectExpr(
        "id AS row_id", "hash(id, 1) / 1e9 AS x", "hash(id, 2) / 1e9 AS y"
    )
    train_df = train_df.selectExpr("*", "double(int(x > 0) + int(x > y)) AS label")
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(train_df)
    initial_weights = np.random.default_rng(1).normal(size=33)
    mllib_classifier = MultilayerPerceptronClassifier(
        layers=[2, 5, 3], maxIter=4, initialWeights=initial_weights
    )

    blocks_per_partition = spy_on_passes(
        monkeypatch, lambda blocks, _: blocks.glom().map(len).collect()
    )
    weights = fit_network(
        Vectors.of(train_df, ("label", "x", "y"), 1),
        [2, 5, 3],
        initial_weights,
        4,
        1e-6,
    )
    np.testing.assert_allclose(
        weights, mllib_classifier.fit(assembled_df).weights.toArray(), atol=1e-10
    )
    assert set(map(tuple, blocks_per_partition)) == {(3,) * num_cores}


def test_linear_svms_converge_updating_hessian_only_for_rows_crossing_margin(
    spark, monkeypatch
):
    features = np.column_stack(
        [np.random.default_rng(2).normal(size=(900, 3)), np.ones(900)]
    )
    labels = np.digitize(features[:, 0] + features[:, 1] * features[:, 2], [-0.5, 0.5])
    blocks = [
        (np.arange(300), block)
        for block in np.split(np.column_stack([labels, features]), 3)
    ]

    hessian_updates = spy_on_passes(monkeypatch, lambda _, totals: totals[:, :4, :4])
    vectors = Vectors(spark.sparkContext.parallelize(blocks, 2))
    for label, weights in enumerate(fit_linear_svms(vectors, np.asarray, (3, 4), 1e-3)):
        targets = np.where(labels == label, 1, -1)
        violates_margin = targets * (features @ weights) < 1
        hessian = features[violates_margin].T @ features[violates_margin]
        optimal_weights = np.linalg.solve(
            hessian + 900e-3 * np.eye(4),
            targets[violates_margin] @ features[violates_margin],
        )
        np.testing.assert_allclose(weights, optimal_weights, atol=1e-10)
        np.testing.assert_allclose(sum(hessian_updates)[label], hessian, atol=1e-9)
    assert not hessian_updates[-1].any()


def test_fourier_features_match_sine_and_cosine_including_at_tangent_poles():
    points = np.array(
        [[0], [1e-9], [0.7], [np.pi], [-np.pi], [3 * np.pi], [12_345.678]]
    )
    frequencies = np.array([[1], [-0.5]])
    angles = points @ frequencies.T
    expected = np.column_stack([np.sin(angles), np.cos(angles), np.ones(len(points))])
    actual = classifiers._compute_fourier_features(frequencies, points)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-15)


def test_blocks_are_cached_with_deserialized_storage_level(spark):
    blocks = spark.sparkContext.parallelize([(np.arange(2), np.eye(2))])
    with Vectors(blocks):
        storage_level = blocks.getStorageLevel()
    assert storage_level.deserialized and storage_level.useDisk
