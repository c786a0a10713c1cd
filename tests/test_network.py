"""Check that neural network training on NumPy blocks matches Spark ML's optimization steps."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier

from boxspark.columns import LEVEL_FEATURES
from boxspark.ml import classifiers
from boxspark.ml.lbfgs import minimise
from boxspark.ml.models import Scaler
from boxspark.storage import materialize


def test_blockwise_training_matches_spark_ml_weights(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "NET_ITERATIONS", 12)
    monkeypatch.setattr(classifiers, "BLOCKWISE_FROM", 100)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    feature_exprs = (f"hash(id, '{name}') / 1e9 AS {name}" for name in LEVEL_FEATURES)
    df = session.range(0, 600 * cores, 1, cores).selectExpr(
        "id AS row_id", *feature_exprs
    )
    label_expr = "int(pts > 0) + int(reb > ast) AS level_code"
    df = materialize(df.selectExpr("*", label_expr, "row_id % 20 = 0 AS is_test"))
    split = classifiers.Split(
        df, Scaler.fit(df, LEVEL_FEATURES), 42, classifiers.ModelSizeLimits()
    )

    *stages, net, _ = classifiers.fit_classifier("neural_net", split).stages
    spark_mlp = MultilayerPerceptronClassifier(
        layers=[10, 100, 3], maxIter=12, tol=1e-4, seed=42
    )
    expected = spark_mlp.fit(PipelineModel(stages).transform(split.training))
    np.testing.assert_allclose(
        net.weights.toArray(), expected.weights.toArray(), atol=1e-8
    )
    assert net.summary().totalIterations == 0


def test_lbfgs_converges_on_rosenbrock_function():
    evaluated_points = []

    def rosenbrock(point):
        evaluated_points.append(point)
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    np.testing.assert_allclose(
        minimise(rosenbrock, np.array([-1.2, 1]), 300, 1e-9), 1, atol=1e-6
    )
    assert len(evaluated_points) < 100
