"""The four level classifiers, built as Spark ML pipelines that take raw feature columns.

Each pipeline embeds its imputation values, scaling and level names and uses only built-in stages,
so a saved model loads in any Spark application.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import LEVELS, LEVEL_FEATURES, LEVEL_SCORES
from boxspark.functions.selecting import named
from boxspark.ml.blocks import Vectors
from boxspark.ml.levels import SEED, build_imputation_exprs, with_levels, with_test_flag
from boxspark.ml.margins import fit_linear_svms
from boxspark.ml.models import Scaler, dot_product_sql
from boxspark.ml.network import fit_network
from boxspark.operators.distribution import ensure_parallelism
from boxspark.sources.tables import require_columns
from boxspark.storage import materialize, require_replaceable

TREE_DEPTH = 5
FOREST_TREES = 100
# The maximum tree depth that Spark supports.
FOREST_DEPTH = 30
HIDDEN_UNITS = 100
NET_ITERATIONS = 300
SVM_PENALTY = 1e-3

# Convergence tolerance for the optimisers. The iteration limit only guards against non-convergence.
TOLERANCE = 1e-4
MAX_ITERATIONS = 10_000

# Training row count from which the faster NumPy network trainer outweighs the Python overhead.
BLOCKWISE_FROM = 100_000


@dataclass(frozen=True)
class ModelSizeLimits:
    """Upper bounds on model size.

    Unpruned trees grow with the training set, and the forest has to fit in the memory of every
    task, so it is trained on at most ``forest_rows`` labelled rows, sampled by a hash of their ids.
    The RBF kernel is approximated by the sines and cosines of ``svm_waves`` random projections.
    """

    forest_rows: int = 10_000
    svm_waves: int = 64


@dataclass(frozen=True)
class Split:
    """A train/test split: labelled rows with ``is_test``, and a scaler fit on training rows only."""

    rows: DataFrame
    scaler: Scaler
    seed: int
    capacity: ModelSizeLimits

    @classmethod
    def of(
        cls,
        seasons: DataFrame,
        seed: int = SEED,
        capacity: ModelSizeLimits = ModelSizeLimits(),
    ) -> "Split":
        flagged_df = with_test_flag(with_levels(seasons), seed)
        selected_df = flagged_df.select(
            "row_id", "level", "level_code", "is_test", *LEVEL_FEATURES
        )
        rows = materialize(ensure_parallelism(selected_df))
        return cls(
            rows, Scaler.fit(rows.filter("NOT is_test"), LEVEL_FEATURES), seed, capacity
        )

    @property
    def training(self) -> DataFrame:
        """The training rows, restricted to the ``label`` and feature columns."""
        return self.rows.filter("NOT is_test").select(
            _build_label_column("level_code", LEVELS), *LEVEL_FEATURES
        )


def fit_classifier(name: str, split: Split) -> PipelineModel:
    """Train one of ``CLASSIFIERS`` on the training rows."""
    if split.training.isEmpty():
        raise ValueError("there are no rated rows to train on")
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(LEVELS)
    )
    return PipelineModel([*CLASSIFIERS[name](split), label_converter])


def save_classifier(spark: SparkSession, model: PipelineModel, path: str) -> None:
    require_replaceable(spark, path)
    model.write().overwrite().save(path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` level and each level's probability."""
    require_columns(rows, LEVEL_FEATURES, "the level classifier")
    probabilities = vector_to_array(F.col("probability"))
    score_columns = [
        probabilities[code].alias(name) for code, name in enumerate(LEVEL_SCORES)
    ]
    return model.transform(rows).select(*rows.columns, "predicted", *score_columns)


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return each feature's Gini importance in a tree or forest, in descending order."""
    importances = model.stages[-2].featureImportances.toArray().tolist()
    return sorted(
        zip(LEVEL_FEATURES, importances), key=lambda pair: (-pair[1], pair[0])
    )


def _fit_tree(split: Split) -> list[Transformer]:
    stages = _build_imputation_stages(split.scaler)
    tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=128, seed=split.seed)
    return [*stages, tree.fit(_apply_stages(stages, split.training))]


def _fit_forest(split: Split) -> list[Transformer]:
    stages = _build_imputation_stages(split.scaler)
    forest = RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=split.seed
    )
    hash_ordered_df = split.rows.filter("NOT is_test").orderBy(
        F.xxhash64("row_id", F.lit("forest"))
    )
    sample_df = materialize(
        ensure_parallelism(
            materialize(hash_ordered_df.limit(split.capacity.forest_rows))
        )
    )
    return [
        *stages,
        forest.fit(_apply_stages(stages, replace(split, rows=sample_df).training)),
    ]


def _fit_neural_net(split: Split) -> list[Transformer]:
    stages = [
        _build_sql_transformer(split.scaler.formulas()),
        _build_assembler(split.scaler.outputs),
    ]
    layers = [len(LEVEL_FEATURES), HIDDEN_UNITS, len(LEVELS)]
    mlp = MultilayerPerceptronClassifier(
        layers=layers, maxIter=NET_ITERATIONS, tol=TOLERANCE, seed=split.seed
    )
    if split.training.count() < BLOCKWISE_FROM:
        return [*stages, mlp.fit(_apply_stages(stages, split.training))]
    # With maxIter=0, Spark ML only initialises the weights, or wraps the given ones in a model.
    single_row_df = materialize(_apply_stages(stages, split.training.limit(1)))
    initial_weights = mlp.setMaxIter(0).fit(single_row_df).weights.toArray()
    weights = fit_network(
        _build_training_vectors(split),
        layers,
        initial_weights,
        NET_ITERATIONS,
        TOLERANCE,
    )
    return [*stages, mlp.setInitialWeights(weights).fit(single_row_df)]


def _fit_svm(split: Split) -> list[Transformer]:
    """Fit one linear SVM per level on random Fourier features, which approximate an RBF kernel
    (Rahimi and Recht, 2007). Logistic regression calibrates the three margins into probabilities.
    """
    gamma = 1 / len(LEVEL_FEATURES)
    shape = (split.capacity.svm_waves, len(LEVEL_FEATURES))
    directions = np.random.default_rng(split.seed).normal(
        scale=np.sqrt(2 * gamma), size=shape
    )
    fourier_exprs = {
        f"{trig_func}_{index}": f"{trig_func}({dot_product_sql(split.scaler.outputs, direction)})"
        for trig_func in ("sin", "cos")
        for index, direction in enumerate(directions)
    }
    feature_map = partial(_compute_fourier_features, directions)
    with _build_training_vectors(split) as vectors:
        svm_weights = fit_linear_svms(
            vectors, feature_map, (len(LEVELS), len(fourier_exprs) + 1), SVM_PENALTY
        )
    margin_exprs = {
        f"margin_{code}": dot_product_sql((*fourier_exprs, "1"), w)
        for code, w in enumerate(svm_weights)
    }
    stages = [
        *map(
            _build_sql_transformer,
            (split.scaler.formulas(), named(fourier_exprs), named(margin_exprs)),
        )
    ]
    stages.append(_build_assembler(tuple(margin_exprs), "margins"))
    calibrator = LogisticRegression(
        featuresCol="margins",
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=1e-4,
    )
    margins_df = materialize(
        _apply_stages(stages, split.training).select("label", "margins")
    )
    return [*stages, calibrator.fit(margins_df)]


def _compute_fourier_features(directions: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Project each point onto ``directions`` and return the sines, the cosines and a bias term of 1.

    The half-angle tangent t gives both: sin = 2t / (1 + t^2) and cos = 2 / (1 + t^2) - 1.
    """
    features = np.ones((2 * len(directions) + 1, len(points)))
    sines, cosines = np.split(features[:-1], 2)
    np.tan(np.matmul(directions / 2, points.T, out=sines), out=sines)
    np.square(sines, out=cosines)
    cosines += 1
    sines *= np.divide(2, cosines, out=cosines)
    cosines -= 1
    return features.T


def _build_training_vectors(split: Split) -> Vectors:
    """Build one vector per training row: its level code, followed by its z-scores."""
    scaled_df = split.scaler.transform(split.rows.filter("NOT is_test"))
    labelled_df = scaled_df.withColumn("label", F.col("level_code").cast("double"))
    return Vectors.of(labelled_df, ("label", *split.scaler.outputs), split.seed)


def _build_label_column(code_column: str, classes: Sequence[str]) -> Column:
    """Build a label column whose metadata lists every class, even if the training rows lack one."""
    metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    return F.expr(f"double({code_column})").alias("label", metadata=metadata)


def _build_imputation_stages(scaler: Scaler) -> list[Transformer]:
    imputation_exprs = {
        f"filled_{name}": expr for name, expr in build_imputation_exprs(scaler).items()
    }
    return [
        _build_sql_transformer(named(imputation_exprs)),
        _build_assembler(tuple(imputation_exprs)),
    ]


def _build_sql_transformer(formulas: Sequence[str]) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(formulas)} FROM __THIS__")


def _build_assembler(
    columns: Sequence[str], output_column: str = "features"
) -> Transformer:
    return VectorAssembler(inputCols=list(columns), outputCol=output_column)


def _apply_stages(stages: list[Transformer], rows: DataFrame) -> DataFrame:
    return PipelineModel(stages).transform(rows)


CLASSIFIERS: dict[str, Callable[[Split], list[Transformer]]] = {
    "tree": _fit_tree,
    "forest": _fit_forest,
    "neural_net": _fit_neural_net,
    "svm": _fit_svm,
}
