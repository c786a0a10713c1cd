"""Jobs that train and compare classifiers for player performance level."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from boxspark.columns import LEVEL_FEATURES, LEVEL_SCORES
from boxspark.ml import classifiers
from boxspark.ml.classifiers import CLASSIFIERS, ModelSizeLimits, Split
from boxspark.ml.levels import SEED, impute_features, with_levels
from boxspark.operators import evaluation
from boxspark.session import run_concurrently
from boxspark.sinks.tables import write_table
from boxspark.sources.literals import create_local_dataframe
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder


def level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player season as low, middle or high using exact rating terciles."""
    labelled_df = with_levels(read_table(spark, data_dir, "player_seasons"))
    return labelled_df.select(
        "row_id", "val", "level", "level_code", "cut_low", "cut_high"
    )


def level_training_set(
    spark: SparkSession, data_dir: str, out: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Build an 80/20 train/test split stratified by level, imputing nulls from the training set.

    Writes ``level_rows``, partitioned by ``is_test``, and ``fill_values``.
    """
    out = resolve_output_folder(spark, out)
    split = _load_train_test_split(spark, data_dir, seed)
    imputed_df = impute_features(split.rows, split.scaler).select(
        "row_id", "level", "is_test", "n_filled", *LEVEL_FEATURES
    )
    return run_concurrently(
        spark,
        lambda: write_table(imputed_df, f"{out}/level_rows", ["is_test"]),
        lambda: write_table(
            split.scaler.to_frame(spark).drop("scale"), f"{out}/fill_values"
        ),
    )[0]


def level_tree(
    spark: SparkSession, data_dir: str, out: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Train, save and evaluate a decision tree of depth 5."""
    return _train_and_evaluate(
        "tree", _load_train_test_split(spark, data_dir, seed), out
    )


def level_forest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    seed: int = SEED,
    max_rows: int = ModelSizeLimits.forest_rows,
) -> DataFrame:
    """Train, save and evaluate a random forest of 100 fully grown trees.

    Tree size grows with the training set, so training is capped at ``max_rows`` rows.
    """
    split = _load_train_test_split(
        spark, data_dir, seed, ModelSizeLimits(forest_rows=max_rows)
    )
    return _train_and_evaluate("forest", split, out)


def level_neural_net(
    spark: SparkSession, data_dir: str, out: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Train, save and evaluate a neural network with one hidden layer of 100 units."""
    return _train_and_evaluate(
        "neural_net", _load_train_test_split(spark, data_dir, seed), out
    )


def level_svm(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    seed: int = SEED,
    waves: int = ModelSizeLimits.svm_waves,
) -> DataFrame:
    """Train, save and evaluate a one-vs-rest SVM with an approximate RBF kernel.

    Increasing ``waves`` improves the kernel approximation.
    """
    return _train_and_evaluate(
        "svm",
        _load_train_test_split(spark, data_dir, seed, ModelSizeLimits(svm_waves=waves)),
        out,
    )


def level_model_comparison(
    spark: SparkSession, data_dir: str, out: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Train all four classifiers on the same split and compare their test set metrics.

    Writes ``test_predictions``, partitioned by model, and the ``comparison`` derived from it.
    """
    out = resolve_output_folder(spark, out)
    split = _load_train_test_split(spark, data_dir, seed)

    def fit_and_predict(name: str) -> DataFrame:
        model = classifiers.fit_classifier(name, split)
        return _to_prediction_log(name, classifiers.predict(model, split.rows))

    log_dfs = run_concurrently(
        spark, *(partial(fit_and_predict, name) for name in CLASSIFIERS)
    )
    predictions_df = write_table(
        reduce(DataFrame.union, log_dfs), f"{out}/test_predictions", ["model"]
    )
    metrics_df = evaluation.summarise_model_metrics(predictions_df)
    comparison_df = metrics_df.selectExpr(
        "model", f"{split.rows.count()}L AS n_rows", "* EXCEPT (model)"
    )
    return write_table(comparison_df, f"{out}/comparison")


def level_feature_importance(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return ranked feature importances for the decision tree and the random forest."""
    split = _load_train_test_split(spark, data_dir, seed)
    model_names = ("tree", "forest")
    models = run_concurrently(
        spark,
        *(partial(classifiers.fit_classifier, name, split) for name in model_names),
    )
    rows = [
        (name, feature, importance, rank)
        for name, model in zip(model_names, models)
        for rank, (feature, importance) in enumerate(
            classifiers.feature_importances(model), 1
        )
    ]
    return create_local_dataframe(
        spark, rows, "model string, feature string, importance double, place int"
    )


def _load_train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int,
    capacity: ModelSizeLimits = ModelSizeLimits(),
) -> Split:
    return Split.of(read_table(spark, data_dir, "player_seasons"), seed, capacity)


def _train_and_evaluate(name: str, split: Split, out: str | None) -> DataFrame:
    """Train and save a model, score all rows with the reloaded copy and write test set metrics."""
    spark = split.rows.sparkSession
    output_dir = f"{resolve_output_folder(spark, out)}/{name}"
    classifiers.save_classifier(
        spark, classifiers.fit_classifier(name, split), f"{output_dir}/model"
    )
    scored_df = classifiers.predict(
        PipelineModel.load(f"{output_dir}/model"), split.rows
    )
    predictions_df = materialize(
        scored_df.select("row_id", "level", "is_test", "predicted", *LEVEL_SCORES)
    )
    log_df = _to_prediction_log(name, predictions_df)
    run_concurrently(
        spark,
        lambda: write_table(
            evaluation.compute_class_metrics(log_df), f"{output_dir}/class_report"
        ),
        lambda: write_table(
            evaluation.compute_confusion_matrix(log_df),
            f"{output_dir}/confusion_matrix",
        ),
        lambda: write_table(
            evaluation.compute_roc_points(log_df), f"{output_dir}/roc_points"
        ),
    )
    return predictions_df


def _to_prediction_log(name: str, predicted: DataFrame) -> DataFrame:
    """Return the test set predictions in the schema the evaluation operators expect."""
    return predicted.filter("is_test").selectExpr(
        "row_id", f"'{name}' AS model", "level AS actual", "predicted", *LEVEL_SCORES
    )
