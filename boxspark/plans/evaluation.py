"""Evaluation metrics for the classifiers in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from boxspark.operators import evaluation
from boxspark.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's predictions by true and predicted class."""
    return evaluation.compute_confusion_matrix(
        read_table(spark, data_dir, "prediction_log")
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's per-class precision, recall and F1, plus accuracy and averages."""
    return evaluation.compute_class_metrics(
        read_table(spark, data_dir, "prediction_log")
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve for each classifier and class."""
    return evaluation.compute_roc_points(read_table(spark, data_dir, "prediction_log"))


def auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC: per class, micro-averaged and macro-averaged."""
    return evaluation.compute_roc_auc(read_table(spark, data_dir, "prediction_log"))


def logged_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged classifiers on accuracy, macro F1 and both AUC scores, one row per model."""
    return evaluation.summarise_model_metrics(
        read_table(spark, data_dir, "prediction_log")
    )
