"""Evaluation metrics for level classifiers.

Input rows have ``model``, ``actual``, ``predicted`` and ``p_<level>`` columns.

ROC points and AUC values are exact. Tied scores are aggregated before sorting, so a constant score
reduces to one row, while billions of distinct scores are sorted in range slices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import LEVELS, LEVEL_SCORES
from boxspark.functions.numeric import is_finite, safe_divide
from boxspark.operators.distribution import prepare_for_skew_join
from boxspark.operators.ordering import has_large_group, with_running_totals
from boxspark.storage import materialize

_CURVE_KEYS = ["model", "scope"]
_SCORES = ("precision", "recall", "f1")


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count predictions by actual and predicted level: nine rows per model, including zeros."""
    cell_structs = ", ".join(
        f"('{actual}' AS actual, '{predicted}' AS predicted, "
        f"count_if(actual = '{actual}' AND predicted = '{predicted}') AS n)"
        for actual in LEVELS
        for predicted in LEVELS
    )
    counts = (
        _filter_valid_labels(predictions)
        .groupBy("model")
        .agg(F.expr(f"array({cell_structs}) AS cells"))
    )
    return counts.select("model", F.inline("cells"))


def compute_class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and level.

    Each model also gets rows for accuracy and the macro and weighted averages.
    """
    count_structs = ", ".join(
        f"('{level}' AS label, count_if(actual = '{level}') AS support, "
        f"count_if(predicted = '{level}') AS claimed, "
        f"count_if(actual = '{level}' AND predicted = actual) AS correct)"
        for level in LEVELS
    )
    class_metrics = (
        _filter_valid_labels(predictions)
        .groupBy("model")
        .agg(F.expr(f"array({count_structs}) AS tallies"))
        .select("model", F.inline("tallies"))
        .filter("support + claimed > 0")
        .selectExpr(
            "model",
            "label",
            f"{safe_divide('correct', 'claimed')} AS precision",
            f"{safe_divide('correct', 'support')} AS recall",
            "2 * correct / (support + claimed) AS f1",
            "support",
            "correct",
        )
    )
    average_formulas = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
    }
    average_structs = ", ".join(
        f"('{label}' AS label, "
        + "".join(f"{formula.format(score=score)} AS {score}, " for score in _SCORES)
        + "sum(support) AS support)"
        for label, formula in average_formulas.items()
    )
    overall_metrics = class_metrics.groupBy("model").agg(
        F.expr(f"array({average_structs}) AS rows")
    )
    return class_metrics.drop("correct").union(
        overall_metrics.select("model", F.inline("rows"))
    )


def compute_roc_points(predictions: DataFrame) -> DataFrame:
    """Compute every point of the one-vs-rest ROC curve for each model and level."""
    counts = _count_by_score(predictions, "array(level)")
    class_totals = counts.groupBy(*_CURVE_KEYS).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return (
        _accumulate_by_threshold(counts)
        .join(prepare_for_skew_join(class_totals, _CURVE_KEYS), _CURVE_KEYS)
        .selectExpr(
            "model",
            "scope AS level",
            "threshold",
            "tp",
            "fp",
            "try_divide(tp, all_positives) AS tpr",
            "try_divide(fp, all_negatives) AS fpr",
        )
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute each model's ROC AUC per level, pooled over levels ('micro') and averaged ('macro').

    AUC is the fraction of positive-negative pairs that the scores rank correctly, with ties
    counting half. It is summed per threshold, without generating the pairs.
    """
    concordant_pairs_sql = "sum(negatives * (tp - positives / 2))"
    sample_count_sql = (
        f"sum(positives + negatives) div if(scope = 'micro', {len(LEVELS)}, 1)"
    )
    auc_df = (
        _accumulate_by_threshold(_count_by_score(predictions, "array(level, 'micro')"))
        .groupBy(*_CURVE_KEYS)
        .agg(
            F.expr(f"{sample_count_sql} AS n"),
            F.expr(
                f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )
    level_auc_clause = "(auc) FILTER (WHERE scope != 'micro')"
    macro_auc_sql = (
        f"if(count{level_auc_clause} = {len(LEVELS)}, avg{level_auc_clause}, NULL)"
    )
    macro_struct = f"('macro' AS scope, max(n) AS n, {macro_auc_sql} AS auc)"
    scopes = F.expr(
        f"array_append(collect_list((scope, n, auc)), {macro_struct}) AS scopes"
    )
    return auc_df.groupBy("model").agg(scopes).select("model", F.inline("scopes"))


def summarise_model_metrics(predictions: DataFrame) -> DataFrame:
    """Return each model's sample count, accuracy, macro F1 and micro/macro AUC, to 3 decimals."""

    def extract_metric(column: str, condition: str, alias: str) -> Column:
        return F.expr(f"round(max({column}) FILTER (WHERE {condition}), 3) AS {alias}")

    metrics_df = (
        compute_class_metrics(predictions)
        .groupBy("model")
        .agg(
            F.max("support").alias("n_test"),
            extract_metric("f1", "label = 'accuracy'", "accuracy"),
            extract_metric("f1", "label = 'macro avg'", "f1_macro"),
        )
    )
    auc_df = (
        compute_roc_auc(predictions)
        .groupBy("model")
        .agg(
            extract_metric("auc", "scope = 'micro'", "auc_micro"),
            extract_metric("auc", "scope = 'macro'", "auc_macro"),
        )
    )
    return metrics_df.join(auc_df, "model", "left")


def _filter_valid_labels(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        F.col("actual").isin(*LEVELS) & F.col("predicted").isin(*LEVELS)
    )


def _count_by_score(predictions: DataFrame, scopes_sql: str) -> DataFrame:
    """Count positives and negatives per model, scope and score, over rows with all scores finite."""
    score_structs = ", ".join(
        f"('{level}' AS level, p_{level} AS threshold)" for level in LEVELS
    )
    return materialize(
        predictions.filter(F.col("actual").isin(*LEVELS))
        .filter(" AND ".join(map(is_finite, LEVEL_SCORES)))
        .selectExpr("model", "actual", f"inline(array({score_structs}))")
        .selectExpr("*", f"explode({scopes_sql}) AS scope")
        .groupBy("model", "scope", "threshold")
        .agg(
            F.expr("count_if(actual = level) AS positives"),
            F.expr("count_if(actual != level) AS negatives"),
        )
    )


def _accumulate_by_threshold(counts: DataFrame) -> DataFrame:
    sum_columns = {"tp": F.col("positives"), "fp": F.col("negatives")}
    needs_slicing = has_large_group(counts, _CURVE_KEYS)
    return with_running_totals(
        counts, _CURVE_KEYS, [F.desc("threshold")], sum_columns, sliced=needs_slicing
    )
