import random

import pytest

from boxspark.columns import LEVELS, LEVEL_SCORES
from boxspark.operators import evaluation
from tests.builders import collect_sorted_rows, table


def make_prediction(model, actual, predicted=None, scores=(0.2, 0.3, 0.5)):
    labels = {"model": model, "actual": actual, "predicted": predicted}
    return labels | dict(zip(LEVEL_SCORES, scores))


def compute_pairwise_auc(scores_and_labels):
    positives, negatives = (
        [s for s, label in scores_and_labels if label == target]
        for target in (True, False)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)


def test_roc_auc_matches_pairwise_auc_when_partitioned(spark, as_if_huge):
    rng = random.Random(4)
    valid_rows = [
        make_prediction(
            "m", rng.choice(LEVELS), scores=[round(rng.random(), 1) for _ in LEVELS]
        )
        for _ in range(200)
    ]
    invalid_rows = [
        make_prediction("m", "pending"),
        make_prediction("m", "alto", scores=(0.1, None, float("nan"))),
    ]
    auc_df = evaluation.compute_roc_auc(
        table(spark, "prediction_log", valid_rows + invalid_rows)
    )

    scores_and_labels = {
        level: [(row[f"p_{level}"], row["actual"] == level) for row in valid_rows]
        for level in LEVELS
    }
    expected = {
        level: compute_pairwise_auc(scores_and_labels[level]) for level in LEVELS
    }
    expected["macro"] = sum(expected.values()) / 3
    expected["micro"] = compute_pairwise_auc(sum(scores_and_labels.values(), []))
    assert dict(
        collect_sorted_rows(auc_df.filter("n = 200"), "scope", "auc")
    ) == pytest.approx(expected)


def test_auc_is_half_for_constant_scores_and_null_for_missing_class(spark):
    log_df = table(
        spark,
        "prediction_log",
        [make_prediction("m", "alto"), make_prediction("m", "bajo")],
    )
    auc_by_scope = dict(
        collect_sorted_rows(evaluation.compute_roc_auc(log_df), "scope", "auc")
    )
    assert auc_by_scope == {
        "alto": 0.5,
        "bajo": 0.5,
        "medio": None,
        "macro": None,
        "micro": 0.25,
    }
    assert collect_sorted_rows(
        evaluation.compute_roc_points(log_df), "level", "tp", "fp", "tpr"
    ) == [
        ("alto", 1, 1, 1.0),
        ("bajo", 1, 1, 1.0),
        ("medio", 0, 2, None),
    ]


def test_classification_report_omits_missing_classes(spark):
    pairs = [("alto", "alto")] * 3 + [("bajo", "alto"), (None, "medio")]
    report_df = evaluation.compute_class_metrics(
        table(spark, "prediction_log", [make_prediction("m", *p) for p in pairs])
    )
    assert collect_sorted_rows(
        report_df, "label", "precision", "recall", "support"
    ) == [
        ("accuracy", 0.75, 0.75, 4),
        ("alto", 0.75, 1.0, 3),
        ("bajo", 0.0, 0.0, 1),
        ("macro avg", 0.375, 0.5, 4),
        ("weighted avg", 0.5625, 0.75, 4),
    ]
