"""Test dataset, evaluation and serving jobs against hand-computed values. All input is synthetic."""

import json
from functools import partial
from math import exp, nan, sqrt

import pytest

from boxspark.cli import jobs
from boxspark.columns import LEVEL_SCORES
from boxspark.session import run_concurrently
from tests.builders import (
    make_box_score,
    make_timestamp,
    fixture,
    collect_sorted_rows,
    write_tables,
)

SEASONS = [
    ("ANA", 2001, 2.0, 1.0),
    ("ANA", 2002, 30.0, 5.0),
    ("EVA", 2001, 4.0, 2.0),
    ("EVA", 2002, 3.0, nan),
    (None, 2002, 3.0, None),
]
PREDICTIONS = [
    ("alto", "alto", (0.8, 0.1, 0.1)),
    ("bajo", "bajo", (0.1, 0.8, 0.1)),
    ("medio", "medio", (0.1, 0.1, 0.8)),
    ("medio", "alto", (0.5, 0.1, 0.4)),
]


def model(key: str, kind: str, weights: list[float], **overrides) -> dict:
    """Build a model record with points as its only feature, scaled so 6 is z = 0 and 8 is z = 1."""
    config = json.dumps({"Model Name": key, "Metrics": [{"id": "pts"}]})
    features = [{"name": "pts", "mean": 6.0, "scale": 2.0, "weights": weights}]
    return {
        "model_key": key,
        "kind": kind,
        "config": config,
        "features": features,
    } | overrides


MODELS = [
    model("roles", "clustering", [-1.0, 2.0]),
    model(
        "levels",
        "classification",
        [1.0, -1.0, 0.0],
        intercepts=[0.0] * 3,
        classes=[0, 1, 2],
    ),
]
HIGH, LOW, MIDDLE = (exp(score) / (exp(1) + exp(-1) + 1) for score in (1, -1, 0))

# Job name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "dataset_overview": (
        "column_name IN ('player', 'pts', 'val')",
        "column_name n_rows n_missing",
        [("player", 5, 1), ("pts", 5, 0), ("val", 5, 2)],
    ),
    "dataset_season_trend": (
        "metric = 'pts'",
        "season n mean",
        [(2001, 2, 3), (2002, 3, 12)],
    ),
    "dataset_outliers": (
        "true",
        "player metric value side",
        [("ANA", "pts", 30, "high")],
    ),
    "profile_summary": (
        "metric = 'pts'",
        "cluster n mean std z",
        [
            (0, 4, 3, sqrt(2 / 3), -5.4 / sqrt(146.3)),
            (1, 1, 30, None, 21.6 / sqrt(146.3)),
        ],
    ),
    "profile_transitions": (
        "true",
        "from_cluster to_cluster n share val_change",
        [(0, 0, 1, 0.5, None), (0, 1, 1, 0.5, 4)],
    ),
    "profile_centres": (
        "true",
        "cluster position metric centre_value colour",
        [(0, 1, "pts", 4, "blue"), (1, 1, "pts", 10, "red")],
    ),
    "confusion_matrix": (
        "actual = 'medio'",
        "predicted n",
        [("alto", 1), ("bajo", 0), ("medio", 1)],
    ),
    "logged_model_comparison": (
        "true",
        "n_test accuracy f1_macro auc_micro auc_macro",
        [(4, 0.75, round(7 / 9, 3), round(31 / 32, 3), 1)],
    ),
    "score_probabilities": (
        "true",
        "label probability predicted",
        [("alto", HIGH, True), ("bajo", LOW, False), ("medio", MIDDLE, False)],
    ),
    "box_scores_to_predictions": (
        "player = 'SOL, EVA'",
        "games level probability cluster profile",
        [(2, "alto", HIGH, 1, "ANOTADORAS BASE")],
    ),
    "player_context_totals": (
        "team = 'OWLS'",
        "player team_pts team_fga opp_t1a",
        [("RUIZ, ANA", 40, 23, 8), ("SOL, EVA", 80, 46, 16)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    tables_dir = write_tables(
        tmp_path_factory.mktemp("dataset"),
        player_seasons=[
            dict(
                zip(("player", "season", "pts", "val"), row), row_id=row_id, league_id=1
            )
            for row_id, row in enumerate(SEASONS)
        ],
        prediction_log=[
            {
                "prediction_id": prediction_id,
                "model": "m",
                "actual": actual,
                "predicted": predicted,
            }
            | dict(zip(LEVEL_SCORES, scores))
            for prediction_id, (actual, predicted, scores) in enumerate(PREDICTIONS)
        ],
        model_store=MODELS,
        score_requests=[
            {
                "request_id": 1,
                "submitted_at": make_timestamp(0),
                "model_name": "levels",
                "form": '{"pts": 8}',
            }
        ],
        box_lines=make_box_score(1) + make_box_score(2)[1:],
        fixtures=[fixture(1), fixture(2)],
    )

    def run_job(name: str, condition: str, columns: str, _) -> tuple:
        return name, collect_sorted_rows(
            jobs()[name](spark, tables_dir).filter(condition), *columns.split()
        )

    tasks = (partial(run_job, name, *case) for name, case in EXPECTED.items())
    return dict(run_concurrently(spark, *tasks))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(name, results):
    assert results[name] == [pytest.approx(row) for row in EXPECTED[name][2]]
