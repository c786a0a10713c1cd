"""Test form validation and scoring with synthetic models and malformed forms."""

import json

import pytest

from boxspark.operators import forms, scoring
from boxspark.plans import serving
from tests.builders import make_timestamp, collect_sorted_rows, table, write_tables

FIELDS = [
    {"id": "who", "type": "STR"},
    {
        "id": "games_played",
        "type": "int",
        "default": 2.9,
        "min": -1.5,
        "max": 9,
        "model_col": "",
    },
    {"id": "p", "model_col": "pts", "type": "decimal", "label": None},
    {"id": "again", "model_col": "pts", "default": 77},
]


def model(key, kind, weights, feature="pts", **overrides):
    features = [{"name": feature, "mean": 1.0, "scale": 2.0, "weights": weights}]
    config = json.dumps({"Model Name": key[0], "Metrics": FIELDS})
    return {
        "model_key": key,
        "kind": kind,
        "config": config,
        "features": features,
    } | overrides


STORED_MODELS = [
    model("a_old", "regression", [9.0], intercepts=[9.0]),
    model("a_rating", "regression", [3.0], intercepts=[10.0]),
    model("b_roles", "clustering", [1.0, 3.0, 9.0, 9.0, -4.0]),
    model(
        "c_levels", "classification", [0.0, 1.0], intercepts=[0.0, 0.0], classes=[2, 7]
    ),
    model("d_lacking", "regression", [1.0], "who", intercepts=[0.0]),
    model("e_empty", None, [], features=None),
    model("f_broken", "clustering", [1.0], config='{"Model Name": "f"'),
]


@pytest.fixture(scope="module")
def read(spark):
    models = forms.get_models_by_display_name(
        table(spark, "model_store", STORED_MODELS)
    )

    def validate_requests(*requests):
        rows = [
            {
                "request_id": request_id,
                "submitted_at": make_timestamp(0),
                "model_name": name,
                "form": form,
            }
            for request_id, (name, form) in enumerate(requests)
        ]
        return forms.validate_forms(table(spark, "score_requests", rows), models)

    return validate_requests


def test_applies_field_defaults_and_reports_invalid_configs(spark, tmp_path):
    tables_dir = write_tables(tmp_path, model_store=STORED_MODELS[-2:])
    fields_df = serving.model_config_fields(spark, tables_dir, tables_dir)
    assert collect_sorted_rows(fields_df, "position", *fields_df.columns[4:])[:3] == [
        (1, "who", "str", "who", "0", None, None, None, None),
        (2, "games_played", "int", "games played", None, 2.0, -1.0, 9.0, 1.0),
        (3, "p", "float", "pts", None, 0.0, None, None, 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tables_dir}/invalid_configs"), "model_key"
    ) == [("f_broken",)]
    assert collect_sorted_rows(
        serving.model_feature_check(spark, tables_dir), "listed", "missing", "status"
    ) == [
        (False, ["pts"], "missing_features"),
        (True, [], "no_model"),
    ]


def test_numbers_are_parsed_strictly_and_range_checked_after_truncation(read):
    expected = {
        "9.9": (9.0, "ok"),
        '"-1.9e0"': (-1.0, "ok"),
        "10": (10.0, "out_of_range"),
        "null": (2.0, "default"),
        '99, "games_played": 3': (3.0, "ok"),
        **dict.fromkeys(
            ('" 3"', '"03"', '"3,5"', "true", "[3]", "1e999"), (None, "malformed")
        ),
    }
    validated_df = read(*(("a", f'{{"games_played": {value}}}') for value in expected))
    values = [
        row[1][1] for row in collect_sorted_rows(validated_df, "request_id", "values")
    ]
    assert [(value.number, value.state) for value in values] == list(expected.values())


def test_text_field_renders_non_string_values_as_json(read):
    validated_df = read(
        ("a", '{"who": "Ana"}'), ("a", '{"who": [1,true]}'), ("a", '{"who": ""}')
    )
    texts = [
        values[0].text
        for _, values in collect_sorted_rows(validated_df, "request_id", "values")
    ]
    assert texts == ["Ana", "[1,true]", ""]


def test_request_gets_first_matching_status(read):
    malformed_forms = (
        None,
        "",
        "[]",
        "[{}]",
        "null",
        "7",
        "{",
        "{} x",
        "{},{}",
        "{}]",
        "{'p': 1}",
    )
    expected = [
        *((name, "{", "unknown_model") for name in (None, "A", "f")),
        *(("a", form, "bad_form") for form in malformed_forms),
        ("e", '{"p": "x"}', "bad_value"),
        ("e", "{}", "no_model"),
        ("d", "{}", "missing_features"),
        ("a", ' {"other": {"p": "x"}}\n', "ok"),
    ]
    predictions = collect_sorted_rows(
        scoring.answers(read(*(case[:2] for case in expected))),
        *scoring.PREDICTION_COLUMNS,
    )
    assert [prediction[2] for prediction in predictions] == [
        status for *_, status in expected
    ]
    assert all(prediction[3:] == (None, None, None) for prediction in predictions[:-1])


def test_scores_each_model_type_and_breaks_ties_by_lowest_index(read):
    requests = [("a", 5), ("b", 5), ("b", -9), ("c", 1), ("c", 1e300)]
    predictions_df = scoring.answers(
        read(*((name, json.dumps({"p": pts})) for name, pts in requests))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "request_id", "code", "label", "value"
        )
    ] == [
        (None, None, 16.0),
        (0, "INTERIORES DEFENSIVAS", 1.0),
        (4, "Perfil desconocido", 1.0),
        (2, "medio", 0.5),
        (7, "7", 1.0),
    ]


def test_cluster_centre_is_reported_in_original_feature_units(read):
    comparison_df = scoring.compare_to_centre(
        read(("b", '{"p": 8}'), ("b", "{"), ("c", "{}")), 5
    )
    assert collect_sorted_rows(comparison_df, *comparison_df.columns) == [
        (0, 1, 1, "pts", 8.0, 7.0)
    ]
