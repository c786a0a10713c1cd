"""Parsing of served models' input forms and validation of submitted values.

Validation is data-driven: each request is joined with its model's row and validated with array
functions, so adding a model needs no code changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.functions.json_text import (
    parse_json_array,
    parse_json_number,
    parse_json_object,
)
from boxspark.functions.selecting import with_pushdown_barrier
from boxspark.operators.distribution import broadcast_if_small
from boxspark.operators.ordering import keep_first
from boxspark.storage import materialize

MODEL_KINDS = ("clustering", "classification", "regression")


def build_model_catalog(model_store: DataFrame) -> DataFrame:
    """Return each stored model with its form's ``fields`` and whether they cover its features.

    ``slots`` maps each feature to the position of the field that supplies it.
    """
    entries_sql = f"transform({parse_json_array('settings["Metrics"]')}, entry -> {parse_json_object('entry')})"
    numeric_names_sql = (
        "transform(fields, f -> if(f.field_type = 'str', NULL, f.model_col))"
    )
    slots_sql = f"transform(features, x -> int(zeroifnull(array_position({numeric_names_sql}, x.name))))"
    status_sql = f"""CASE WHEN (kind IN {MODEL_KINDS}) IS NOT TRUE OR n_features = 0 THEN 'no_model'
                      WHEN size(missing) > 0 THEN 'missing_features' ELSE 'ok' END"""
    return (
        model_store.selectExpr("*", f"{parse_json_object('config')} AS settings")
        .selectExpr(
            "*",
            "settings['Model Name'] AS model_name",
            "settings IS NOT NULL AS readable",
            with_pushdown_barrier(
                {
                    "fields": f"transform({entries_sql}, (entry, index) -> {_parse_field_sql()})"
                }
            ),
        )
        .selectExpr(
            "*",
            f"{slots_sql} AS slots",
            "zeroifnull(array_size(features)) AS n_features",
        )
        .selectExpr(
            "*",
            "coalesce(filter(features.name, (name, i) -> slots[i] = 0), array()) AS missing",
        )
        .selectExpr("* EXCEPT (settings)", f"{status_sql} AS model_status")
    )


def get_models_by_display_name(model_store: DataFrame) -> DataFrame:
    """Deduplicate the catalog by display name for joining, keeping the greatest ``model_key``."""
    named_models = (
        build_model_catalog(model_store).filter("model_name IS NOT NULL").drop("config")
    )
    return broadcast_if_small(
        materialize(keep_first(named_models, ["model_name"], [F.desc("model_key")]))
    )


def validate_forms(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Join each request with its model and add the validated ``values`` and a ``status``.

    ``values`` has one entry per form field. For duplicate keys, the last submitted value is used.
    """
    submitted_sql = """transform(fields, f ->
        get(sent_values, int(array_position(sent_keys, f.field_id)) - 1))"""
    numbers_sql = f"""zip_with(fields, transform(given, text -> {parse_json_number("text")}),
                           (f, number) -> {_cast_field_sql("number", "f.field_type")})"""
    values_sql = """transform(fields, (f, i) -> (
        f.position AS position,
        f.model_col AS model_col,
        if(f.field_type = 'str', coalesce(given[i], f.default_text), NULL) AS text,
        if(given[i] IS NULL, f.default_number, numbers[i]) AS number,
        CASE WHEN given[i] IS NULL THEN 'default'
             WHEN f.field_type = 'str' THEN 'ok'
             WHEN numbers[i] IS NULL THEN 'malformed'
             WHEN numbers[i] < f.min_value OR numbers[i] > f.max_value THEN 'out_of_range'
             ELSE 'ok' END AS state))"""
    status_sql = """CASE
        WHEN model_key IS NULL THEN 'unknown_model'
        WHEN sent_keys IS NULL THEN 'bad_form'
        WHEN arrays_overlap(values.state, array('malformed', 'out_of_range')) THEN 'bad_value'
        ELSE model_status END"""
    return (
        requests.selectExpr("* EXCEPT (form)", f"{parse_json_object('form')} AS sent")
        .selectExpr(
            "* EXCEPT (sent)",
            "reverse(map_keys(sent)) AS sent_keys",
            "reverse(map_values(sent)) AS sent_values",
        )
        .join(models, "model_name", "left")
        .selectExpr("*", f"{submitted_sql} AS given")
        .selectExpr("*", f"{numbers_sql} AS numbers")
        .selectExpr(
            "*",
            with_pushdown_barrier(
                {"values": f"if(sent_keys IS NULL, NULL, {values_sql})"}
            ),
        )
        .selectExpr(
            "* EXCEPT (sent_keys, sent_values, given, numbers)",
            f"{status_sql} AS status",
        )
    )


def field_value_sql(feature_name: str) -> str:
    """Return SQL for the numeric value of ``feature_name`` in a ``validate_forms`` row."""
    return f"get(filter(values, v -> v.model_col = '{feature_name}' AND v.text IS NULL), 0).number"


def _parse_field_sql() -> str:
    """Return SQL that parses a form field from its JSON ``entry`` and its ``index`` in the list."""
    type_sql = (
        "if(lower(entry['type']) IN ('str', 'int'), lower(entry['type']), 'float')"
    )
    default_sql = "coalesce(entry['default'], '0')"
    return f"""(
        index + 1 AS position,
        entry['id'] AS field_id,
        coalesce(entry['label'], entry['id']) AS label,
        {type_sql} AS field_type,
        if(entry['model_col'] != '', entry['model_col'], replace(entry['id'], '_', ' '))
            AS model_col,
        if({type_sql} = 'str', {default_sql}, NULL) AS default_text,
        {_cast_field_sql(f"try_cast({default_sql} AS double)", type_sql)} AS default_number,
        {_cast_field_sql("try_cast(entry['min'] AS double)", type_sql)} AS min_value,
        {_cast_field_sql("try_cast(entry['max'] AS double)", type_sql)} AS max_value,
        {_cast_field_sql("try_cast(coalesce(entry['step'], '1') AS double)", type_sql)} AS step)"""


def _cast_field_sql(number: str, field_type: str) -> str:
    """Return SQL to coerce a number to a field type: truncated toward zero if int, null if str."""
    truncated_sql = f"{number} - {number} % 1"
    return f"CASE {field_type} WHEN 'float' THEN {number} WHEN 'int' THEN {truncated_sql} END"
