"""Model serving jobs: input form handling and inference on submitted forms and full reports."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import LEVEL_FEATURES, LEVEL_SCORES, PLAYER_SEASON_KEYS
from boxspark.functions import decisions
from boxspark.ml import classifiers, profiles
from boxspark.ml.models import StoredModel
from boxspark.operators import forms, reports, scoring, season_files
from boxspark.operators.distribution import ensure_parallelism
from boxspark.plans.archive import Archive
from boxspark.plans.profiles import SERVED_PROFILES_KEY
from boxspark.plans.season_files import read_lines
from boxspark.session import run_concurrently
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import SchemaError, read_table
from boxspark.storage import materialize, resolve_output_folder, write_once

# Key of the served level classifier in the model store.
SERVED_LEVELS_KEY = "levels"

_log = logging.getLogger(__name__)


def model_config_fields(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flatten the models' JSON form definitions into one table. Writes ``invalid_configs``."""
    catalog_df = forms.build_model_catalog(read_table(spark, data_dir, "model_store"))
    path = f"{resolve_output_folder(spark, out)}/invalid_configs"
    if not write_table(
        catalog_df.filter("NOT readable").select("model_key", "config"), path
    ).isEmpty():
        _log.warning(
            "some form definitions are no JSON objects; they are listed in %s", path
        )
    return catalog_df.select("model_key", "model_name", F.inline("fields")).selectExpr(
        "model_key", "position", "* EXCEPT (model_key, position)"
    )


def model_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model exists in the store and its form supplies all required features."""
    return forms.build_model_catalog(
        read_table(spark, data_dir, "model_store")
    ).selectExpr(
        "model_key",
        "model_name IS NOT NULL AS listed",
        "n_features",
        "missing",
        "model_status AS status",
    )


def form_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each form's types, defaults, bounds and column mappings to the submitted values."""
    values_df = _load_forms(spark, data_dir).select(
        "request_id", "model_key", F.inline("values")
    )
    output_cols = (
        "request_id",
        "position",
        "model_key",
        "model_col",
        "text",
        "number",
        "state",
    )
    return values_df.select(*output_cols)


def score_forms(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each submitted form and predict a profile, level or numeric value.

    Writes ``predictions``, and ``refused_requests`` with the reason for each rejection.
    """
    out = resolve_output_folder(spark, out)
    predictions_df = scoring.answers(_load_forms(spark, data_dir)).select(
        *scoring.PREDICTION_COLUMNS
    )
    written_df = write_table(predictions_df, f"{out}/predictions")
    write_table(scoring.get_rejected_requests(written_df), f"{out}/refused_requests")
    return written_df


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities for each classified form."""
    return scoring.get_class_probabilities(_load_forms(spark, data_dir))


def score_centre_compare(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Compare each profiled form's largest feature values with its cluster centroid."""
    return scoring.compare_to_centre(_load_forms(spark, data_dir), top)


def box_scores_to_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict player levels and profiles from raw box scores. Writes them partitioned by season."""
    model_store_df = read_table(spark, data_dir, "model_store")
    level_model, profile_model = (
        StoredModel.load(model_store_df, key)
        for key in (SERVED_LEVELS_KEY, SERVED_PROFILES_KEY)
    )
    report_df = reports.player_report(
        Archive.read(spark, data_dir).player_games(), PLAYER_SEASON_KEYS
    )
    predictions_df = profile_model.assign(level_model.classify(report_df)).selectExpr(
        *PLAYER_SEASON_KEYS,
        "games",
        "level",
        "probability",
        "cluster",
        f"{decisions.profile_name('cluster')} AS profile",
    )
    return write_table(
        predictions_df,
        f"{resolve_output_folder(spark, out)}/player_predictions",
        ["season"],
    )


def season_files_to_served_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unify the season files, train and save both models, then score the submitted forms.

    Writes ``training_data``, ``level_model``, ``profile_model`` and ``answers``. A rerun with the
    same ``out`` reuses any of the first three outputs that are already complete.
    """
    out = resolve_output_folder(spark, out)
    unified_df = season_files.get_valid_rows(
        season_files.cast_lines(read_lines(spark, data_dir))
    )
    write_once(
        spark, f"{out}/training_data", lambda path: write_table(unified_df, path)
    )
    seasons_df = spark.read.parquet(f"{out}/training_data")
    seasons_df = seasons_df.withColumn("row_id", F.concat_ws(":", "path", "line_no"))

    def train_level_model(path: str) -> None:
        model = classifiers.fit_classifier("forest", classifiers.Split.of(seasons_df))
        classifiers.save_classifier(spark, model, path)

    def train_profile_model(path: str) -> None:
        profiles.fit_profiles(seasons_df, profiles.fit_scaler(seasons_df)).save(
            spark, path
        )

    requests_df = _load_forms(spark, data_dir).select(
        "request_id", "model_key", "status", "values"
    )
    _, _, requests_df = run_concurrently(
        spark,
        lambda: write_once(spark, f"{out}/level_model", train_level_model),
        lambda: write_once(spark, f"{out}/profile_model", train_profile_model),
        lambda: materialize(requests_df).filter("status = 'ok'"),
    )
    catalog_df = forms.build_model_catalog(read_table(spark, data_dir, "model_store"))

    level_model = PipelineModel.load(f"{out}/level_model")
    probabilities_expr = f"array({', '.join(LEVEL_SCORES)})"
    levels_df = classifiers.predict(
        level_model,
        _build_model_inputs(requests_df, catalog_df, SERVED_LEVELS_KEY, LEVEL_FEATURES),
    )
    levels_df = levels_df.selectExpr(
        "request_id",
        "model_key",
        f"{decisions.argmax(probabilities_expr)} AS code",
        "predicted AS label",
        f"array_max({probabilities_expr}) AS value",
    )

    profile_model = StoredModel.load(
        spark.read.parquet(f"{out}/profile_model"), profiles.FITTED_MODEL_KEY
    )
    profiles_df = profile_model.assign(
        _build_model_inputs(
            requests_df, catalog_df, SERVED_PROFILES_KEY, profile_model.scaler.names
        )
    )
    profiles_df = profiles_df.selectExpr(
        "request_id",
        "model_key",
        "cluster AS code",
        f"{decisions.cluster_label('cluster')} AS label",
        "distance AS value",
    )
    return write_table(levels_df.union(profiles_df), f"{out}/answers")


def _load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    models = forms.get_models_by_display_name(
        read_table(spark, data_dir, "model_store")
    )
    requests_df = read_table(spark, data_dir, "score_requests")
    return forms.validate_forms(
        ensure_parallelism(requests_df.distinct(), scan=requests_df), models
    )


def _build_model_inputs(
    requests_df: DataFrame, catalog_df: DataFrame, key: str, features: tuple[str, ...]
) -> DataFrame:
    """Return one model's requests with a column per feature; raise if its form lacks a feature."""
    fields_df = catalog_df.filter(F.col("model_key") == key).select(F.inline("fields"))
    available_features = {
        field.model_col for field in fields_df.filter("field_type != 'str'").collect()
    }
    if missing_features := [
        name for name in features if name not in available_features
    ]:
        raise SchemaError(f"the form of {key!r} lacks the features {missing_features}")
    feature_exprs = (f"{forms.field_value_sql(name)} AS {name}" for name in features)
    return requests_df.filter(F.col("model_key") == key).selectExpr(
        "request_id", "model_key", *feature_exprs
    )
