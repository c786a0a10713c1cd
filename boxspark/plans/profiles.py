"""Clustering jobs that fit, assign, evaluate and summarise player profiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import PROFILE_FEATURES
from boxspark.functions import decisions
from boxspark.functions.numeric import format_two_decimals
from boxspark.ml import profiles
from boxspark.ml.models import StoredModel
from boxspark.ml.projection import Projection
from boxspark.ml.separation import ANCHORS, Clustering
from boxspark.ml.spectral import LANDMARKS, assign_spectral_clusters
from boxspark.operators import describe, season_files
from boxspark.operators.careers import transitions
from boxspark.operators.distribution import ensure_parallelism
from boxspark.plans.season_files import read_lines
from boxspark.session import run_concurrently
from boxspark.sinks import layouts
from boxspark.sinks.csv_files import write_csv
from boxspark.sinks.tables import write_table
from boxspark.sources.literals import create_local_dataframe
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder

# Key of the served clustering model in the model store.
SERVED_PROFILES_KEY = "roles"

_CLUSTER_LABEL = f"{decisions.cluster_label('cluster')} AS cluster_label"
_SCORECARD_SCHEMA = (
    "n_rows bigint, sizes array<bigint>, "
    "silhouette double, calinski_harabasz double, davies_bouldin double"
)


def profile_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Impute and standardise the 23 profile features. Writes ``scaling`` for use on new data."""
    seasons_df = read_table(spark, data_dir, "player_seasons")
    scaler = profiles.fit_scaler(seasons_df)
    write_table(scaler.to_frame(spark), f"{resolve_output_folder(spark, out)}/scaling")
    return (
        scaler.transform(seasons_df)
        .select("row_id", *scaler.outputs)
        .toDF("row_id", *scaler.names)
    )


def profile_kmeans(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    starts: int = profiles.STARTS,
    anchors: int = ANCHORS,
) -> DataFrame:
    """Fit and save a k-means model of four profiles, then label all rows with the reloaded copy.

    Writes ``profile_model``, ``clustered_dataset``, ``cluster_scores`` and ``cluster_summary``. The
    silhouette score compares each row with a sample of about ``anchors`` rows per cluster. If any
    cluster is larger than that, the score is approximate and ``silhouette_is_estimate`` is true.
    """
    out = resolve_output_folder(spark, out)
    features_df = _figures(spark, data_dir)
    fitted_model = profiles.fit_profiles(
        features_df, profiles.fit_scaler(features_df), starts
    )
    model = StoredModel.load(
        fitted_model.save(spark, f"{out}/profile_model"), fitted_model.key
    )
    seasons_df = ensure_parallelism(read_table(spark, data_dir, "player_seasons"))
    clustered_df = materialize(model.assign(seasons_df).selectExpr("*", _CLUSTER_LABEL))

    def write_scores() -> None:
        scores_df = create_local_dataframe(
            spark,
            [_compute_scorecard(clustered_df, model.scaler.outputs, anchors)],
            _SCORECARD_SCHEMA,
        )
        sampling_exprs = (
            f"sizes[0] > {anchors} silhouette_is_estimate",
            f"{anchors} silhouette_anchors",
        )
        write_table(scores_df.selectExpr("*", *sampling_exprs), f"{out}/cluster_scores")

    run_concurrently(
        spark,
        write_scores,
        lambda: write_csv(
            clustered_df, f"{out}/clustered_dataset", layouts.CLUSTERED_DATASET
        ),
        lambda: _write_summary(clustered_df, out),
    )
    return clustered_df.select("row_id", "cluster", "cluster_label", "distance")


def profile_spectral(
    spark: SparkSession, data_dir: str, *, landmarks: int = LANDMARKS
) -> DataFrame:
    """Group player seasons into four clusters by spectral clustering, an alternative to k-means.

    The similarity graph connects each row to approximately ``landmarks`` landmark points.
    """
    features_df = _figures(spark, data_dir)
    scaler = profiles.fit_scaler(features_df)
    spectral_args = (scaler.outputs, profiles.CLUSTERS, profiles.SEED, landmarks)
    clustered_df = assign_spectral_clusters(
        scaler.transform(features_df), *spectral_args
    )
    return clustered_df.selectExpr("row_id", "cluster", _CLUSTER_LABEL)


def profile_model_sweep(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Evaluate three clustering methods with k=4 and select the best by silhouette score.

    Writes ``sweep_clusters``, partitioned by method, and ``sweep_scores``, sorted best first.
    """
    out = resolve_output_folder(spark, out)
    features_df = materialize(ensure_parallelism(_figures(spark, data_dir)))
    scaler = profiles.fit_scaler(features_df)

    def evaluate_method(name: str) -> tuple:
        clustered_df = profiles.METHODS[name](features_df, scaler)
        vectors_df = materialize(
            clustered_df.select("row_id", "cluster", *scaler.outputs)
        )
        write_table(
            vectors_df.select("row_id", "cluster"),
            f"{out}/sweep_clusters/method={name}",
        )
        return name, *_compute_scorecard(vectors_df, scaler.outputs)

    scorecards = run_concurrently(
        spark, *(partial(evaluate_method, name) for name in profiles.METHODS)
    )
    sort_cols = (F.desc_nulls_last("silhouette"), "method")
    scores_df = create_local_dataframe(
        spark, scorecards, f"method string, {_SCORECARD_SCHEMA}"
    ).orderBy(*sort_cols)
    is_best = F.col("method") == scores_df.first().method
    return write_table(scores_df.withColumn("best", is_best), f"{out}/sweep_scores")


def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each player season onto the first two principal components."""
    seasons_df = read_table(spark, data_dir, "player_seasons")
    scaler = profiles.fit_scaler(seasons_df)
    scaled_df = scaler.transform(seasons_df)
    projected_df = Projection.fit(scaled_df, scaler.outputs).transform(scaled_df)
    return projected_df.select("row_id", "pc1", "pc2", "share1", "share2")


def profile_test_set(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, save and reload a profile model, then cluster and PCA-project unseen season files.

    The scaler, centroids and principal components are fitted on the training data only. Writes
    ``profile_model`` and ``test_set_profiles``.
    """
    out = resolve_output_folder(spark, out)
    features_df = _figures(spark, data_dir)
    scaler = profiles.fit_scaler(features_df)
    unseen_df = season_files.get_valid_rows(
        season_files.cast_lines(read_lines(spark, data_dir))
    )
    fitted_model, projection, test_df = run_concurrently(
        spark,
        lambda: profiles.fit_profiles(features_df, scaler),
        lambda: Projection.fit(scaler.transform(features_df), scaler.outputs),
        lambda: materialize(season_files.build_profile_inputs(unseen_df)),
    )
    model = StoredModel.load(
        fitted_model.save(spark, f"{out}/profile_model"), fitted_model.key
    )
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in model.scaler.names)
    projected_df = projection.transform(model.assign(test_df)).selectExpr(
        "path",
        "row_index",
        f"{null_count_expr} AS n_filled",
        "cluster",
        "distance",
        "pc1",
        "pc2",
    )
    return write_table(projected_df, f"{out}/test_set_profiles")


def profile_assign(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each player season a profile using the served model. Writes ``profiled_dataset``."""
    seasons_df = read_table(spark, data_dir, "player_seasons")
    profiled_df = (
        _load_served_model(spark, data_dir)
        .assign(seasons_df)
        .selectExpr(
            *seasons_df.columns,
            "cluster",
            "distance",
            f"{decisions.profile_name('cluster')} AS profile",
            f"{decisions.profile_colour('cluster')} AS colour",
        )
    )
    written_df = write_table(
        profiled_df, f"{resolve_output_folder(spark, out)}/profiled_dataset"
    )
    return written_df.select("row_id", "cluster", "distance", "profile", "colour")


def profile_refit(
    spark: SparkSession, data_dir: str, out: str | None = None, *, iterations: int = 20
) -> DataFrame:
    """Refit the served centroids on the current dataset and return old and new assignments.

    Cluster IDs are preserved. Writes ``refitted_model`` without modifying the served model.
    """
    seasons_df = read_table(spark, data_dir, "player_seasons")
    served_model = _load_served_model(spark, data_dir)
    refitted_model = profiles.refit_profiles(seasons_df, served_model, iterations)
    refitted_model.save(spark, f"{resolve_output_folder(spark, out)}/refitted_model")
    old_clusters_df = served_model.assign(seasons_df).selectExpr(
        *seasons_df.columns, "cluster AS old_cluster"
    )
    return refitted_model.assign(old_clusters_df).select(
        "row_id", "old_cluster", "cluster", "distance"
    )


def profile_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarise each served profile, e.g. for radar charts. Writes rounded ``cluster_summary``."""
    clustered_df = _load_served_model(spark, data_dir).assign(
        read_table(spark, data_dir, "player_seasons")
    )
    return _write_summary(clustered_df, resolve_output_folder(spark, out))


def profile_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored clustering model's centroids in original units, e.g. for radar charts."""
    return (
        read_table(spark, data_dir, "model_store")
        .filter("kind = 'clustering'")
        .selectExpr("model_key", "posexplode(features) AS (place, feature)")
        .selectExpr("*", "posexplode(feature.weights) AS (cluster, z)")
        .selectExpr(
            "model_key",
            "cluster",
            "place + 1 AS position",
            "feature.name AS metric",
            "z",
            "feature.mean + feature.scale * z AS centre_value",
            f"{decisions.profile_name('cluster')} AS profile",
            f"{decisions.profile_colour('cluster')} AS colour",
        )
    )


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact cluster separation metrics for the served profiles."""
    clustering = _build_served_clustering(spark, data_dir)
    schema = (
        "n bigint, k int, within_ss double, between_ss double, "
        "calinski_harabasz double, davies_bouldin double, silhouette_squared double"
    )
    return create_local_dataframe(
        spark, [(*clustering.scores(), clustering.squared_silhouette())], schema
    )


def profile_silhouette(
    spark: SparkSession, data_dir: str, *, anchors: int = ANCHORS
) -> DataFrame:
    """Estimate the Euclidean silhouette score per served profile and overall (cluster -1)."""
    return _build_served_clustering(spark, data_dir).silhouettes(anchors)


def profile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute players' season-to-season profile transitions and rating changes."""
    seasons_df = read_table(spark, data_dir, "player_seasons")
    return transitions(_load_served_model(spark, data_dir).assign(seasons_df))


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons").select(
        "row_id", *PROFILE_FEATURES
    )


def _load_served_model(spark: SparkSession, data_dir: str) -> StoredModel:
    return StoredModel.load(
        read_table(spark, data_dir, "model_store"), SERVED_PROFILES_KEY
    )


def _build_served_clustering(spark: SparkSession, data_dir: str) -> Clustering:
    model = _load_served_model(spark, data_dir)
    clustered_df = model.assign(read_table(spark, data_dir, "player_seasons"))
    vectors_df = clustered_df.select("row_id", "cluster", *model.scaler.outputs)
    return Clustering(materialize(ensure_parallelism(vectors_df)), model.scaler.outputs)


def _compute_scorecard(
    rows: DataFrame, columns: tuple[str, ...], anchors: int = ANCHORS
) -> tuple:
    clustering = Clustering(rows, columns)
    scores = clustering.scores()
    silhouette = (
        clustering.silhouettes(anchors).filter("cluster = -1").first().silhouette
    )
    cluster_sizes = sorted(clustering.sizes.tolist(), reverse=True)
    return (
        scores.n,
        cluster_sizes,
        silhouette,
        scores.calinski_harabasz,
        scores.davies_bouldin,
    )


def _write_summary(rows: DataFrame, out: str) -> DataFrame:
    summary_df = materialize(
        describe.compute_group_profiles(rows, "cluster", PROFILE_FEATURES)
    )
    rounded_cols = {
        name: F.expr(format_two_decimals(name)) for name in ("mean", "std", "z")
    }
    write_table(summary_df.withColumns(rounded_cols), f"{out}/cluster_summary")
    return summary_df
