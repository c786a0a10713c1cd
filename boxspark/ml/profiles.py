"""Player profiles, built by clustering standardised box-score statistics."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.columns import PROFILE_FEATURES
from boxspark.ml.blocks import Vectors
from boxspark.ml.kmeans import fit_kmeans, refine_centres
from boxspark.ml.models import Scaler, StoredModel
from boxspark.ml.spectral import assign_spectral_clusters

CLUSTERS = 4
STARTS = 50
SEED = 123

FITTED_MODEL_KEY = "profiles"


def fit_scaler(seasons: DataFrame) -> Scaler:
    return Scaler.fit(seasons, PROFILE_FEATURES)


def fit_profiles(
    seasons: DataFrame, scaler: Scaler, starts: int = STARTS
) -> StoredModel:
    """Run multi-start k-means and return the best result as a ``StoredModel``."""
    if seasons.isEmpty():
        raise ValueError("there are no rows to cluster")
    with _vectors(seasons, scaler) as vectors:
        return StoredModel(
            FITTED_MODEL_KEY,
            "clustering",
            scaler,
            fit_kmeans(vectors, CLUSTERS, starts),
        )


def refit_profiles(
    seasons: DataFrame, model: StoredModel, max_iterations: int
) -> StoredModel:
    """Return a new model warm-started from the centres of ``model``, so profile ids stay stable."""
    centres = model.weights
    if not seasons.isEmpty():
        with _vectors(seasons, model.scaler) as vectors:
            centres = refine_centres(vectors, centres, max_iterations)
    return replace(model, key=f"{model.key}_refit", weights=centres)


def _vectors(seasons: DataFrame, scaler: Scaler) -> Vectors:
    return Vectors.of(scaler.transform(seasons), scaler.outputs, SEED)


def _cluster_kmeans(seasons: DataFrame, scaler: Scaler) -> DataFrame:
    return fit_profiles(seasons, scaler).assign(seasons)


def _cluster_bisecting_kmeans(seasons: DataFrame, scaler: Scaler) -> DataFrame:
    # Spark splits a cluster by perturbing its centre in proportion to the centre's norm. For centred
    # data the first perturbation would be zero, so shift the vectors away from the origin.
    shifted_features = F.expr(
        f"array({', '.join(f'{name} + 1' for name in scaler.outputs)})"
    )
    features_df = scaler.transform(seasons).withColumn(
        "features", array_to_vector(shifted_features)
    )
    estimator = BisectingKMeans(k=CLUSTERS, seed=SEED, predictionCol="cluster")
    return estimator.fit(features_df).transform(features_df)


def _cluster_spectral(seasons: DataFrame, scaler: Scaler) -> DataFrame:
    return assign_spectral_clusters(
        scaler.transform(seasons), scaler.outputs, CLUSTERS, SEED
    )


# One centroid-based, one hierarchical and one graph-based method, all linear in the row count. Each
# adds the scaler's output columns and ``cluster``.
METHODS: dict[str, Callable[[DataFrame, Scaler], DataFrame]] = {
    "kmeans": _cluster_kmeans,
    "bisecting_kmeans": _cluster_bisecting_kmeans,
    "spectral": _cluster_spectral,
}
