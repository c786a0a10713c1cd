"""Linear-time landmark-based spectral clustering (Chen and Cai, 2011).

A full pairwise similarity graph does not scale. Instead, each row is represented by its affinities
to a fixed number of landmark rows, and the similarity of two rows is the probability of a two-step
random walk between them via a landmark. The graph's eigenvectors are derived from a
landmark-by-landmark Gram matrix, which is aggregated in one pass. Half of the landmarks are sampled
uniformly and the rest are weighted by distance from those already chosen, so that small, isolated
clusters get their own landmarks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.ml.blocks import BLOCK_ROWS, Vectors, pairwise_squared_distances
from boxspark.ml.kmeans import sample_by_distance, fit_kmeans

LANDMARKS = 300
_STARTS = 10
_SAMPLING_PASSES = 3


def assign_spectral_clusters(
    df: DataFrame,
    columns: Sequence[str],
    n_clusters: int,
    seed: int,
    n_landmarks: int = LANDMARKS,
) -> DataFrame:
    """Add a ``cluster`` column to a DataFrame with a ``row_id`` and standardised ``columns``."""
    shuffled_df = df.orderBy(F.xxhash64("row_id", F.lit(seed + 1))).select(*columns)
    if not (uniform_sample := shuffled_df.take(n_landmarks // 2 + 1)):
        raise ValueError("there are no rows to cluster")
    vectors, landmarks = Vectors.of(df, columns, seed), np.array(uniform_sample)
    for _ in range(_SAMPLING_PASSES):
        weighted_sample = sample_by_distance(
            vectors, landmarks, max(n_landmarks // 2 // _SAMPLING_PASSES, 1)
        )
        landmarks = np.concatenate([landmarks, weighted_sample])
    landmarks = np.unique(landmarks, axis=0)
    bandwidth = _estimate_kernel_bandwidth(landmarks)

    def compute_affinities(points: np.ndarray) -> np.ndarray:
        sq_distances = pairwise_squared_distances(points, landmarks)
        weights = np.exp(
            (sq_distances.min(axis=1, keepdims=True) - sq_distances) / (2 * bandwidth)
        )
        return weights / weights.sum(axis=1, keepdims=True)

    def compute_gram_matrix(_hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
        affinities = compute_affinities(points)
        return affinities.T @ affinities

    projection = _compute_spectral_projection(
        vectors.reduce(compute_gram_matrix), n_clusters
    )

    def embed(points: np.ndarray) -> np.ndarray:
        projected = compute_affinities(points) @ projection
        return projected / np.maximum(
            np.linalg.norm(projected, axis=1, keepdims=True), 1e-300
        )

    with vectors.map(embed) as embeddings:
        centres = fit_kmeans(embeddings, n_clusters, _STARTS)

    @F.pandas_udf("int")
    def predict_cluster(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(_find_nearest_centres(batch.to_numpy(), embed, centres))

    return df.withColumn("cluster", predict_cluster(F.struct(*columns)))


def _find_nearest_centres(
    points: np.ndarray, embed: Callable[[np.ndarray], np.ndarray], centres: np.ndarray
) -> np.ndarray:
    """Return the index of each row's nearest centre, embedding in blocks to bound memory use."""
    blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    return np.concatenate(
        [pairwise_squared_distances(embed(b), centres).argmin(axis=1) for b in blocks]
    )


def _estimate_kernel_bandwidth(landmarks: np.ndarray) -> float:
    """Return the median squared distance from a landmark to its seventh nearest neighbour.

    The choice of neighbour follows Zelnik-Manor and Perona (2004). Narrower kernels produce small
    clusters that vary with the landmark sample.
    """
    sorted_distances = np.sort(pairwise_squared_distances(landmarks, landmarks), axis=1)
    return float(np.median(sorted_distances[:, min(7, len(landmarks) - 1)])) or 1.0


def _compute_spectral_projection(shared: np.ndarray, n_components: int) -> np.ndarray:
    """Return the projection from landmark affinities to the graph's leading eigenvectors."""
    scale = 1 / np.sqrt(shared.sum(axis=1))
    eigenvalues, eigenvectors = np.linalg.eigh(scale[:, None] * shared * scale)
    return (
        scale[:, None]
        * eigenvectors[:, -n_components:]
        / np.sqrt(np.maximum(eigenvalues[-n_components:], 1e-12))
    )
