"""Multi-start k-means in which all starts share each pass over the data.

Spark ML runs one start per fit, so fifty starts would read the data fifty times per iteration. Here
a single pass over the rows updates every start that has not yet converged. Centres are arrays of
shape (starts, clusters, features).
"""

from functools import partial

import numpy as np

from boxspark.ml.blocks import Vectors, pairwise_squared_distances

MAX_ITERATIONS = 300

# A start has converged once the sum of its centres' squared shifts is at most this value.
TOLERANCE = 1e-4


def fit_kmeans(vectors: Vectors, num_clusters: int, starts: int) -> np.ndarray:
    """Return the centres of the best start, ranked by fewest empty clusters, then lowest cost."""
    centres = _init_centres(vectors, num_clusters, starts)
    costs = np.zeros(starts)
    empty_counts = np.zeros(starts)
    active_starts = np.arange(starts)
    for _ in range(MAX_ITERATIONS):
        means, sizes, costs[active_starts] = _lloyd_step(
            vectors, centres[active_starts]
        )
        empty_counts[active_starts] = (sizes == 0).sum(axis=1)
        not_converged = (
            np.square(means - centres[active_starts]).sum(axis=(1, 2)) > TOLERANCE
        )
        active_starts = active_starts[not_converged]
        centres[active_starts] = means[not_converged]
        if not len(active_starts):
            break
    return centres[np.lexsort((costs, empty_counts))[0]]


def refine_centres(
    vectors: Vectors, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm from ``centres`` until they stop changing, up to ``max_iterations``."""
    for _ in range(max_iterations):
        means = _lloyd_step(vectors, centres[None])[0][0]
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def sample_by_distance(
    vectors: Vectors, centres: np.ndarray, num_samples: int
) -> np.ndarray:
    """Sample rows with replacement, weighted by squared distance to the nearest of ``centres``."""

    def sample_block(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
        weights = pairwise_squared_distances(centres, points).min(axis=0)
        return _weighted_sample_block(
            weights, len(centres) * num_samples + np.arange(num_samples), hashes, points
        )

    return vectors.reduce(sample_block, _merge_samples)[:, 1:]


def _lloyd_step(
    vectors: Vectors, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign rows to the nearest centre and return cluster means, sizes and each start's cost.

    An empty cluster keeps its current centre.
    """
    totals = vectors.reduce(partial(_compute_cluster_totals, centres))
    sums = totals[..., :-2]
    sizes = totals[..., -2:-1]
    squared_norms = totals[..., -1]
    costs = squared_norms.sum(axis=1) + (centres * (sizes * centres - 2 * sums)).sum(
        axis=(1, 2)
    )
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centres),
        sizes[..., 0],
        costs,
    )


def _compute_cluster_totals(
    centres: np.ndarray, _hashes: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each cluster's vector sum, row count and sum of squared norms for one block."""
    squared_distances = _squared_distances_to_centres(centres, points)
    is_nearest = squared_distances == squared_distances.min(axis=1, keepdims=True)
    for cluster in range(1, centres.shape[1]):
        is_nearest[:, cluster] &= ~is_nearest[:, :cluster].any(axis=1)
    augmented_points = np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    )
    totals = is_nearest.reshape(-1, len(points)).astype(float) @ augmented_points
    return totals.reshape(*centres.shape[:2], -1)


def _init_centres(vectors: Vectors, num_clusters: int, starts: int) -> np.ndarray:
    """Initialise all starts with k-means++ (Arthur and Vassilvitskii, 2007), one pass per cluster."""
    centres = None
    for _ in range(num_clusters):
        new_centres = vectors.reduce(
            partial(_sample_candidates, centres, starts), _merge_samples
        )[:, None, 1:]
        centres = (
            new_centres
            if centres is None
            else np.concatenate([centres, new_centres], axis=1)
        )
    return centres


def _sample_candidates(
    centres: np.ndarray | None, starts: int, hashes: np.ndarray, points: np.ndarray
) -> np.ndarray:
    step = 0 if centres is None else centres.shape[1]
    weights = (
        1.0
        if centres is None
        else _squared_distances_to_centres(centres, points).min(axis=1)
    )
    return _weighted_sample_block(
        weights, step * starts + np.arange(starts), hashes, points
    )


def _weighted_sample_block(
    weights: np.ndarray | float,
    stream_ids: np.ndarray,
    hashes: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    """For each random stream, return the block's largest sampling key followed by its row.

    A key is the row's weight divided by an exponential variate. Taking the global maximum selects
    a row with probability proportional to its weight, however the rows are split into blocks.
    """
    sampling_keys = weights / -np.log(_hash_to_uniform(hashes, stream_ids))
    return np.column_stack(
        [sampling_keys.max(axis=1), points[sampling_keys.argmax(axis=1)]]
    )


def _merge_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left[:, :1] >= right[:, :1], left, right)


def _hash_to_uniform(hashes: np.ndarray, stream_ids: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in (0, 1) for each stream and row hash (SplitMix64)."""
    state = hashes + (stream_ids[:, None].astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state >> 12) + 0.5) / 2.0**52


def _squared_distances_to_centres(
    centres: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (starts, clusters, rows)."""
    flat_centres = centres.reshape(-1, centres.shape[2])
    return pairwise_squared_distances(flat_centres, points).reshape(
        *centres.shape[:2], -1
    )
