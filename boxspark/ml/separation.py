"""Cluster separation metrics, computed without comparing all pairs of rows."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.functions.numeric import double_literal, safe_divide
from boxspark.ml.blocks import pairwise_squared_distances
from boxspark.ml.models import squared_distances_sql

# Expected number of rows (anchors) sampled per cluster to estimate the silhouette.
ANCHORS = 2048

# Distances are computed in square tiles that fit in the CPU cache.
_TILE_SIZE = 256

# Squared distances below this are treated as rounding error between identical vectors.
_NOISE_FLOOR = 1e-24

# Avoids division by zero for rows on a centroid and for zero-variance features.
_SOFTENING = 1e-4


class SeparationScores(NamedTuple):
    n: int
    k: int
    within_ss: float
    between_ss: float
    calinski_harabasz: float | None
    davies_bouldin: float | None


class Clustering:
    """Per-cluster statistics for rows with a ``row_id``, a ``cluster`` and feature ``columns``.

    Two aggregations compute each cluster's size, centroid and dispersion, which the metrics build on.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        centroid = F.expr(f"array({', '.join(f'avg({name})' for name in columns)})")
        cluster_stats = sorted(
            rows.groupBy("cluster").agg(F.count("*"), centroid).collect()
        )
        self.sizes = np.array([size for _, size, _ in cluster_stats], dtype=np.int64)
        self.centroids = np.array([mean for *_, mean in cluster_stats]).reshape(
            len(cluster_stats), len(columns)
        )

        # The ``own`` column is the index of a row's cluster in this class's arrays.
        cluster_ids = F.lit([cluster for cluster, *_ in cluster_stats]).cast(
            "array<int>"
        )
        cluster_index = F.array_position(cluster_ids, F.col("cluster")).cast("int") - 1
        squared_distances = F.expr(squared_distances_sql(columns, self.centroids)).cast(
            "array<double>"
        )
        self.rows = rows.select(
            "row_id",
            "cluster",
            *columns,
            cluster_index.alias("own"),
            squared_distances.alias("squares"),
        )
        squared_radius = F.expr(f"if(squares[own] < {_NOISE_FLOOR}, 0D, squares[own])")
        dispersion_df = self.rows.groupBy("own").agg(
            F.avg(squared_radius), F.avg(F.sqrt(squared_radius))
        )
        dispersion_stats = sorted(dispersion_df.collect())
        self.variances = np.array([variance for _, variance, _ in dispersion_stats])
        self.radii = np.array([radius for *_, radius in dispersion_stats])

    def scores(self) -> SeparationScores:
        """Return the sums of squares and the Calinski-Harabasz and Davies-Bouldin indices.

        An index is None where it is undefined.
        """
        n, k = int(self.sizes.sum()), len(self.sizes)
        within_ss = float(self.sizes @ self.variances)
        if k < 2:
            return SeparationScores(n, k, within_ss, 0.0, None, None)
        global_mean = self.sizes @ self.centroids / n
        between_ss = float(
            self.sizes @ np.square(self.centroids - global_mean).sum(axis=1)
        )
        calinski_harabasz = (
            between_ss / (k - 1) / (within_ss / (n - k)) if within_ss else None
        )

        centroid_distances = np.linalg.norm(
            self.centroids[:, None] - self.centroids, axis=2
        )
        np.fill_diagonal(centroid_distances, np.inf)
        davies_bouldin = None
        if centroid_distances.all():
            davies_bouldin = float(
                (np.add.outer(self.radii, self.radii) / centroid_distances)
                .max(axis=1)
                .mean()
            )
        return SeparationScores(
            n, k, within_ss, between_ss, calinski_harabasz, davies_bouldin
        )

    def squared_silhouette(self) -> float | None:
        """Return the exact mean silhouette using squared Euclidean distance.

        A row's mean squared distance to a cluster equals its squared distance to the centroid plus
        the cluster's variance.
        """
        if len(self.sizes) < 2:
            return None
        mean_distance_exprs = [
            f"if(squares[{i}] < {_NOISE_FLOOR}, 0D, squares[{i}]) + {double_literal(variance)}"
            for i, variance in enumerate(self.variances)
        ]
        inter_cluster_sql = ", ".join(
            f"if(own = {i}, NULL, {expr})" for i, expr in enumerate(mean_distance_exprs)
        )
        size_sql = f"array({', '.join(f'{size}L' for size in self.sizes)})[own]"
        intra_cluster_sql = f"array({', '.join(mean_distance_exprs)})[own] * try_divide({size_sql}, {size_sql} - 1)"
        distances_df = self.rows.selectExpr(
            f"{intra_cluster_sql} AS a", f"least({inter_cluster_sql}) AS b"
        )
        return distances_df.selectExpr(
            f"avg({safe_divide('b - a', 'greatest(a, b)')})"
        ).first()[0]

    def silhouettes(self, num_anchors: int | None = None) -> DataFrame:
        """Return the mean Euclidean silhouette per cluster, with the overall mean as cluster -1.

        Every row is scored. Its mean distance to a cluster is estimated as the cluster's exact mean
        radius plus the mean of ``distance(row, anchor) - radius(anchor)`` over sampled anchors. By
        the triangle inequality no such term exceeds the mean being estimated, so the estimate is
        robust to outliers. The error is a few thousandths, and zero for clusters of up to
        ``num_anchors`` rows (``ANCHORS`` by default).
        """
        silhouette = F.lit(None).cast("double")
        if len(self.sizes) > 1:
            silhouette = self._row_silhouette(num_anchors or ANCHORS)
        return (
            self.rows.withColumn("silhouette", silhouette)
            .rollup("cluster")
            .agg(F.count("*").alias("n"), F.avg("silhouette").alias("silhouette"))
            .fillna(-1, ["cluster"])
        )

    def _row_silhouette(self, num_anchors: int) -> Column:
        anchors = self._anchors(num_anchors)
        sizes = self.sizes

        @F.pandas_udf("double")
        def silhouette(cluster_index: pd.Series, vectors: pd.DataFrame) -> pd.Series:
            cluster_index = cluster_index.to_numpy()
            points = vectors.to_numpy()
            mean_distances = np.column_stack(
                [_compute_mean_distances(points, *group) for group in anchors]
            )
            is_own_cluster = cluster_index[:, None] == np.arange(len(sizes))
            intra_dist = (
                mean_distances[is_own_cluster]
                * sizes[cluster_index]
                / np.maximum(sizes[cluster_index] - 1, 1)
            )
            inter_dist = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
            scores = (inter_dist - intra_dist) / np.maximum(
                np.maximum(intra_dist, inter_dist), _NOISE_FLOOR
            )
            return pd.Series(np.where(sizes[cluster_index] > 1, scores, 0.0))

        return silhouette("own", F.struct(*self.columns))

    def _anchors(self, num_anchors: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Sample about ``num_anchors`` rows per cluster, with weights and a mean radius correction.

        The weights calibrate the anchors' mean direction from the centroid to the whole cluster's.
        """
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("row_id", F.lit("anchor")), 11) / 2.0**53
        )
        sampling_rate = F.lit((num_anchors / self.sizes).tolist())[F.col("own")]
        sample_pdf = (
            self.rows.where(uniform_hash < sampling_rate)
            .select("own", *self.columns)
            .toArrow()
            .to_pandas()
        )
        anchors = []
        for (cluster_index, group), cluster_direction in zip(
            sample_pdf.groupby("own"), self._mean_directions(), strict=True
        ):
            points = group[self.columns].to_numpy()
            radii = np.linalg.norm(points - self.centroids[cluster_index], axis=1)
            directions = (points - self.centroids[cluster_index]) / (
                radii[:, None] + _SOFTENING
            )
            sample_direction = directions.mean(axis=0)
            centred = directions - sample_direction
            scatter = centred.T @ centred + _SOFTENING * np.eye(len(sample_direction))
            weights = 1 / len(points) + centred @ np.linalg.solve(
                scatter, cluster_direction - sample_direction
            )
            anchors.append(
                (points, weights, self.radii[cluster_index] - weights @ radii)
            )
        return anchors

    def _mean_directions(self) -> np.ndarray:
        """Return, for each cluster, the mean of the unit vectors from its centroid to its rows."""
        scaled_means_sql = ", ".join(
            f"avg({name} / radius)" for name in ("1", *self.columns)
        )
        radius_df = self.rows.selectExpr(
            "*", f"sqrt(squares[own]) + {_SOFTENING} AS radius"
        )
        cluster_stats = sorted(
            radius_df.groupBy("own").agg(F.expr(f"array({scaled_means_sql})")).collect()
        )
        means = np.array([mean for _, mean in cluster_stats])
        return means[:, 1:] - means[:, :1] * self.centroids


def _compute_mean_distances(
    points: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
    radius_correction: float,
) -> np.ndarray:
    mean_distances = np.full(len(points), radius_correction)
    for point_offset, anchor_offset in product(
        *(range(0, len(x), _TILE_SIZE) for x in (points, anchors))
    ):
        point_slice, anchor_slice = (
            slice(offset, offset + _TILE_SIZE)
            for offset in (point_offset, anchor_offset)
        )
        squared_distances = pairwise_squared_distances(
            points[point_slice], anchors[anchor_slice]
        )
        mean_distances[point_slice] += (
            np.sqrt(squared_distances, out=squared_distances) @ weights[anchor_slice]
        )
    return mean_distances
