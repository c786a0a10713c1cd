"""PCA projection of player seasons onto their first two principal components."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from boxspark.functions.numeric import double_literal
from boxspark.ml.blocks import Vectors
from boxspark.ml.models import dot_product_sql


@dataclass(frozen=True, eq=False)
class Projection:
    columns: tuple[str, ...]
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, centred_df: DataFrame, columns: Sequence[str]) -> "Projection":
        """Fit PCA on zero-mean columns, making each axis's largest-magnitude loading positive."""
        scatter = np.zeros((len(columns), len(columns)))
        if not centred_df.isEmpty():
            scatter = Vectors.of(centred_df, columns, 0).reduce(
                lambda _, points: points.T @ points
            )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        axes = eigenvectors.T[::-1][:2]
        signs = np.sign(axes[(0, 1), np.abs(axes).argmax(axis=1)])
        variance_ratios = np.maximum(eigenvalues[::-1][:2], 0) / (
            scatter.trace() or 1.0
        )
        return cls(tuple(columns), axes * signs[:, None], variance_ratios)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the coordinates ``pc1`` and ``pc2`` and their explained variance ratios."""
        exprs = [
            f"{dot_product_sql(self.columns, axis)} AS pc{i}"
            for i, axis in enumerate(self.axes, 1)
        ]
        exprs += [
            f"{double_literal(ratio)} AS share{i}"
            for i, ratio in enumerate(self.shares, 1)
        ]
        return df.selectExpr("*", *exprs)
