"""Pearson correlations for all column pairs, using pairwise-complete observations.

With Spark aggregates, 45 columns would need about a thousand ``corr`` calls per row. Instead, each
task computes the moments of all pairs with a few matrix products, and Spark merges the partial
results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Row count, means, sums of squared deviations and sum of cross-products for columns a and b.
_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "ss_a", "ss_b", "sp")


class _Moments(NamedTuple):
    """Square matrices whose entry [a, b] describes column a over rows where b is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of columns.

    ``r`` is null if either column is constant or there are too few observations.
    """
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    # An all-null row affects no statistic, but ensures every pair appears even for empty input.
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    partition_moments = numeric_df.unionByName(
        null_row, allowMissingColumns=True
    ).mapInArrow(
        _compute_partition_moments,
        "a long, b long, " + ", ".join(f"{name} double" for name in _MOMENT_COLUMNS),
    )
    pair_window = Window.partitionBy("a", "b")
    # Centre on the largest partition's mean so that equal means have an offset of exactly 0.
    offsets = {
        f"d{s}": F.col(f"mean_{s}") - F.max_by(f"mean_{s}", "n").over(pair_window)
        for s in "ab"
    }

    def build_pooled_sum_sql(within: str, offset_a: str, offset_b: str) -> str:
        correction = f"try_divide(sum(n * {offset_a}) * sum(n * {offset_b}), sum(n))"
        return f"(sum({within}) + (sum(n * ({offset_a} * {offset_b})) - {correction}))"

    denominator_sql = f"sqrt({build_pooled_sum_sql('ss_a', 'da', 'da')} * {build_pooled_sum_sql('ss_b', 'db', 'db')})"
    metric_names = F.lit(list(columns))
    return (
        partition_moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            F.expr(
                f"try_divide({build_pooled_sum_sql('sp', 'da', 'db')}, {denominator_sql}) AS r"
            ),
        )
        .select(
            metric_names[F.col("a")].alias("metric_a"),
            metric_names[F.col("b")].alias("metric_b"),
            F.col("n").cast("bigint"),
            F.expr("if(abs(r) > 1, signum(r), r) AS r"),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (
        batch.to_tensor(null_to_nan=True).to_numpy() for batch in batches if len(batch)
    )
    moments = map(_compute_moments, matrices)
    first = next(moments, None)
    if first is None:
        return
    n, mean, sum_squares, sum_products = reduce(_merge_moments, moments, first)
    columns = (
        *np.indices(n.shape),
        n,
        mean,
        mean.T,
        sum_squares,
        sum_squares.T,
        sum_products,
    )
    yield pa.record_batch(
        [column.ravel() for column in columns], ["a", "b", *_MOMENT_COLUMNS]
    )


def _compute_moments(values: np.ndarray) -> _Moments:
    finite_mask = np.isfinite(values)
    weights = finite_mask.astype(float)
    column_means = np.where(finite_mask, values, 0).sum(axis=0) / np.maximum(
        weights.sum(axis=0), 1
    )
    centred = np.where(finite_mask, values - column_means, 0)

    n = weights.T @ weights
    offset = centred.T @ weights / np.maximum(n, 1)
    raw_sum_squares = np.square(centred).T @ weights
    mean = column_means[:, None] + offset
    sum_squares = raw_sum_squares - n * offset**2
    sum_products = centred.T @ centred - n * (offset * offset.T)

    # The subtraction above suffers catastrophic cancellation if a column is nearly constant over a
    # pair's rows. Recompute those few pairs directly so constant columns get exactly zero variance.
    for a, b in zip(*np.nonzero((sum_squares <= 1e-6 * raw_sum_squares) & (n > 0))):
        pair_values = values[:, [a, b]][finite_mask[:, a] & finite_mask[:, b]]
        pair_means = pair_values[0] + (pair_values - pair_values[0]).mean(axis=0)
        scatter = (pair_values - pair_means).T @ (pair_values - pair_means)
        mean[a, b], mean[b, a] = pair_means
        sum_squares[a, b], sum_squares[b, a] = scatter.diagonal()
        sum_products[a, b] = sum_products[b, a] = scatter[0, 1]
    return _Moments(n, mean, sum_squares, sum_products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta**2 * (left.n * right_weight),
        left.products + right.products + delta * delta.T * (left.n * right_weight),
    )
