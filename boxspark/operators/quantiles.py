"""Compute exact quantiles for many columns at once.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module
computes value counts instead and looks up the target ranks in the cumulative count, which is
range-partitioned across the cluster for high-cardinality columns.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.functions.numeric import finite_or_null
from boxspark.operators.ordering import has_large_group, with_running_totals
from boxspark.storage import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
TERCILES = {"cut_low": Fraction(1, 3), "cut_high": Fraction(2, 3)}


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``metric`` and ``value``. NaN and infinite values become null."""
    unpivoted = df.unpivot(list(id_columns), list(columns), "metric", "value")
    return unpivoted.withColumn("value", F.expr(finite_or_null("double(value)")))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's value frequencies (``times``) in one scan and materialise them."""
    non_null_values = unpivot_metrics(df, columns).filter("value IS NOT NULL")
    return materialize(
        non_null_values.groupBy("metric", "value").agg(F.count("*").alias("times"))
    )


def compute_exact_quantiles(
    counts: DataFrame, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute ``n`` and linearly interpolated quantiles per metric from ``value_counts`` output."""
    sample_sizes = counts.groupBy("metric").agg(F.sum("times").alias("n"))
    sliced = has_large_group(counts, ["metric"])
    cumulative_counts = with_running_totals(
        counts, ["metric"], ["value"], {"upto": F.col("times")}, sliced=sliced
    )
    # ``sample_sizes`` has one row per metric, so it is safe to broadcast.
    return (
        cumulative_counts.join(F.broadcast(sample_sizes), "metric")
        .groupBy("metric", "n")
        .agg(
            *(
                F.expr(_quantile_sql(probability)).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def _quantile_sql(probability: Fraction) -> str:
    """Return SQL for a quantile, using integer division and remainder to keep thirds exact."""
    numerator = f"{probability.numerator} * (n - 1)"
    denominator = probability.denominator
    lower = f"min(value) FILTER (WHERE upto > {numerator} div {denominator})"
    upper = f"min(value) FILTER (WHERE upto > ({numerator} + {denominator - 1}) div {denominator})"
    return (
        f"{lower} + ({upper} - {lower}) * ({numerator} % {denominator}) / {denominator}"
    )
