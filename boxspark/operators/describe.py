"""Descriptive statistics for the dashboard's tables and plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from boxspark.functions.numeric import finite_or_null, stable_dispersion
from boxspark.operators.quantiles import (
    QUARTILES,
    TERCILES,
    compute_exact_quantiles,
    unpivot_metrics,
    value_counts,
)

IQR_MULTIPLIER = 1.5

# Prevents rounding error from misclassifying values that lie on an IQR fence or a bin edge.
_FENCE_TOLERANCE = 1e-9

_IS_LOW_OUTLIER = f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) - value > {_FENCE_TOLERANCE}"
_IS_HIGH_OUTLIER = f"value - (q3 + {IQR_MULTIPLIER}D * (q3 - q1)) > {_FENCE_TOLERANCE}"

# KLL sketches of this size have a normalised rank error below 0.2%.
_SKETCH_SIZE = 1600


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and missing value count."""
    profile_structs = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        is_missing = f"{name} IS NULL" + (
            f" OR isnan({name})" if dtype in ("double", "float") else ""
        )
        profile_structs.append(
            f"('{name}' AS column_name, {position} AS position, '{dtype}' AS data_type, "
            f"count(*) AS n_rows, count_if({is_missing}) AS n_missing)"
        )
    return df.selectExpr(f"array({', '.join(profile_structs)}) AS rows").select(
        F.inline("rows")
    )


def summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    counts = value_counts(df, columns)
    # Centring on the median keeps the variance accurate, and exactly 0 for a constant column.
    sum_deviations = "sum(times * (value - median))"
    sum_squares = "sum(times * pow(value - median, 2))"
    variance_sql = (
        f"try_divide(greatest({sum_squares} - pow({sum_deviations}, 2) / n, 0), n - 1)"
    )
    stats_df = _group_with_quartiles(counts).agg(
        F.expr(f"median + {sum_deviations} / n AS mean"),
        F.expr(f"sqrt({variance_sql}) AS std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return _with_empty_columns(stats_df, columns, ["n"]).select(
        "metric", "n", "mean", "std", "min", *QUARTILES, "max"
    )


def compute_box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and low and high outlier counts for each column."""
    stats_df = _group_with_quartiles(value_counts(df, columns)).agg(
        F.expr(f"min(value) FILTER (WHERE NOT {_IS_LOW_OUTLIER}) AS whisker_low"),
        F.expr(f"max(value) FILTER (WHERE NOT {_IS_HIGH_OUTLIER}) AS whisker_high"),
        F.expr(f"sum(times) FILTER (WHERE {_IS_LOW_OUTLIER}) AS low_outliers"),
        F.expr(f"sum(times) FILTER (WHERE {_IS_HIGH_OUTLIER}) AS high_outliers"),
    )
    return _with_empty_columns(
        stats_df, columns, ["n", "low_outliers", "high_outliers"]
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return the outliers counted by ``compute_box_plot_stats``, with ``id_columns`` and side."""
    quartiles = compute_exact_quantiles(value_counts(df, columns), QUARTILES)
    # Safe to broadcast: ``quartiles`` has one row per column.
    return (
        unpivot_metrics(df, columns, id_columns)
        .join(F.broadcast(quartiles), "metric")
        .filter(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}")
        .selectExpr(
            *id_columns,
            "metric",
            "value",
            f"if({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
        )
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    values = unpivot_metrics(df, columns).filter("value IS NOT NULL")
    bounds = values.groupBy("metric").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bin_index_sql = (
        f"floor(try_divide({n_bins} * (value - lo), hi - lo) + {_FENCE_TOLERANCE})"
    )
    # Safe to broadcast: ``bounds`` has one row per column.
    counts = (
        values.join(F.broadcast(bounds), "metric")
        .groupBy(
            "metric",
            F.expr(f"int(least(zeroifnull({bin_index_sql}), {n_bins - 1}))").alias(
                "bin"
            ),
        )
        .count()
    )
    return (
        bounds.selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin")
        .join(counts, ["metric", "bin"], "left")
        .selectExpr(
            "metric",
            "bin",
            f"lo + bin * (hi - lo) / {n_bins} AS bin_low",
            f"lo + (bin + 1) * (hi - lo) / {n_bins} AS bin_high",
            "zeroifnull(count) AS n",
        )
    )


def compute_group_means(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and sample standard deviation per group and column."""
    return (
        unpivot_metrics(df, columns, [group_column])
        .groupBy(group_column, "metric")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.std("value").alias("std"),
        )
    )


def compute_group_profiles(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Extend ``compute_group_means`` with ``z``, the group mean's z-score relative to all rows."""
    overall_stats = (
        unpivot_metrics(df, columns)
        .groupBy("metric")
        .agg(
            F.avg("value").alias("centre"),
            F.expr(stable_dispersion("std", "value")).alias("spread"),
        )
    )
    # Safe to broadcast: ``overall_stats`` has one row per column.
    return (
        compute_group_means(df, group_column, columns)
        .join(F.broadcast(overall_stats), "metric")
        .selectExpr(
            group_column,
            "metric",
            "n",
            "mean",
            "std",
            "try_divide(mean - centre, spread) AS z",
        )
    )


def estimate_quantiles(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate quartiles and terciles per group and column, in one pass and without a sort."""
    sketch_structs = ", ".join(
        f"('{name}' AS metric, count({name}) AS n, "
        f"kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"
        for name in columns
    )
    quantile_exprs = [
        f"if(n = 0, NULL, kll_sketch_get_quantile_double(sketch, {float(fraction)}D)) AS {name}"
        for name, fraction in sorted(
            (QUARTILES | TERCILES).items(), key=lambda item: item[1]
        )
    ]
    return (
        df.selectExpr(
            group_column, *(f"{finite_or_null(name)} AS {name}" for name in columns)
        )
        .groupBy(group_column)
        .agg(F.expr(f"array({sketch_structs}) AS sketches"))
        .select(group_column, F.inline("sketches"))
        .selectExpr(group_column, "metric", "n", *quantile_exprs)
    )


def _group_with_quartiles(counts: DataFrame) -> GroupedData:
    """Join value counts with each column's quartiles and group them by column."""
    quartiles = compute_exact_quantiles(counts, QUARTILES)
    # Safe to broadcast: ``quartiles`` has one row per column.
    return counts.join(F.broadcast(quartiles), "metric").groupBy(*quartiles.columns)


def _with_empty_columns(
    stats_df: DataFrame, columns: Sequence[str], zero_fill_columns: list[str]
) -> DataFrame:
    """Add a row for each column that has no values, with ``zero_fill_columns`` set to 0."""
    metric_names = stats_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("metric")
    )
    return metric_names.join(stats_df, "metric", "left").fillna(0, zero_fill_columns)
