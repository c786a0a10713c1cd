"""Exploratory analysis and dashboard tables for the unified dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import PLAYER_STATS
from boxspark.functions.numeric import format_two_decimals
from boxspark.operators import describe
from boxspark.operators.correlation import compute_correlations
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder

NUMERIC_COLUMNS = ("season", *PLAYER_STATS)


def dataset_overview(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Profile the dataset's size, column types and missing values. Writes ``preview``."""
    write_table(
        dataset_preview(spark, data_dir), f"{resolve_output_folder(spark, out)}/preview"
    )
    return describe.profile_columns(_read_dataset(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first rows of the dataset, ordered by ``row_id``."""
    return _read_dataset(spark, data_dir).orderBy("row_id").limit(rows)


def dataset_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outliers for a box plot of each stat."""
    return describe.compute_box_plot_stats(_read_dataset(spark, data_dir), PLAYER_STATS)


def dataset_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the box plot whiskers, with their player seasons."""
    id_cols = ("row_id", "season", "player", "team")
    return describe.find_outliers(_read_dataset(spark, data_dir), PLAYER_STATS, id_cols)


def dataset_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric column. Writes ``summary``."""
    summary_df = describe.summary(_read_dataset(spark, data_dir), NUMERIC_COLUMNS)
    return write_table(summary_df, f"{resolve_output_folder(spark, out)}/summary")


def dataset_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a histogram of each numeric column."""
    return describe.compute_histograms(
        _read_dataset(spark, data_dir), NUMERIC_COLUMNS, bins
    )


def dataset_season_trend(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the mean of each stat per season. Writes ``season_trend``, ordered by season."""
    means_df = describe.compute_group_means(
        _read_dataset(spark, data_dir), "season", PLAYER_STATS
    ).drop("std")
    trend_df = means_df.orderBy("season", "metric")
    return write_table(trend_df, f"{resolve_output_folder(spark, out)}/season_trend")


def dataset_correlations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns. Writes rounded ``correlations``."""
    corr_df = materialize(
        compute_correlations(_read_dataset(spark, data_dir), NUMERIC_COLUMNS)
    )
    by_metric = corr_df.groupBy(F.col("metric_a").alias("metric"))
    pivoted_df = by_metric.pivot("metric_b", list(NUMERIC_COLUMNS)).agg(
        F.max(F.expr(format_two_decimals("r")))
    )
    write_table(pivoted_df, f"{resolve_output_folder(spark, out)}/correlations")
    return corr_df


def approx_dataset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and terciles of each stat per season, with a rank error well below 1%."""
    return describe.estimate_quantiles(
        _read_dataset(spark, data_dir), "season", PLAYER_STATS
    )


def _read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")
