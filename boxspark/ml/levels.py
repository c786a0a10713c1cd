"""Training data for the level classifiers: tercile labels and an exact stratified split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxspark.columns import LEVELS
from boxspark.functions.numeric import double_literal, finite_or_null, is_finite
from boxspark.ml.models import Scaler
from boxspark.operators.quantiles import TERCILES, compute_exact_quantiles, value_counts

SEED = 42
TEST_FRACTION = 0.2

# Hashes are bucketed into 2^18 ranges, so even with 10^12 rows only about a million are sorted.
_RANGE_BITS = 18


def with_levels(seasons: DataFrame) -> DataFrame:
    """Keep rows with a finite rating and label them by exact tercile. Ties get the same level."""
    thresholds = (
        compute_exact_quantiles(value_counts(seasons, ["val"]), TERCILES)
        .select(*TERCILES)
        .first()
    )
    low, high = map(double_literal, thresholds or (0, 0))
    level_expr = f"CASE WHEN val <= {low} THEN 'bajo' WHEN val <= {high} THEN 'medio' ELSE 'alto' END"
    return (
        seasons.filter(is_finite("val"))
        .selectExpr(
            "*", f"{level_expr} AS level", f"{low} AS cut_low", f"{high} AS cut_high"
        )
        .withColumn(
            "level_code", F.expr(f"int(array_position(array{LEVELS}, level)) - 1")
        )
    )


def with_test_flag(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``is_test``, flagging the ``TEST_FRACTION`` of each level with the lowest hashes.

    Rows are hashed by id, so the split is deterministic across reordering and retries. The cutoff
    hash is found without sorting a whole level: hashes are counted by range, and only the range
    that contains the cutoff is sorted.
    """
    row_hash = F.xxhash64("row_id", F.lit(seed))
    hashed_df = labelled_df.select(
        "level",
        "row_id",
        row_hash.alias("draw"),
        F.shiftright(row_hash, 64 - _RANGE_BITS).alias("range"),
    )
    level_window = Window.partitionBy("level")
    preceding_count = F.sum("count").over(level_window.orderBy("range")) - F.col(
        "count"
    )
    cutoff_ranges_df = (
        hashed_df.groupBy("level", "range")
        .count()
        .withColumn(
            "needed",
            F.round(F.sum("count").over(level_window) * TEST_FRACTION)
            - preceding_count,
        )
        .filter("needed BETWEEN 1 AND count")
    )
    # ``cutoff_ranges_df`` has at most one row per level, so it is safe to broadcast.
    cutoffs_df = (
        hashed_df.join(F.broadcast(cutoff_ranges_df), ["level", "range"])
        .withColumn(
            "place", F.row_number().over(level_window.orderBy("draw", "row_id"))
        )
        .filter("place = needed")
    )
    is_test = F.lit(False)
    for cutoff in cutoffs_df.collect():
        within_cutoff = (row_hash < cutoff.draw) | (
            (row_hash == cutoff.draw) & (F.col("row_id") <= cutoff.row_id)
        )
        is_test |= (F.col("level") == cutoff.level) & within_cutoff
    return labelled_df.withColumn("is_test", is_test)


def impute_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Impute missing or non-finite features with the scaler's means; count them in ``n_filled``."""
    missing_count_expr = " + ".join(
        f"int({finite_or_null(name)} IS NULL)" for name in scaler.names
    )
    imputed_columns = {
        name: F.expr(expr) for name, expr in build_imputation_exprs(scaler).items()
    }
    return df.withColumn("n_filled", F.expr(missing_count_expr)).withColumns(
        imputed_columns
    )


def build_imputation_exprs(scaler: Scaler) -> dict[str, str]:
    return {
        name: f"coalesce({finite_or_null(name)}, {double_literal(mean)})"
        for name, mean in zip(scaler.names, scaler.means)
    }
