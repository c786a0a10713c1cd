"""Parquet sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from boxspark.storage import require_replaceable


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame`` and return the stored table.

    Partitioned writes are rebalanced, so a small partition produces one file and a skewed one is
    split across tasks.
    """
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    build_overwrite_writer(output_df, path, partition_by, keep_others).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def build_overwrite_writer(
    frame: DataFrame, path: str, partition_by: Sequence[str], keep_others: bool = False
) -> DataFrameWriter:
    """Return an overwrite-mode writer; ``keep_others`` enables dynamic partition overwrite."""
    require_replaceable(frame.sparkSession, path)
    writer = frame.write.mode("overwrite").partitionBy(*partition_by)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
