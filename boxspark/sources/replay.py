"""Streaming sources that read a landing directory or replay a stored table in micro-batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from boxspark.session import run_concurrently
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import SCHEMAS, enforce_schema, read_table
from boxspark.storage import get_file_version, write_once

BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of table ``name``."""
    reader = _build_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, out: str, batches: int = BATCHES
) -> DataFrame:
    """Replay a stored table as a stream. Later runs pick up newly added data.

    A directory, partitioned or not, is streamed in place in micro-batches of whole files. It aims
    for ``batches`` batches if there are enough files, with at most ``MAX_FILES_PER_BATCH`` in each.
    Spark cannot stream a single-file table, so each version of such a file is split into batches
    and staged under ``out``. Rows shared with an earlier version are redelivered as duplicates.
    """
    path = f"{data_dir}/{name}.parquet"
    table = read_table(spark, data_dir, name)
    if version := get_file_version(spark, path):
        staging_path = f"{out}/replay/{name}/{version}"
        write_once(spark, staging_path, partial(_write_batches, table, batches))
        files = spark.read.schema(table.schema).parquet(staging_path)._jdf.inputFiles()
        return read_stream(
            spark,
            f"{out}/replay/{name}",
            name,
            _compute_batch_size(len(files), batches),
        )

    # Keep the file list in the JVM instead of copying it to Python.
    files = table._jdf.inputFiles()
    is_partitioned = "=" in files[0].rpartition(f"/{name}.parquet/")[2]
    reader = _build_stream_reader(spark, _compute_batch_size(len(files), batches))
    reader = reader.schema(spark.read.parquet(path).schema)
    return enforce_schema(
        reader.parquet(path, recursiveFileLookup=not is_partitioned), name
    )


def split_into_batches(table: DataFrame, num_batches: int = BATCHES) -> list[DataFrame]:
    """Split ``table`` into disjoint batches that together contain every row."""
    return [
        table.filter(_assign_batch(table, num_batches) == batch_id)
        for batch_id in range(num_batches)
    ]


def _compute_batch_size(num_files: int, batches: int) -> int:
    return min(max(num_files // batches, 1), MAX_FILES_PER_BATCH)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _write_batches(table: DataFrame, batches: int, folder: str) -> None:
    splits = enumerate(split_into_batches(table, batches))
    write_tasks = (
        partial(write_table, df, f"{folder}/batch={batch_id}")
        for batch_id, df in splits
    )
    run_concurrently(table.sparkSession, *write_tasks)


def _assign_batch(table: DataFrame, batches: int) -> Column:
    """Assign a batch ID by hashing the first timestamp column.

    Rows with the same timestamp share a batch. Batches are not in event-time order, so many rows
    arrive late.
    """
    timestamp_col = next(name for name, dtype in table.dtypes if dtype == "timestamp")
    return F.pmod(F.xxhash64(timestamp_col), F.lit(batches))
