"""Helpers for shared storage, checkpoints and small marker files on any Hadoop file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Matches data files, markers, partition directories and the contents of a saved ML pipeline.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=|(metadata|stages)$")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder of this machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="boxspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, where it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` to executor disk and unpersist it on exit.

    Unlike checkpointing, this preserves Spark's partitioning information.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist(blocking=True)


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if provided, otherwise a unique path under the checkpoint directory."""
    return (
        out.rstrip("/")
        if out
        else f"{get_checkpoint_dir(spark)}/boxspark-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike checkpoints, these tables are compressed and support column pruning. Shuffle files are
    no longer needed once a table is written, so they are cleaned up immediately. The tables live in
    shared storage and are deleted on exit, so ``materialize`` any result needed afterwards.
    """
    scratch_dir = resolve_output_folder(spark, None)

    def write_scratch_table(frame: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield write_scratch_table
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> str | None:
    """Return a version ID from the file's modification time and size, or None for a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` holds non-Spark files and is unsafe to overwrite."""
    if unexpected := [
        name
        for name in list_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]:
        raise FileExistsError(f"{path} is no earlier output: it holds {unexpected[0]}")


def publish_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a JSON marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_marker(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn(path)`` unless a previous run left a completion marker there."""
    if not exists(spark, f"{path}/_complete.json"):
        write_fn(path)
        publish_marker(spark, f"{path}/_complete.json", {})


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
