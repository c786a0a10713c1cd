"""Partitioning, broadcast and skew-handling helpers, driven by the actual data size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.functions.selecting import with_pushdown_barrier

BROADCAST_BYTES = 32 * 1024 * 1024

# Target number of matches per row in each salt bucket of ``fan_out_join``.
SALT_BUCKETS = 16

# The most wide rows a task can group and sort in memory, and the fewest that justify a task.
TASK_ROWS = 200_000
MIN_TASK_ROWS = 10_000


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count for ``rows`` rows that avoids both spills and idle cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(math.ceil(rows / TASK_ROWS / cores) * cores, rows // MIN_TASK_ROWS), 2
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, using more partitions if ``row_count`` rows would otherwise spill.

    Without an explicit partition count, Spark coalesces partitions by compressed size, down to one
    per core. Highly compressible rows can then exceed a task's memory.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if row_count <= TASK_ROWS * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(estimate_partition_count(spark, row_count), *keys)


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small enough to broadcast.

    This evaluates ``frame`` once, so it should be cheap to compute or materialised.
    """
    size_bytes = frame.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``frame`` is small enough. Otherwise joins shuffle as usual."""
    return F.broadcast(frame) if is_broadcastable(frame) else frame


def get_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` of ``rows``, ready for a semi-join with skew on either side."""
    return prepare_for_skew_join(rows.select(*keys).distinct(), keys)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``.

    ``keys_df`` must contain only the join key columns and is evaluated twice.
    """
    distinct_keys = broadcast_if_small(get_distinct_keys(keys_df, keys_df.columns))
    return rows.join(distinct_keys, keys_df.columns, "left_semi").select(*rows.columns)


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` at the scan to the keys in ``keys_df``, if those can be broadcast.

    This is only an optimisation, e.g. for scouting one team in a large archive. If there are too
    many keys, all rows are returned, so the caller must still join.
    """
    keys_df = keys_df.distinct()
    return (
        rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if is_broadcastable(keys_df)
        else rows
    )


def prepare_for_skew_join(aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a DataFrame aggregated by ``keys`` for a join with a skewed DataFrame.

    Spark splits a skewed join key across tasks only if both sides come directly from a shuffle. An
    aggregate already partitioned by the join keys is not shuffled again, which prevents the split.
    Passing the keys through a generator hides their partitioning from the planner.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    renamed_df = aggregated_df.withColumnsRenamed(key_aliases)
    return renamed_df.selectExpr("*", with_pushdown_barrier(key_aliases)).select(
        *aggregated_df.columns
    )


def fan_out_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join whose output may be far larger than its input.

    Spark sizes tasks by their input. To balance the output, each key's rows in ``right_df`` are
    hashed into salt buckets, its ``rows`` are replicated to every bucket, and the buckets are
    distributed across all tasks. ``right_df`` should be materialised.
    """
    keys, n_partitions = list(keys), int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = F.least(F.ceil(F.count("*") / SALT_BUCKETS), F.lit(32 * n_partitions))
    bucket_counts = prepare_for_skew_join(
        right_df.groupBy(*keys).agg(n_buckets.alias("_lanes")), keys
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(bucket_counts, keys).withColumn("_lane", salt).drop("_lanes")
        )
        return salted_df.repartition(n_partitions, *keys, "_lane")

    replicated_left = salt_and_repartition(
        rows, F.expr("explode(sequence(0L, _lanes - 1))")
    )
    salted_right = salt_and_repartition(
        right_df, F.pmod(F.xxhash64(*right_df.columns), "_lanes")
    )
    return replicated_left.join(salted_right, [*keys, "_lane"]).drop("_lane")


def rebalance_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by key, while allowing a skewed key to be split across several tasks.

    Partitioning by a hash of the keys, rather than the keys themselves, lets Spark split them.
    """
    return (
        rows.withColumn("_hash", F.xxhash64(*keys))
        .hint("rebalance", "_hash")
        .drop("_hash")
    )


def ensure_parallelism(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition expensive-to-process rows across all cores if their scan has too few splits.

    Pages and files compress so well that one split of a small table can take minutes to parse.
    A table with enough splits, as any large one has, is returned unchanged. Pass the original
    ``scan`` if ``rows`` has been shuffled since it was read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(cores) if n_splits * 2 <= cores else rows
