"""Tests for the repartitioning applied before players are unpivoted to one row per metric."""

from boxspark.operators import distribution


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(distribution, "TASK_ROWS", 10)
    monkeypatch.setattr(distribution, "MIN_TASK_ROWS", 1)
    assert (
        distribution.repartition_by_keys(
            spark.range(400), ["id"], 400
        ).rdd.getNumPartitions()
        >= 40
    )


def test_highly_compressible_partitions_are_not_coalesced(spark, monkeypatch):
    monkeypatch.setattr(distribution, "TASK_ROWS", 10)
    monkeypatch.setattr(distribution, "MIN_TASK_ROWS", 1)
    session = spark.newSession()
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 2 * num_partitions)
    repartitioned_df = distribution.repartition_by_keys(
        session.range(10 * num_partitions), ["id"], 10 * num_partitions
    )
    assert repartitioned_df.rdd.getNumPartitions() == num_partitions
