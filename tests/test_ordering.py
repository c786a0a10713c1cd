import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from boxspark.operators import distribution, ordering
from boxspark.sources.literals import create_local_dataframe
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_match_python_reference_on_skewed_data(
    spark, as_if_huge, sliced
):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaaabcd"), rng.choice((0, 0, 1)), n, n % 7 - 2)
        for n in range(900)
    ]
    df = create_local_dataframe(
        spark, rows, "key string, score int, id int, amount int"
    )
    order_by = [F.desc("score"), "id"]
    amounts = {"total": F.col("amount")}
    result_df = ordering.with_running_totals(
        df, ["key"], order_by, amounts, sliced=sliced
    )

    expected = []
    for key in "abcd":
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        expected += zip((row[2] for row in group), accumulate(row[3] for row in group))
    assert collect_sorted_rows(result_df, "id", "total") == sorted(expected)


def test_hot_key_is_split_into_balanced_slices(spark, as_if_huge):
    df = spark.range(8000).withColumn("key", F.lit("hot"))
    assert ordering.has_large_group(df, ["key"])
    sizes = (
        ordering.with_range_slices(df, ["key"], ["id"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 1500


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 1000)
    df = spark.range(5000)
    small_df = spark.range(3)
    large_df = spark.range(2000)
    assert distribution.prefilter(df, small_df).count() == 3
    assert distribution.prefilter(df, large_df) is df
    assert distribution.broadcast_if_small(large_df) is large_df
