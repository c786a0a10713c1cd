"""Check that scouting reports are written using their existing partitioning by request."""

import pytest
from boxspark.sinks import csv_files
from boxspark.sinks.layouts import Layout
from tests.builders import (
    make_box_score,
    fixture,
    make_request,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        box_lines=[
            row for game in (1, 2) for row in make_box_score(game, pts=str(game))
        ],
        fixtures=[fixture(1), fixture(2)],
        report_requests=[make_request(1), make_request(2, "fox")],
    )


def test_writes_one_sorted_bucket_per_partition(spark, tmp_path):
    df = spark.range(600).selectExpr("id div 3 AS request_id", "-id AS place")
    layout = Layout(("request_id", "place"), ("place",))
    repartitioned_df = df.repartition(5, "request_id")
    csv_files.write_keyed_csv(
        repartitioned_df, str(tmp_path), layout, "request_id", partitions=5
    )
    fetched_df = csv_files.fetch_csv(spark, str(tmp_path), 70)
    assert [row.Puesto for row in fetched_df.collect()] == [-212, -211, -210]
    assert len(list(tmp_path.rglob("*.csv"))) == 5


def test_read_written_keys_matches_written_rows(spark, tmp_path):
    rows = [(1, 'OWLS, "B"'), (1, ""), (-2, None), (None, "FOXES"), (2**62, "7")]
    df = spark.createDataFrame(rows, "request_id bigint, team string")
    layout = Layout(("request_id", "team"), separator=",")
    for name, input_df in (("all", df), ("none", df.limit(0))):
        path = str(tmp_path / name)
        written_df = csv_files.write_keyed_csv(input_df, path, layout, "request_id")
        keys_df = csv_files.read_written_keys(spark, path, layout)
        assert collect_sorted_rows(keys_df, "request_id") == collect_sorted_rows(
            written_df, "request_id"
        )
        assert keys_df.count() == input_df.count()
