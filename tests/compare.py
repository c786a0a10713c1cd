"""Helpers for comparing results with each other and with DuckDB reference queries."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxspark.plans import sql
from boxspark.sources.tables import SCHEMAS


def expected_result(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            if os.path.exists(path := f"{data_dir}/{table}.parquet"):
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql.render_statement(job_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (_sort_table(data) for data in (actual, expected))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            pairs = zip(left.to_pylist(), right.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]
