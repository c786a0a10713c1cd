"""Window operations that handle skewed groups.

A window sends each group to a single task. That is fastest for small groups, but stalls under
skew, such as one open league holding a third of all players. These operators use a plain window
when the largest group is known to be small. Otherwise they range-partition the rows into evenly
sized slices, process each slice independently and add offsets from the preceding slices.

Group keys must not be null, and the sort order must have no ties within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxspark.storage import materialize

# Maximum number of rows per group to sort in a single task.
WINDOW_ROWS = 1_000_000

SLICE_COLUMN = "slice_no"

Order = Sequence[Column | str]


def keep_first(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return each group's first row. Map tasks emit one row per group, even for hot keys."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def fits_one_task(rows: int) -> bool:
    return rows <= WINDOW_ROWS


def has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large for a plain window. Evaluates ``rows`` once."""
    max_group_size = rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return not fits_one_task(max_group_size or 0)


def with_range_slices(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition the rows evenly and add ``slice_no``, non-decreasing in sort order."""
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialise to give every consumer the same slices.
    return materialize(partitioned)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
    *,
    sliced: bool,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``measures``.

    Pass ``sliced=has_large_group(...)``; the result is the same either way.
    """

    def build_running_sums(*partition_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(measure).over(window) for name, measure in measures.items()}

    if not sliced:
        return rows.withColumns(build_running_sums(*keys))

    slices = with_range_slices(rows, keys, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        )
    )
    offsets = (
        slices.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(*keys, SLICE_COLUMN, offset_struct.alias("_carried"))
    )
    totals = [
        (local_sum + F.col("_carried")[name]).alias(name)
        for name, local_sum in build_running_sums(*keys, SLICE_COLUMN).items()
    ]
    return slices.join(offsets, [*keys, SLICE_COLUMN]).select(*rows.columns, *totals)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str, *, sliced: bool
) -> DataFrame:
    """Number the rows of each group from 1 in the given order."""
    numbered = with_running_totals(rows, keys, order, {name: F.lit(1)}, sliced=sliced)
    return numbered.withColumn(name, F.col(name).cast("int"))
