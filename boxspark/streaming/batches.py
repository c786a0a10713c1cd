"""Shared streaming helpers: ``foreachBatch`` handling and idempotent writes.

Corrections can arrive weeks late and must still be applied, so no stream uses a watermark. Spark
may retry a micro-batch after a failure, so every write is keyed by batch ID: the revision with that
ID is committed only once, and the directory with that ID is overwritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boxspark.operators.totals import sums
from boxspark.sinks.revised import RevisedTable
from boxspark.sinks.tables import write_table
from boxspark.storage import materialize


def for_each_batch(
    stream_df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a stream writer that calls ``handler`` with each micro-batch and its batch ID.

    Every action recomputes the batch, so a handler should materialize an expensive or stateful
    batch before reading it more than once.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session. A union inherits the session of its left
        # side, which restores skew handling and adaptive partition sizing for the handler.
        handler(
            spark.range(0).select().unionByName(batch_df, allowMissingColumns=True),
            batch_id,
        )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table, rebalancing to avoid small files."""
    write_table(df.hint("rebalance"), f"{path}/batch={batch_id}")


def merge_sums(
    table: RevisedTable, batch_id: int, deltas_df: DataFrame, count_col: str
) -> None:
    """Add ``deltas_df`` to a table of running totals, deleting keys whose ``count_col`` drops to 0."""
    sum_exprs = sums([name for name in deltas_df.columns if name not in table.keys])
    deltas_df = materialize(deltas_df.groupBy(*table.keys).agg(*sum_exprs))
    existing_df = table.lookup(deltas_df, batch_id, like=deltas_df)
    totals_df = deltas_df.union(existing_df).groupBy(*table.keys).agg(*sum_exprs)
    table.commit(
        batch_id,
        totals_df.filter(F.col(count_col) > 0),
        cleared=deltas_df.filter(F.col(count_col) < 0),
    )
