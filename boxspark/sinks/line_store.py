"""Persistent table of parsed box-score lines that holds the latest version of each game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.operators.distribution import ensure_parallelism
from boxspark.operators.lines import (
    normalise_names,
    parse_lines,
    size_aggregates,
    deduplicate_lines,
)
from boxspark.operators.totals import sums
from boxspark.sinks.revised import RevisedTable
from boxspark.storage import materialize


class LineStore:
    """Store the valid lines from the latest ``version`` of each ``game``.

    Each game also has a version marker row with a null line number. This lets a newer fetch replace
    the game even if all its lines were rejected, and ensures a late-arriving older fetch is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        game: str = "game_id",
        version: Sequence[str] = ("fetched_at",),
    ) -> None:
        self.table = RevisedTable(spark, path, [game])
        self.game = game
        self.version = list(version)

    def read(self) -> DataFrame:
        return _drop_version_markers(self.table.read())

    def merge(
        self, raw_df: DataFrame, revision: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert raw lines and return the affected games' lines before and after the merge.

        Lines may arrive in any order and be split across batches. Only the games in ``raw_df`` are
        rewritten. The merge is idempotent: lines that are already stored have no effect.
        """
        revision = self.table.next_revision() if revision is None else revision
        keys = (self.game, *self.version)
        counts_df = materialize(raw_df.groupBy(*keys).agg(*size_aggregates()))
        versions_df = counts_df.select(*keys)
        parsed_df = normalise_names(
            ensure_parallelism(parse_lines(raw_df), scan=raw_df)
        )
        incoming_df = parsed_df.unionByName(versions_df, allowMissingColumns=True)
        before_df = self.table.lookup(versions_df, revision, like=incoming_df)
        latest_versions_df = (
            versions_df.union(before_df.select(*versions_df.columns))
            .groupBy(self.game)
            .agg(F.max(F.struct(*self.version)).alias("newest"))
            .select(self.game, "newest.*")
        )
        counts_df = counts_df.union(before_df.groupBy(*keys).agg(*size_aggregates()))
        counts_df = counts_df.groupBy(*keys).agg(*sums(("n_rows", "n_numbers")))
        deduplicated_df = deduplicate_lines(
            incoming_df.union(before_df), counts_df, keys
        )
        merged_df = deduplicated_df.join(
            latest_versions_df, latest_versions_df.columns, "semi"
        )
        after_df = self.table.commit(revision, merged_df.select(*incoming_df.columns))
        return _drop_version_markers(before_df), _drop_version_markers(after_df)


def _drop_version_markers(df: DataFrame) -> DataFrame:
    return df.filter("line_no IS NOT NULL")
