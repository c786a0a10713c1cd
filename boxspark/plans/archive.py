"""Game inputs for jobs, read from raw scraped data or from stored typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypedDict, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS, TEAM_SEASON_KEYS
from boxspark.operators import games
from boxspark.operators.distribution import prefilter, estimate_partition_count
from boxspark.operators.lines import size_aggregates
from boxspark.operators.ordering import fits_one_task
from boxspark.operators.reports import within_rounds
from boxspark.sources.tables import read_table
from boxspark.storage import materialize


class Selection(TypedDict, total=False):
    """Filters on the games that a job processes. Omitted or None filters are not applied."""

    leagues: list[int] | None
    seasons: list[int] | None
    first_round: int | None
    last_round: int | None


class Source(Selection, total=False):
    """A ``Selection`` plus ``stored``, the folder of ``team_games`` and ``player_games`` tables to read."""

    stored: str | None


@dataclass(frozen=True)
class Archive:
    """Raw box-score lines and the game results to match them against."""

    lines: DataFrame
    results: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, **selection: Unpack[Selection]
    ) -> "Archive":
        """Read the archive for the selected games.

        The calendar is the source of truth for league, season and round, so lines are filtered by game ID.
        """
        fixtures_df = read_table(spark, data_dir, "fixtures")
        archive = cls(
            read_table(spark, data_dir, "box_lines"),
            games.get_game_results(fixtures_df),
        )
        selected_df = archive.results.filter(is_selected(**selection))
        return (
            archive
            if all(value is None for value in selection.values())
            else archive.only(selected_df)
        )

    def settled(self) -> "Archive":
        """Return a copy with materialized results, for jobs that read them repeatedly."""
        return replace(self, results=materialize(self.results))

    def narrowed(self) -> "Archive":
        """Materialize the results and, if there are few, filter out other games' lines at the scan."""
        results_df = self.settled().results
        return Archive(prefilter(self.lines, results_df.select("game_id")), results_df)

    def only(self, results_df: DataFrame) -> "Archive":
        """Return a ``narrowed`` archive restricted to the given subset of results."""
        return replace(self, results=results_df).narrowed()

    @cached_property
    def box_scores(self) -> DataFrame:
        """Each game's latest fetch, total lines and size, materialized so that all steps share one scan."""
        return materialize(games.box_scores(self.lines, *size_aggregates()))

    def team_games(self) -> DataFrame:
        return games.team_games(self.box_scores, self.results)

    def numbered_games(self) -> DataFrame:
        return games.with_game_numbers(self.team_games(), self.results)

    def player_games(self, team_games_df: DataFrame | None = None) -> DataFrame:
        """Return the player games for ``team_games_df``, which defaults to all team games."""
        team_games_df = self.team_games() if team_games_df is None else team_games_df
        return games.player_games(self.lines, team_games_df, self.box_scores)

    def player_games_by_team(self) -> DataFrame:
        """Return ``player_games`` partitioned by team season, unless any is too large for one task.

        Teammates' rows are then shuffled together, so their repeated totals compress very well.
        """
        team_games_df = materialize(self.team_games())
        df = self.player_games(team_games_df)
        num_partitions = self.tasks_for(team_games_df, TEAM_SEASON_KEYS)
        return (
            df.repartition(num_partitions, *TEAM_SEASON_KEYS) if num_partitions else df
        )

    def tasks_for(self, team_games_df: DataFrame, keys: Sequence[str]) -> int | None:
        """Estimate the partition count for repartitioning the lines of ``team_games_df`` by ``keys``.

        Returns None if any key has too many lines for one task.
        """
        joined_df = team_games_df.join(
            self.box_scores.select("game_id", "n_rows"), "game_id"
        )
        counts_df = joined_df.groupBy(*keys).agg(F.sum("n_rows").alias("lines"))
        largest, total = (
            count or 0
            for count in counts_df.agg(F.max("lines"), F.sum("lines")).first()
        )
        return (
            estimate_partition_count(team_games_df.sparkSession, total)
            if fits_one_task(largest)
            else None
        )


@dataclass(frozen=True)
class StoredGames:
    """Stored team game and player game tables, exposed in the same format as an ``Archive``."""

    sides: DataFrame
    players: DataFrame

    def team_games(self) -> DataFrame:
        opp_cols = [f"opp_{name}" for name in ADDITIVE_COLUMNS]
        totals = {
            "team_totals": F.array(*ADDITIVE_COLUMNS),
            "opp_totals": F.array(*opp_cols),
        }
        return self.sides.withColumns(totals).drop(*ADDITIVE_COLUMNS, *opp_cols)

    def player_games(self) -> DataFrame:
        player_stats_df = self.players.select(
            "game_id", "home", "player", "starter", *ADDITIVE_COLUMNS
        )
        return self.team_games().join(player_stats_df, ["game_id", "home"])


def select_games(
    spark: SparkSession,
    data_dir: str,
    stored: str | None = None,
    **selection: Unpack[Selection],
) -> Archive | StoredGames:
    """Load the games for a ``Source``. Stored tables are partition-pruned to the selected seasons."""
    if stored is None:
        return Archive.read(spark, data_dir, **selection)
    tables = (
        spark.read.parquet(f"{stored}/{name}")
        for name in ("team_games", "player_games")
    )
    return StoredGames(*(df.filter(is_selected(**selection)) for df in tables))


def in_leagues_and_seasons(
    leagues: list[int] | None, seasons: list[int] | None
) -> Column:
    in_leagues = F.col("league_id").isin(leagues) if leagues else F.lit(True)
    return in_leagues & F.col("season").isin(seasons) if seasons else in_leagues


def is_selected(
    leagues: list[int] | None = None,
    seasons: list[int] | None = None,
    first_round: int | None = None,
    last_round: int | None = None,
) -> Column:
    return in_leagues_and_seasons(leagues, seasons) & within_rounds(
        F.lit(first_round), F.lit(last_round)
    )
