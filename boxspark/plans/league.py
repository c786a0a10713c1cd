"""Season reports, rankings and logs, for all leagues or a selection.

Every job takes ``leagues``, ``seasons``, ``first_round`` and ``last_round``. Jobs that need only
counted games can read the ``stored`` team games and player games to avoid reparsing.
Report files are ';'-separated, with two decimals, and partitioned by league and season.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import (
    ADDITIVE_COLUMNS,
    LEAGUE_SEASON_KEYS,
    PLAYER_SEASON_KEYS,
    TEAM_SEASON_KEYS,
)
from boxspark.functions.labels import SPANISH
from boxspark.functions.selecting import named
from boxspark.operators import games, rankings, reports, segments, totals
from boxspark.operators.careers import summarise_careers
from boxspark.plans.archive import Archive, Selection, Source, is_selected, select_games
from boxspark.plans.league_files import LAYOUTS, LeagueReports
from boxspark.sinks.csv_files import write_csv
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder

_SPLIT_FIGURES = tuple("games minutes pts reb ast val ts usage_pct oer der net".split())


def league_player_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    players: str | None = None,
    **source: Unpack[Source],
) -> DataFrame:
    """Export each player's per-game averages and twenty advanced metrics, per team and season.

    ``players`` is a comma-separated list of name tokens; only players matching one are included.
    """
    player_games = select_games(spark, data_dir, **source).player_games()
    if players:
        player_games = player_games.filter(
            reports.matches_player_filter(
                reports.tokenise_player_filter(F.lit(players))
            )
        )
    return _export_report(
        reports.player_report(player_games, PLAYER_SEASON_KEYS),
        out,
        "player_report",
        lang,
    )


def league_team_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    **source: Unpack[Source],
) -> DataFrame:
    """Export per-game averages and ten metrics for and against each team, per season."""
    team_games = select_games(spark, data_dir, **source).team_games()
    return _export_report(
        reports.team_report(team_games, TEAM_SEASON_KEYS), out, "team_report", lang
    )


def league_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_games: int | None = None,
    **source: Unpack[Source],
) -> DataFrame:
    """Rank every league season's players on each of 43 stats.

    Players need more than ``min_games`` games to qualify. The threshold defaults to half the
    highest game count in the league season.
    """
    report = _build_season_report(spark, data_dir, **source)
    ranked = rankings.rank_players(report, LEAGUE_SEASON_KEYS, F.lit(min_games))
    return ranked.select(
        *LEAGUE_SEASON_KEYS, "stat", "place", "player", "team", "value", "qualified"
    )


def league_rankings_wide(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    min_games: int | None = None,
    **source: Unpack[Source],
) -> DataFrame:
    """Export wide rankings per league season: one row per rank, with 43 player/value pairs."""
    report = _build_season_report(spark, data_dir, **source)
    wide_rankings = rankings.rank_players(
        report, LEAGUE_SEASON_KEYS, F.lit(min_games), rankings.side_by_side
    )
    return _export_report(wide_rankings, out, "rankings", lang)


def league_round_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    **source: Unpack[Source],
) -> DataFrame:
    """Export each player's box score per round, with the game's teams and outcome."""
    log = reports.build_player_log(
        select_games(spark, data_dir, **source).player_games(), lang
    )
    return _export_report(log, out, "round_log", lang).drop("round_no")


def league_team_round_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    **source: Unpack[Source],
) -> DataFrame:
    """Export the totals of each team and its opponent per round."""
    log = reports.build_team_log(
        select_games(spark, data_dir, **source).team_games(), lang
    )
    return _export_report(log, out, "team_round_log", lang).drop("round_no")


def team_season_totals(
    spark: SparkSession, data_dir: str, out: str | None = None, **source: Unpack[Source]
) -> DataFrame:
    """Run the team-only job: write team and opponent season totals, partitioned by side."""
    season_totals = totals.aggregate_team_totals(
        select_games(spark, data_dir, **source).team_games(), TEAM_SEASON_KEYS
    )
    table = season_totals.select(*TEAM_SEASON_KEYS, "side", "games", *ADDITIVE_COLUMNS)
    return write_table(
        table, f"{resolve_output_folder(spark, out)}/team_totals", ["side"]
    )


def player_season_totals(
    spark: SparkSession, data_dir: str, **source: Unpack[Source]
) -> DataFrame:
    """Aggregate games, time, counting stats and shooting percentages by player, team and season."""
    player_games = select_games(spark, data_dir, **source).player_games()
    season_totals = totals.aggregate_player_totals(player_games, PLAYER_SEASON_KEYS)
    stat_exprs = totals.build_box_figure_exprs(per_game=False)
    derived_exprs = {
        name: stat_exprs[name] for name in ("reb", "t2_pct", "t3_pct", "t1_pct")
    }
    return season_totals.selectExpr(
        *PLAYER_SEASON_KEYS, "games", "starts", *ADDITIVE_COLUMNS, *named(derived_exprs)
    )


def two_stage_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    lang: str = SPANISH,
    **selection: Unpack[Selection],
) -> DataFrame:
    """Return the player report for two-stage leagues, per stage and for both stages combined.

    Also writes the four league reports for the combined stages.
    """
    archive = Archive.read(spark, data_dir, **selection)
    archive = archive.only(reports.filter_two_stage_seasons(archive.results))
    team_games = reports.filter_two_stage_seasons(materialize(archive.team_games()))
    player_games = materialize(archive.player_games(team_games))
    league_reports = LeagueReports(
        team_games, player_games.withColumn("min_games", F.lit(None).cast("int"))
    )
    league_reports.write(f"{resolve_output_folder(spark, out)}/both_stages", lang)
    return reports.build_stage_report(player_games)


def league_standings(
    spark: SparkSession, data_dir: str, **selection: Unpack[Selection]
) -> DataFrame:
    """Return each league season's standings (wins and points), labelling top and bottom teams."""
    results = games.get_game_results(read_table(spark, data_dir, "fixtures"))
    return rankings.standings(results.filter(is_selected(**selection)))


def league_segment_splits(
    spark: SparkSession, data_dir: str, **selection: Unpack[Selection]
) -> DataFrame:
    """Compute scouting splits for all players, deriving opponent strength from the standings."""
    archive = Archive.read(spark, data_dir, **selection).settled()
    team_games = archive.numbered_games()
    opponent_tiers = rankings.standings(archive.results).selectExpr(
        *LEAGUE_SEASON_KEYS,
        "team AS opp",
        "tier = 'top' AS vs_top",
        "tier = 'bottom' AS vs_bottom",
    )
    team_games = materialize(
        team_games.join(opponent_tiers, [*LEAGUE_SEASON_KEYS, "opp"])
    )
    player_games = archive.player_games(team_games)
    num_partitions = archive.tasks_for(team_games, TEAM_SEASON_KEYS)
    if num_partitions:
        player_games = player_games.repartition(num_partitions, *TEAM_SEASON_KEYS)
    segmented_games = segments.by_segment(
        player_games, PLAYER_SEASON_KEYS, segments.PLAYER_SEGMENTS, bool(num_partitions)
    )
    group_keys = (*PLAYER_SEASON_KEYS, "segment")
    return reports.player_report(segmented_games, group_keys).select(
        *group_keys, *_SPLIT_FIGURES
    )


def season_leaders(
    spark: SparkSession, data_dir: str, *, top: int = 10, **source: Unpack[Source]
) -> DataFrame:
    """Return each season's top qualified players across all leagues, for each of 43 stats."""
    return rankings.leaders(
        _build_season_report(spark, data_dir, **source), top
    ).select("season", "stat", "place", "league_id", "team", "player", "games", "value")


def player_careers(
    spark: SparkSession, data_dir: str, **source: Unpack[Source]
) -> DataFrame:
    """Summarise each player's career, matching by name across teams, leagues and seasons."""
    return summarise_careers(select_games(spark, data_dir, **source).player_games())


def _build_season_report(
    spark: SparkSession, data_dir: str, **source: Unpack[Source]
) -> DataFrame:
    game_source = select_games(spark, data_dir, **source)
    player_games = (
        game_source.player_games_by_team()
        if isinstance(game_source, Archive)
        else game_source.player_games()
    )
    return materialize(reports.player_report(player_games, PLAYER_SEASON_KEYS))


def _export_report(rows: DataFrame, out: str | None, name: str, lang: str) -> DataFrame:
    """Write a report's CSV files and return its unrounded rows."""
    rows = materialize(rows)
    path = f"{resolve_output_folder(rows.sparkSession, out)}/{name}"
    write_csv(rows, path, LAYOUTS[name], lang, LEAGUE_SEASON_KEYS)
    return rows
