"""Build reports and game logs from player games and team games."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import (
    ADDITIVE_COLUMNS,
    COUNT_COLUMNS,
    LEAGUE_SEASON_KEYS,
    PLAYER_SEASON_KEYS,
)
from boxspark.functions.labels import ROUND, numbered_label
from boxspark.functions.selecting import named
from boxspark.functions.text import fold_name
from boxspark.operators.distribution import prepare_for_skew_join
from boxspark.operators.metrics import (
    CUMULATIVE_METRICS,
    compute_player_figures,
    compute_team_figures,
)
from boxspark.operators.totals import (
    CONTEXT,
    build_box_figure_exprs,
    explode_own_and_rival,
    aggregate_player_totals,
    sums,
    aggregate_team_totals,
)

VENUE_EXPRS = ("if(home, team, opp) AS home_team", "if(home, opp, team) AS away_team")

# Rival rows swap the two teams and invert the outcome.
VENUE_BY_SIDE_EXPRS = (
    "if(home = (side = 'own'), team, opp) AS home_team",
    "if(home = (side = 'own'), opp, team) AS away_team",
    "win = (side = 'own') AS win",
    "if(side = 'own', diff, -diff) AS diff",
)


def player_report(player_games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate games by ``keys`` and compute the 44 player stats."""
    return compute_player_figures(aggregate_player_totals(player_games, keys), keys)


def team_report(team_games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate games by ``keys`` and ``side`` and compute the 34 team stats."""
    return compute_team_figures(
        aggregate_team_totals(team_games, keys), (*keys, "side")
    )


def scale_to_forty_minutes(report: DataFrame) -> DataFrame:
    """Scale cumulative stats to per-40-minute values. Percentages and rates are unchanged."""
    scaled_columns = {
        name: F.expr(f"if(minutes = 0, {name}, try_divide({name} * 40, minutes))")
        for name in (*COUNT_COLUMNS, "reb", *CUMULATIVE_METRICS)
    }
    return report.withColumns(scaled_columns)


def build_player_log(player_games: DataFrame, lang: str) -> DataFrame:
    """Return each player's box score per game, with the teams and the outcome."""
    return player_games.selectExpr(
        *LEAGUE_SEASON_KEYS,
        "game_id",
        "stage",
        "round_no",
        "player",
        _round_label_sql(lang),
        "team",
        *named(build_box_figure_exprs(per_game=False)),
        *VENUE_EXPRS,
        "win",
        "diff",
        "starter",
    )


def build_team_log(team_games: DataFrame, lang: str) -> DataFrame:
    """Return each team's and its opponent's totals per game, with the teams and the outcome."""
    return explode_own_and_rival(team_games).selectExpr(
        *LEAGUE_SEASON_KEYS,
        "game_id",
        "stage",
        "round_no",
        "team",
        "side",
        _round_label_sql(lang),
        *named(build_box_figure_exprs(per_game=False)),
        *VENUE_BY_SIDE_EXPRS,
    )


def filter_two_stage_seasons(team_games: DataFrame) -> DataFrame:
    """Filter to stage 1 and 2 games from league seasons that have games in both stages."""
    stage_games = team_games.filter("stage IN (1, 2)")
    seasons = stage_games.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.expr("min(stage) < max(stage) AS has_both")
    )
    two_stage_seasons = prepare_for_skew_join(
        seasons.filter("has_both"), LEAGUE_SEASON_KEYS
    )
    return stage_games.join(two_stage_seasons, list(LEAGUE_SEASON_KEYS), "semi")


def build_stage_report(player_games: DataFrame) -> DataFrame:
    """Build the player report by ``scope``: 'first' stage, 'second' stage and 'both' combined."""
    keys = (*PLAYER_SEASON_KEYS, "scope")
    totals = (
        aggregate_player_totals(player_games, (*PLAYER_SEASON_KEYS, "stage"))
        .selectExpr(
            "*", "explode(array(if(stage = 1, 'first', 'second'), 'both')) AS scope"
        )
        .groupBy(*keys)
        .agg(*sums(("games", *ADDITIVE_COLUMNS, *CONTEXT)))
    )
    return compute_player_figures(totals, keys)


def within_rounds(first: Column, last: Column) -> Column:
    """Return whether ``round_no`` is in the inclusive range. A null bound means unbounded."""
    round_no = F.col("round_no")
    return (first.isNull() | (round_no >= first)) & (last.isNull() | (round_no <= last))


def tokenise_player_filter(text: Column) -> Column:
    """Split a comma-separated player filter into tokens, normalised like player names."""
    entries = F.split(F.coalesce(text, F.lit("")), ",")
    return F.array_remove(
        F.transform(entries, lambda e: F.replace(fold_name(e), F.lit(" "))), ""
    )


def matches_player_filter(tokens: Column) -> Column:
    """Return whether any whole word of ``player`` is in ``tokens``. An empty filter matches all."""
    name_tokens = F.split(F.replace("player", F.lit(",")), " ")
    return (F.size(tokens) == 0) | F.arrays_overlap(name_tokens, tokens)


def _round_label_sql(lang: str) -> str:
    return f"{numbered_label(repr(ROUND.text(lang)), 'round_no')} AS round_label"
