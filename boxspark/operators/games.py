"""Join calendar results with box scores to build team-level and player-level game rows.

A game is included if it has a valid result and its latest box score has, on each side, exactly one
total line and at least one player line. League, season, teams and winner come from the calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS, GAME_ORDER, TEAM_SEASON_KEYS
from boxspark.functions import cells
from boxspark.functions.selecting import unpack_array
from boxspark.functions.text import fold_name, folds_to_nothing
from boxspark.operators.lines import (
    FETCH_KEYS,
    parse_lines,
    size_aggregates,
    deduplicate_lines,
)
from boxspark.operators.ordering import has_large_group, keep_first, number_rows
from boxspark.operators.totals import sums
from boxspark.sources.tables import RAW_CELLS

GAME_COLUMNS = ("game_id", "league_id", "season", "stage", "round_no")
RESULT_COLUMNS = (*GAME_COLUMNS, "home_team", "away_team", "home_pts", "away_pts")

# Join keys for player lines and team totals. They identify one side of one fetch of a game.
SIDE_KEYS = (*FETCH_KEYS, "home")

_VENUES = {"home": "home", "away": "NOT home"}


def get_latest_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return the most recently fetched fixture for each game."""
    return keep_first(fixtures, ["game_id"], [F.desc("fetched_at")])


def parse_results(fixtures: DataFrame) -> DataFrame:
    """Normalise team names and parse the result into scores. ``reason`` is null for valid rows."""
    home_pts, away_pts = map(F.expr, cells.parse_number_pair("result", "-"))
    parsed = fixtures.withColumns(
        {
            "home_team": fold_name("home_team"),
            "away_team": fold_name("away_team"),
            "home_pts": home_pts,
            "away_pts": away_pts,
        }
    )
    bad_teams = F.expr("home_team = '' OR away_team = '' OR home_team = away_team")
    reason = F.when(~F.expr(cells.fits("result")), "no_result").when(
        bad_teams, "bad_teams"
    )
    return parsed.withColumn("reason", reason)


def filter_valid_results(parsed_results: DataFrame) -> DataFrame:
    """Filter the output of ``parse_results`` to played games with a valid result."""
    return parsed_results.filter("reason IS NULL").select(*RESULT_COLUMNS)


def get_game_results(fixtures: DataFrame) -> DataFrame:
    """Return one row per played game. An invalid latest fetch never falls back to an older one."""
    return filter_valid_results(parse_results(get_latest_fixtures(fixtures)))


def explode_sides(results: DataFrame) -> DataFrame:
    """Explode each game into one row per side.

    Adds ``home``, ``team``, ``opp``, their scores, ``diff`` and ``win``. A tie is a loss for both.
    """
    sides_sql = """inline(array(
        (true AS home, home_team AS team, away_team AS opp, home_pts AS score, away_pts AS against),
        (false AS home, away_team AS team, home_team AS opp, away_pts AS score, home_pts AS against)
    ))"""
    outcome_exprs = ("score - against AS diff", "score > against AS win")
    return results.selectExpr("*", sides_sql).selectExpr("*", *outcome_exprs)


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """Flag total lines and drop the raw cells, as input for ``box_score_aggregates``.

    Only total lines are parsed. ``is_total`` is null for rejected lines.
    """
    is_total = F.when(F.expr(cells.counts_are_valid()), folds_to_nothing("player"))
    totals_sql = f"if(is_total, array({', '.join(cells.parse_stat_cells().values())}), NULL) AS totals"
    return (
        raw_lines.withColumn("is_total", is_total)
        .selectExpr("*", totals_sql)
        .drop("team", *RAW_CELLS)
    )


def box_score_aggregates() -> list[Column]:
    """Return aggregates that summarise a game's latest box score from ``classify_lines`` rows.

    Each is a maximum ordered by fetch time first, so duplicates, stale fetches and arrival order
    do not affect the result. State per game is constant in size regardless of line count, and a
    streaming query can use the same aggregates as its state.
    """
    aggregates = ["max(fetched_at) AS fetched_at"]
    for venue, side_condition in _VENUES.items():
        totals_filter = f"FILTER (WHERE {side_condition} AND is_total)"
        aggregates += [
            f"max(fetched_at) FILTER (WHERE {side_condition} AND NOT is_total) AS {venue}_players_at",
            f"max((fetched_at, line_no, totals)) {totals_filter} AS {venue}_last_total",
            f"max((fetched_at, -bigint(line_no) AS negated)) {totals_filter} AS {venue}_first_total",
        ]
    return [F.expr(aggregate) for aggregate in aggregates]


def with_completeness(aggregated: DataFrame) -> DataFrame:
    """Add ``has_players`` and ``has_totals`` to the result of ``box_score_aggregates``."""
    has_players = " AND ".join(f"{venue}_players_at = fetched_at" for venue in _VENUES)
    has_totals = " AND ".join(
        f"{venue}_last_total.fetched_at = fetched_at "
        f"AND {venue}_last_total.line_no = -{venue}_first_total.negated"
        for venue in _VENUES
    )
    return aggregated.selectExpr(
        "*",
        f"({has_players}) IS TRUE AS has_players",
        f"({has_totals}) IS TRUE AS has_totals",
    )


def box_scores(raw_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per game with its latest fetch time, total lines and completeness flags."""
    by_game = classify_lines(raw_lines).groupBy("game_id")
    return with_completeness(by_game.agg(*box_score_aggregates(), *extra_aggs))


def get_complete_game_sides(games: DataFrame) -> DataFrame:
    """Return one row per side of each complete game, given results joined with ``box_scores``.

    ``team_totals`` and ``opp_totals`` hold the two total lines as arrays in ``ADDITIVE_COLUMNS``
    order, which keeps the rows narrow for downstream joins.
    """
    return explode_sides(games.filter("has_players AND has_totals")).selectExpr(
        *GAME_COLUMNS,
        "fetched_at",
        "home",
        "team",
        "opp",
        "score",
        "diff",
        "win",
        "if(home, home_last_total, away_last_total).totals AS team_totals",
        "if(home, away_last_total, home_last_total).totals AS opp_totals",
    )


def team_games(game_box_scores: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per team and complete game, with the team's and the opponent's totals."""
    return get_complete_game_sides(results.join(game_box_scores, "game_id"))


def with_total_columns(sides: DataFrame) -> DataFrame:
    """Unpack the totals arrays of ``team_games`` into columns (``pts``, ``opp_pts``, etc.)."""
    total_exprs = unpack_array("team_totals", ADDITIVE_COLUMNS) + unpack_array(
        "opp_totals", ADDITIVE_COLUMNS, "opp_"
    )
    return sides.selectExpr("*", *total_exprs).drop("team_totals", "opp_totals")


def with_game_numbers(
    sides: DataFrame, results: DataFrame, keys: tuple[str, ...] = TEAM_SEASON_KEYS
) -> DataFrame:
    """Add ``game_no``, the team's game number, and ``last3``, which flags its last three games.

    Group sizes are bounded using ``results``, which avoids evaluating ``sides`` to check for skew.
    """
    sliced = has_large_group(explode_sides(results), TEAM_SEASON_KEYS)
    reverse_order = [F.desc(name) for name in GAME_ORDER]
    numbered = number_rows(sides, keys, GAME_ORDER, "game_no", sliced=sliced)
    numbered = number_rows(numbered, keys, reverse_order, "from_end", sliced=sliced)
    return numbered.withColumn("last3", F.col("from_end") <= 3).drop("from_end")


def get_player_lines(
    raw_lines: DataFrame, game_sizes: DataFrame | None = None
) -> DataFrame:
    """Return the valid player lines of every fetch, deduplicated and partitioned by side.

    Pass precomputed ``size_aggregates`` as ``game_sizes`` to save a scan.
    """
    game_sizes = (
        raw_lines.groupBy("game_id").agg(*size_aggregates())
        if game_sizes is None
        else game_sizes
    )
    player_lines = raw_lines.select(*SIDE_KEYS, "line_no", *RAW_CELLS).filter(
        ~folds_to_nothing("player")
    )
    deduplicated = deduplicate_lines(parse_lines(player_lines), game_sizes, SIDE_KEYS)
    return deduplicated.withColumn("player", fold_name("player"))


def join_sides(sides: DataFrame, line_aggregates: DataFrame) -> DataFrame:
    """Join team games with aggregates of ``get_player_lines``, reusing the latter's partitioning.

    The merge hint is needed because lines compress so well that Spark would broadcast them.
    """
    return sides.join(line_aggregates.hint("merge"), list(SIDE_KEYS))


def aggregate_player_lines(
    raw_lines: DataFrame, game_sizes: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one row per side and player, merging a side's lines that share a name."""
    by_player = get_player_lines(raw_lines, game_sizes).groupBy(*SIDE_KEYS, "player")
    return by_player.agg(F.max("starter").alias("starter"), *sums(ADDITIVE_COLUMNS))


def player_games(
    raw_lines: DataFrame, sides: DataFrame, game_sizes: DataFrame | None = None
) -> DataFrame:
    """Join each team game with its listed players' stats, including players with no minutes."""
    return join_sides(sides, aggregate_player_lines(raw_lines, game_sizes))
