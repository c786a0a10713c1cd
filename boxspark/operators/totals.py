"""Aggregate totals over any set of games, such as a season, stage, phase or game type."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS, BOX_SCORE_STATS, SHOT_TYPES
from boxspark.functions.numeric import safe_divide

# Team and opponent totals needed to compute a player's metrics.
TEAM_CONTEXT = tuple("secs pts fgm fga t3m t1m t1a orb drb ast stl tov blk pf".split())
OPP_CONTEXT = tuple("pts fgm fga t1m t1a orb drb tov pf".split())
CONTEXT = (
    *(f"team_{name}" for name in TEAM_CONTEXT),
    *(f"opp_{name}" for name in OPP_CONTEXT),
)

_FIELD_GOALS = {"fgm": ("t2m", "t3m"), "fga": ("t2a", "t3a")}


def sums(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def union_and_sum(
    measures: Mapping[str, tuple[DataFrame, str]], keys: Sequence[str]
) -> DataFrame:
    """Sum measures from several DataFrames by ``keys``, using one shuffle and no join.

    ``measures`` maps each output column to a DataFrame and the SQL expression to sum over it. A
    measure is 0 for keys that have no rows in its DataFrame.
    """
    measure_dfs = (
        df.selectExpr(*keys, f"'{name}' AS name", f"bigint({expr}) AS amount")
        for name, (df, expr) in measures.items()
    )
    agg_exprs = (
        F.expr(f"sum(if(name = '{name}', amount, 0)) AS {name}") for name in measures
    )
    return reduce(DataFrame.union, measure_dfs).groupBy(*keys).agg(*agg_exprs)


def with_context(player_games_df: DataFrame) -> DataFrame:
    """Add the ``CONTEXT`` columns from the team and opponent totals of each row's game."""
    context_exprs = []
    for column in CONTEXT:
        side, stat = column.split("_")
        terms = (
            f"{side}_totals[{ADDITIVE_COLUMNS.index(c)}]"
            for c in _FIELD_GOALS.get(stat, [stat])
        )
        context_exprs.append(f"{' + '.join(terms)} AS {column}")
    return player_games_df.selectExpr("*", *context_exprs)


def aggregate_player_totals(
    player_games_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count games and starts per key, and sum player stats and ``CONTEXT`` over only those games."""
    return (
        with_context(player_games_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("games"),
            F.count_if("starter").alias("starts"),
            *sums((*ADDITIVE_COLUMNS, *CONTEXT)),
        )
    )


def aggregate_team_totals(team_games_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count games and sum both sides' totals, with two rows per key (see ``explode_own_and_rival``)."""

    def sum_elementwise(array_col: str) -> Column:
        sums_sql = ", ".join(
            f"sum({array_col}[{index}])" for index in range(len(ADDITIVE_COLUMNS))
        )
        return F.expr(f"array({sums_sql}) AS {array_col}")

    game_count = F.count("*").alias("games")
    return explode_own_and_rival(
        team_games_df.groupBy(*keys).agg(
            game_count, sum_elementwise("team_totals"), sum_elementwise("opp_totals")
        )
    )


def explode_own_and_rival(totals_df: DataFrame) -> DataFrame:
    """Explode each row into two, with ``side`` 'own' for the team and 'rival' for its opponents.

    ``pts`` and the other stats belong to that side; the ``opp_`` columns belong to the other side.
    """
    sides_sql = """inline(array(
        ('own' AS side, team_totals AS ours, opp_totals AS theirs),
        ('rival' AS side, opp_totals AS ours, team_totals AS theirs)
    ))"""
    stat_exprs = [
        f"bigint({array_col}[{index}]) AS {prefix}{name}"
        for array_col, prefix in (("ours", ""), ("theirs", "opp_"))
        for index, name in enumerate(ADDITIVE_COLUMNS)
    ]
    return (
        totals_df.selectExpr("*", sides_sql)
        .selectExpr("*", *stat_exprs)
        .drop("team_totals", "opp_totals", "ours", "theirs")
    )


def build_box_figure_exprs(*, per_game: bool) -> dict[str, str]:
    """Build SQL for ``BOX_SCORE_STATS`` from totals. Shooting percentages are always made / attempted."""
    exprs = {name: name for name in BOX_SCORE_STATS} | {
        "minutes": "secs / 60",
        "reb": "orb + drb",
    }
    if per_game:
        exprs = {name: f"({total}) / games" for name, total in exprs.items()}
    return exprs | {
        f"{shot}_pct": safe_divide(f"{shot}m", f"{shot}a") for shot in SHOT_TYPES
    }
