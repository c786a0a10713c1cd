"""Advanced player and team metrics, defined as SQL expressions over totals.

Possessions and the two ratings follow Dean Oliver, *Basketball on Paper* (2004); game score is John
Hollinger's and win score David Berri's. Division by zero returns 0 throughout. Denominators whose
terms can cancel are built from whole numbers or snapped to zero, so floating-point error never
turns a true zero into a tiny number. Spark prunes the expressions that a caller does not select.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boxspark.columns import ADDITIVE_COLUMNS, PLAYER_METRICS, TEAM_METRICS
from boxspark.functions.numeric import (
    snap_to_zero,
    safe_divide,
    truncate_with_tolerance,
)
from boxspark.functions.selecting import named, with_codegen_barrier
from boxspark.operators.totals import CONTEXT, build_box_figure_exprs

# Metrics that accumulate over games. Reports average them per game; the rest are rates.
CUMULATIVE_METRICS = (
    "gscore",
    "sc_poss",
    "nsc_poss",
    "touches",
    "versatility",
    "win_score",
)


def _both_missed_sql(prefix: str) -> str:
    """Return SQL for the probability of missing both of two free throws."""
    return f"pow(1 - {safe_divide(f'{prefix}t1m', f'{prefix}t1a')}, 2)"


def _scoring_possessions_sql(prefix: str) -> str:
    return f"({prefix}fgm + 0.4D * {prefix}t1a * (1 - {_both_missed_sql(prefix)}))"


def _plays_sql(prefix: str, free_throw_weight: float = 0.44) -> str:
    """Return SQL for the number of plays: field goal attempts, free throw trips and turnovers."""
    return f"({prefix}fga + {free_throw_weight}D * {prefix}t1a + {prefix}tov)"


def _possessions_sql(prefix: str, opp_prefix: str) -> str:
    """Return SQL for plays minus offensively rebounded misses, computed in hundredths first."""
    rebounded_misses = safe_divide(
        f"107D * {prefix}orb * ({prefix}fga - {prefix}fgm)",
        f"{prefix}orb + {opp_prefix}drb",
    )
    return f"(100D * ({prefix}fga + {prefix}tov) + 40D * {prefix}t1a - {rebounded_misses}) / 100"


def _on_court_pct_sql(stat: str, opportunities: str) -> str:
    """Return SQL for ``stat`` as a percentage of ``opportunities``, prorated by playing time."""
    return safe_divide(f"100D * ({stat})", f"court_share * ({opportunities})")


def _rebound_weight_sql(scoring_rate: str, rebound_rate: str) -> str:
    """Return SQL for the rebound's share of the credit, given the scoring and rebound rates."""
    numerator = f"(1 - {rebound_rate}) * {scoring_rate}"
    return safe_divide(
        numerator, snap_to_zero(f"{numerator} + {rebound_rate} * (1 - {scoring_rate})")
    )


_FIELD_GOALS = {"fgm": "t2m + t3m", "fga": "t2a + t3a"}

# Each step may reference columns from earlier steps.
_PLAYER_STEPS = (
    {
        **_FIELD_GOALS,
        "court_share": safe_divide("5D * secs", "team_secs"),
        "poss": snap_to_zero(
            f"({_possessions_sql('team_', 'opp_')} + {_possessions_sql('opp_', 'team_')}) / 2"
        ),
        "both_missed": _both_missed_sql(""),
        "team_sc_poss": _scoring_possessions_sql("team_"),
        "team_orb_rate": safe_divide("team_orb", "team_orb + opp_drb"),
        "opp_orb_rate": safe_divide("opp_orb", "opp_orb + team_drb"),
        "opp_fg_rate": safe_divide("opp_fgm", "opp_fga"),
    },
    {
        "efg": safe_divide("fgm + 0.5D * t3m", "fga"),
        "ts": safe_divide("pts", "2 * (fga + 0.44D * t1a)"),
        "ft_rate": safe_divide("100D * t1m", "fga"),
        "pps": safe_divide("2D * t2m + 3D * t3m", "fga"),
        "gscore": """(10D * (pts + stl - tov) + 7D * (orb + ast + blk - fga)
                      + 4D * (fgm - (t1a - t1m) - pf) + 3D * drb) / 10""",
        "versatility": "pow(double(pts) * (orb + drb) * ast, 0.333D)",
        "win_score": "pts + orb + drb + stl - fga - tov + 0.5D * (ast + blk - t1a - pf)",
        "reb_pct": _on_court_pct_sql(
            "orb + drb", "team_orb + team_drb + opp_orb + opp_drb"
        ),
        "drb_pct": _on_court_pct_sql("drb", "team_drb + opp_orb"),
        "orb_pct": _on_court_pct_sql("orb", "team_orb + opp_drb"),
        "stl_pct": _on_court_pct_sql("stl", "poss"),
        "usage_pct": _on_court_pct_sql(_plays_sql(""), _plays_sql("team_")),
        "touches": f"""if(team_t1a = 0 OR opp_pf = 0, 0D,
                          fga + tov + ast / 0.17D + {safe_divide("double(t1a) * opp_pf", "team_t1a")})""",
        # Estimated field goals made by teammates while the player was on court.
        "mates_fgm": f"{safe_divide('5D * secs * team_fgm', 'team_secs')} - fgm",
        "team_play_rate": safe_divide("team_sc_poss", _plays_sql("team_", 0.4)),
        "assist_credit": safe_divide(
            "double(ast) * (team_pts - team_t1m - pts + t1m)", "4D * (team_fga - fga)"
        ),
        "forced_miss_weight": _rebound_weight_sql("opp_fg_rate", "opp_orb_rate"),
    },
    {
        "ast_pct": safe_divide("100D * ast", "mates_fgm"),
        "orb_credit": f"{_rebound_weight_sql('team_play_rate', 'team_orb_rate')} * team_play_rate",
        "assisted_share": f"""if(team_secs = 0 OR team_fgm = fgm OR mates_fgm = 0, 0D,
            {safe_divide("court_share * (team_ast - ast)", "team_fgm - fgm")}
            + {safe_divide("(1 - court_share) * (court_share * team_ast - ast)", "mates_fgm")})""",
        "miss_credit": "forced_miss_weight * (1 - 1.07D * opp_orb_rate)",
    },
    {
        # Share of scoring credit left after crediting assists and offensive rebounds, respectively.
        "shot_credit": f"if(fga = 0, 0D, 1 - {safe_divide('assisted_share * (pts - t1m)', '4D * fga')})",
        "kept_credit": f"1 - {safe_divide('orb_credit * team_orb', 'team_sc_poss')}",
        "stops": f"""stl + blk * miss_credit + drb * (1 - forced_miss_weight)
            + if(opp_t1a = 0 OR team_pf = 0, 0D,
                 ((opp_fga - opp_fgm - team_blk) * miss_credit + opp_tov - team_stl)
                     * court_share / 5
                 + 0.4D * opp_t1a * {_both_missed_sql("opp_")} * {safe_divide("pf", "team_pf")})""",
    },
    {
        "sc_poss": """(fgm * shot_credit + assist_credit + 0.4D * t1a * (1 - both_missed))
                      * kept_credit + orb * orb_credit""",
        "nsc_poss": "(fga - fgm) * (1 - 1.07D * team_orb_rate) + 0.4D * t1a * both_missed + tov",
        "produced": f"""((2D * fgm + t3m) * shot_credit + t1m
             + assist_credit * {safe_divide("2D * (team_fgm - fgm) + team_t3m - t3m", "team_fgm - fgm")})
            * kept_credit + orb * orb_credit * {safe_divide("team_pts", "team_sc_poss")}""",
        "der": f"""{safe_divide("80D * opp_pts", "poss")}
            + if(opp_t1a = 0, 0D, {safe_divide("20D * opp_pts", _scoring_possessions_sql("opp_"))})
              * (1 - {safe_divide("stops * team_secs", "poss * secs")})""",
    },
    {
        "floor_pct": safe_divide("100 * sc_poss", snap_to_zero("sc_poss + nsc_poss")),
        "own_oer": safe_divide(
            "100 * produced",
            f"{truncate_with_tolerance('sc_poss')} + {truncate_with_tolerance('nsc_poss')}",
        ),
    },
    {
        # Fall back to the team's rating for players with almost no offensive involvement.
        "from_team": "own_oer < 1",
        "oer": f"if(own_oer < 1, {safe_divide('100D * team_pts', 'poss')}, own_oer)",
    },
    {"net": "oer - der"},
)


def _truncated_possessions_sql(prefix: str) -> str:
    """Return SQL for 0.96 * (plays - offensive rebounds), truncated exactly by integer division."""
    attempts = f"{prefix}t2a + {prefix}t3a"
    return f"96 * (100 * ({attempts} + {prefix}tov - {prefix}orb) + 44 * {prefix}t1a) div 10000"


_TEAM_STEPS = (
    {
        **_FIELD_GOALS,
        "poss": _truncated_possessions_sql(""),
        "opp_poss": _truncated_possessions_sql("opp_"),
    },
    {
        "pace": safe_divide("poss", "poss + opp_poss"),
        "oer": safe_divide("100D * pts", "poss"),
        "efg": safe_divide("100 * (fgm + 0.5D * t3m)", "fga"),
        "play_pct": safe_divide(
            f"100 * {_scoring_possessions_sql('')}", _plays_sql("", 0.4)
        ),
        "ft_rate": safe_divide("100D * t1m", "fga"),
        "drb_pct": safe_divide("100D * drb", "drb + opp_orb"),
        "orb_pct": safe_divide("100D * orb", "orb + opp_drb"),
        "ast_rate": safe_divide("100D * ast", f"{_plays_sql('')} + ast"),
        "tov_rate": safe_divide("100D * tov", _plays_sql("")),
    },
)


def with_player_metrics(totals: DataFrame) -> DataFrame:
    """Add the twenty player metrics and intermediate columns. Requires the ``CONTEXT`` columns."""
    return _apply(totals, _PLAYER_STEPS)


def with_team_metrics(totals: DataFrame) -> DataFrame:
    """Add the ten team metrics to the output of ``explode_own_and_rival``."""
    return _apply(totals, _TEAM_STEPS)


def compute_player_figures(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and the 44 player report stats: per-game averages and advanced metrics."""
    metrics = {
        name: f"{name} / games" if name in CUMULATIVE_METRICS else name
        for name in PLAYER_METRICS
    }
    figure_exprs = named(build_box_figure_exprs(per_game=True) | metrics)
    # Cast to non-nullable doubles so the generated code needs no null or overflow checks.
    cast_exprs = [
        f"coalesce(double({name}), 0D) AS {name}"
        for name in (*ADDITIVE_COLUMNS, *CONTEXT)
    ]
    player_metrics = with_player_metrics(totals.selectExpr(*keys, "games", *cast_exprs))
    return player_metrics.selectExpr(*keys, "games", *figure_exprs)


def compute_team_figures(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and the 34 team report stats: per-game averages and team metrics."""
    metrics = {name: name for name in TEAM_METRICS} | {
        "poss": with_codegen_barrier("poss / games")
    }
    figure_exprs = named(build_box_figure_exprs(per_game=True) | metrics)
    return with_team_metrics(totals).selectExpr(*keys, "games", *figure_exprs)


def _apply(df: DataFrame, steps: Sequence[dict[str, str]]) -> DataFrame:
    for exprs in steps:
        df = df.selectExpr("*", *named(exprs))
    return df
