"""Check metric formulas against exact fractions, using small totals to exercise zero denominators."""

import random
from fractions import Fraction as Fr
from math import trunc
from types import SimpleNamespace

import pytest

from boxspark.columns import ADDITIVE_COLUMNS
from boxspark.operators.metrics import with_player_metrics, with_team_metrics
from boxspark.operators.totals import CONTEXT
from boxspark.sources.literals import create_local_dataframe

FT = Fr("0.4")
FT_PLAY = Fr("0.44")
KEPT = Fr("1.07")


def safe_divide(a, b):
    return Fr(a) / b if b else Fr(0)


def get_side_stats(row, prefix):
    stats = {
        k.removeprefix(prefix): Fr(v) for k, v in row.items() if k.startswith(prefix)
    }
    if "t2m" in stats:
        stats |= {
            "fgm": stats["t2m"] + stats["t3m"],
            "fga": stats["t2a"] + stats["t3a"],
        }
    return SimpleNamespace(
        **stats, miss=(1 - safe_divide(stats["t1m"], stats["t1a"])) ** 2
    )


def compute_possessions(team, opp):
    return (
        team.fga
        + FT * team.t1a
        - KEPT * safe_divide(team.orb, team.orb + opp.drb) * (team.fga - team.fgm)
        + team.tov
    )


def compute_exact_offense(player, team, opp, poss):
    time_share = safe_divide(5 * player.secs, team.secs)
    team_scoring_poss = team.fgm + FT * team.t1a * (1 - team.miss)
    play_pct = safe_divide(team_scoring_poss, team.fga + FT * team.t1a + team.tov)
    orb_pct = safe_divide(team.orb, team.orb + opp.drb)
    orb_weight = safe_divide(
        (1 - orb_pct) * play_pct, (1 - orb_pct) * play_pct + orb_pct * (1 - play_pct)
    )
    orb_adj = 1 - safe_divide(orb_weight * play_pct * team.orb, team_scoring_poss)
    teammate_fgm = time_share * team.fgm - player.fgm
    q_ast = 0
    if team.secs and teammate_fgm and team.fgm != player.fgm:
        q_ast = (
            time_share * (team.ast - player.ast) / (team.fgm - player.fgm)
            + (1 - time_share) * (time_share * team.ast - player.ast) / teammate_fgm
        )
    fg_credit = (
        1 - q_ast * (player.pts - player.t1m) / (4 * player.fga) if player.fga else 0
    )
    ast_part = safe_divide(
        player.ast * (team.pts - team.t1m - player.pts + player.t1m),
        4 * (team.fga - player.fga),
    )
    scoring_poss = (
        player.fgm * fg_credit + ast_part + FT * player.t1a * (1 - player.miss)
    ) * orb_adj + player.orb * orb_weight * play_pct
    non_scoring_poss = (
        (player.fga - player.fgm) * (1 - KEPT * orb_pct)
        + FT * player.t1a * player.miss
        + player.tov
    )
    ast_points = safe_divide(
        2 * ast_part * (team.fgm - player.fgm + (team.t3m - player.t3m) / 2),
        team.fgm - player.fgm,
    )
    points_produced = (
        2 * (player.fgm + player.t3m / 2) * fg_credit + ast_points + player.t1m
    ) * orb_adj
    points_produced += safe_divide(
        player.orb * orb_weight * play_pct * team.pts, team_scoring_poss
    )
    player_oer = safe_divide(
        100 * points_produced, trunc(scoring_poss) + trunc(non_scoring_poss)
    )
    return {
        "sc_poss": scoring_poss,
        "nsc_poss": non_scoring_poss,
        "floor_pct": safe_divide(100 * scoring_poss, scoring_poss + non_scoring_poss),
        "produced": points_produced,
        "oer": player_oer if player_oer >= 1 else safe_divide(100 * team.pts, poss),
        "ast_pct": safe_divide(100 * player.ast, teammate_fgm),
        "stl_pct": safe_divide(100 * player.stl, time_share * poss),
    }


def compute_exact_defense(player, team, opp, poss):
    opp_fg_pct = safe_divide(opp.fgm, opp.fga)
    opp_orb_pct = safe_divide(opp.orb, opp.orb + team.drb)
    forced_miss_weight = safe_divide(
        opp_fg_pct * (1 - opp_orb_pct),
        opp_fg_pct * (1 - opp_orb_pct) + (1 - opp_fg_pct) * opp_orb_pct,
    )
    stops = (
        player.stl
        + player.blk * forced_miss_weight * (1 - KEPT * opp_orb_pct)
        + player.drb * (1 - forced_miss_weight)
    )
    if opp.t1a and team.pf:
        forced_stops = (
            (opp.fga - opp.fgm - team.blk)
            * forced_miss_weight
            * (1 - KEPT * opp_orb_pct)
            + opp.tov
            - team.stl
        )
        stops += forced_stops * safe_divide(player.secs, team.secs)
        stops += FT * opp.t1a * opp.miss * player.pf / team.pf
    pts_per_scoring_poss = (
        safe_divide(opp.pts, opp.fgm + FT * opp.t1a * (1 - opp.miss)) if opp.t1a else 0
    )
    der = safe_divide(80 * opp.pts, poss) + 20 * pts_per_scoring_poss * (
        1 - safe_divide(stops * team.secs, poss * player.secs)
    )
    return {"stops": stops, "der": der}


def make_small_totals(spark, columns, num_rows):
    rng = random.Random(7)
    rows = [
        {name: rng.choice((0, 0, 1, 1, 2, 3, 5, 25)) for name in columns}
        for _ in range(num_rows)
    ]
    schema = ", ".join(f"{name} bigint" for name in columns)
    return rows, create_local_dataframe(
        spark, [tuple(row.values()) for row in rows], schema
    )


def assert_close(actual, exact):
    expected = {name: float(value) for name, value in exact.items()}
    assert {name: actual[name] for name in exact} == pytest.approx(
        expected, rel=1e-8, abs=1e-8
    )


def test_player_metrics_match_exact_arithmetic(spark):
    rows, df = make_small_totals(spark, (*ADDITIVE_COLUMNS, *CONTEXT), 8000)
    for row, actual in zip(rows, with_player_metrics(df).collect(), strict=True):
        player = get_side_stats(row, "")
        team = get_side_stats(row, "team_")
        opp = get_side_stats(row, "opp_")
        poss = (compute_possessions(team, opp) + compute_possessions(opp, team)) / 2
        assert_close(
            actual,
            compute_exact_offense(player, team, opp, poss)
            | compute_exact_defense(player, team, opp, poss),
        )


def test_team_possession_truncation_matches_exact_arithmetic(spark):
    rows, df = make_small_totals(
        spark, (*ADDITIVE_COLUMNS, *(f"opp_{name}" for name in ADDITIVE_COLUMNS)), 3000
    )
    for row, actual in zip(rows, with_team_metrics(df).collect(), strict=True):
        team_poss, opp_poss = (
            trunc(Fr("0.96") * (side.fga + side.tov + FT_PLAY * side.t1a - side.orb))
            for side in (get_side_stats(row, ""), get_side_stats(row, "opp_"))
        )
        rates = {
            "pace": safe_divide(team_poss, team_poss + opp_poss),
            "oer": safe_divide(100 * row["pts"], team_poss),
        }
        assert_close(actual, {"poss": team_poss, **rates})
