"""Test league jobs against hand-computed values for a three-team single round robin."""

import pytest

from boxspark.cli import jobs
from boxspark.columns import PLAYER_STATS, PLAYER_SEASON_KEYS
from boxspark.plans import ingest, league, season_files
from tests.builders import (
    make_box_score,
    read_csv_lines,
    fixture,
    make_request,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_same_rows

ANA = "RUIZ, ANA"
EVA = "SOL, EVA"
IRIS = "PAZ, IRIS"
LIA = "MAR, LIA"
SPECIAL_CHARS_NAME = "D'OR; \"X\" O'"

# Player lines default to 10:30 played and 8 points on 2/4 2P, 1/3 3P and 1/2 FT. Team totals default
# to 200:00 and 40 points on 10/20 2P, 1/3 3P and 5/8 FT. All other stats are 1 in both.
FIXTURES = [
    fixture(1),
    fixture(2, away_team="HARES", result="60-80"),
    fixture(3, home_team="FOXES", away_team="HARES", result="40-40"),
    fixture(4, league_id=2, season=2021, home_team="B'EARS;"),
]
LINES = [row for game in (1, 2, 3, 4) for row in make_box_score(game)]
LINES[0] |= {"pts": "20"}
LINES[6] |= {"player": " Ruíz,  Ana", "starter": ""}
LINES[19] |= {"player": SPECIAL_CHARS_NAME}

RULES = [
    {
        "rule_id": 1,
        "division": "DIA",
        "season_to": 2019,
        "competition": "old",
        "site_group": "1",
    },
    {
        "rule_id": 2,
        "division": "DIA",
        "season_from": 2020,
        "competition": "new",
        "site_group": "2",
    },
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    requests = [
        make_request(1, division="DIA", lang="Castellano"),
        make_request(2, None, last_round=2, players="ruiz, paz", lang="Castellano"),
        make_request(3, None, league_id=2, season=2021, min_games=1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("league"),
        box_lines=LINES,
        fixtures=FIXTURES,
        report_requests=requests,
        route_rules=RULES,
        season_rounds=[{"season": 2020, "rounds": 2}],
    )


def test_filtered_report_matches_for_raw_and_stored_games(
    spark, tables, tmp_path, capsys
):
    ingest.team_games(spark, tables, str(tmp_path))
    ingest.player_games(spark, tables, str(tmp_path))
    filters = {"leagues": [1, 2], "seasons": [2020], "first_round": 2}
    raw_report_df = league.league_player_report(spark, tables, **filters)
    assert collect_sorted_rows(
        raw_report_df.filter(f"player = '{ANA}'"), "team", "pts"
    ) == [("FOXES", 8), ("OWLS", 8)]
    stored_options = {"stored": str(tmp_path), **filters}
    assert_same_rows(
        league.league_player_report(spark, "nowhere", **stored_options), raw_report_df
    )
    league.player_season_totals(spark, "nowhere", **stored_options).explain()
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(season") == 2


def test_reports_to_dataset_preserves_leagues_and_names(spark, tables, tmp_path):
    dataset_df = season_files.league_reports_to_dataset(spark, tables, str(tmp_path))
    report_df = league.league_player_report(spark, tables)
    columns = (*PLAYER_SEASON_KEYS, *PLAYER_STATS)
    expected = [
        pytest.approx(row, abs=0.005001)
        for row in collect_sorted_rows(report_df, *columns)
    ]
    assert collect_sorted_rows(dataset_df, *columns) == expected
    assert collect_sorted_rows(dataset_df, "row_id") == [
        (row_id,) for row_id in range(1, 13)
    ]
    assert read_csv_lines(tmp_path / "unified_csv")[0].startswith(
        "Nombre;Temporada;Equipo;"
    )

    league.league_round_log(spark, tables, str(tmp_path))
    league.league_player_report(spark, tables, f"{tmp_path}/english", lang="English")
    assert season_files.unify_season_files(spark, "", root=str(tmp_path)).count() == 12
