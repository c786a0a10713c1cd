"""Tests for the output files written by the league and scouting jobs."""

import pytest

from boxspark.plans import league
from boxspark.sinks import csv_files
from boxspark.sinks.layouts import Layout
from tests.builders import (
    make_box_score,
    read_csv_lines,
    fixture,
    make_request,
    collect_sorted_rows,
    write_tables,
)

REQUESTS = [
    make_request(1, lang="Castellano", phase_games=2, top_teams=[None, " foxes"]),
    make_request(2, " Fóx", players="i ris, PA,,", first_round=2, phase_games=1),
    make_request(3, "%"),
    make_request(4, season=2021),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    fixtures = [fixture(1), fixture(2, result="50-70"), fixture(3, stage=2)]
    fixtures.append(fixture(4, season=2021))
    lines = [
        row
        for game in (1, 2, 3, 4)
        for row in make_box_score(game, pts=str(game * game))
    ]
    data_dir = tmp_path_factory.mktemp("tables")
    return write_tables(
        data_dir, box_lines=lines, fixtures=fixtures, report_requests=REQUESTS
    )


def test_player_report_has_46_columns_with_two_decimals_sorted_by_name(
    spark, tables, tmp_path
):
    league.league_player_report(spark, tables, str(tmp_path))
    header, *lines = read_csv_lines(
        tmp_path / "player_report" / "league_id=1" / "season=2020"
    )
    assert (
        header.startswith("Nombre;Equipo;Partidos;Minutos;Puntos;")
        and header.count(";") == 45
    )
    assert [text[:3] for text in lines] == ["MAR", "PAZ", "RUI", "SOL"]
    assert lines[0].startswith("MAR, LIA;FOXES;3;10.50;4.67;2.00;4.00;0.50;")


def test_player_report_supports_filters_and_english_headers(spark, tables, tmp_path):
    options = {
        "lang": "English",
        "first_round": 2,
        "last_round": 3,
        "players": "ruíz, LI",
    }
    report_df = league.league_player_report(spark, tables, str(tmp_path), **options)
    assert collect_sorted_rows(report_df, "player", "games", "pts") == [
        ("RUIZ, ANA", 2, 6.5)
    ]
    assert read_csv_lines(tmp_path / "player_report")[0].startswith(
        "Name;Team;Games;Minutes;Points;"
    )


def test_two_stage_report_writes_all_four_merged_reports(spark, tables, tmp_path):
    league.two_stage_report(spark, tables, str(tmp_path))
    merged_reports = {
        path.name: read_csv_lines(path) for path in (tmp_path / "both_stages").iterdir()
    }
    shapes = {
        name: (len(lines) - 1, lines[0].count(";") + 1)
        for name, lines in merged_reports.items()
    }
    assert shapes == {
        "player_report": (4, 46),
        "team_report": (4, 36),
        "rankings": (4, 86),
        "round_log": (12, 31),
    }
    assert merged_reports["team_report"][2].startswith("FOXES;Media Rival;3;200.00;")
    assert merged_reports["rankings"][0].startswith(
        "Minutos (jugador);Minutos (valor);Puntos (jugador);"
    )
    assert merged_reports["round_log"][2].startswith(
        "MAR, LIA;Jornada 02;FOXES;10.50;4;"
    )


def test_wide_rankings_match_long_format(spark, small_tables):
    long_rows = league.league_rankings(spark, small_tables, min_games=3).collect()
    wide_rows = league.league_rankings_wide(spark, small_tables, min_games=3).collect()
    rows_by_rank = {
        (row.league_id, row.season, row.place): row.asDict() for row in wide_rows
    }
    assert len(wide_rows) * 43 == len(long_rows)
    for entry in long_rows:
        row = rows_by_rank[entry.league_id, entry.season, entry.place]
        assert row[f"{entry.stat}_player"] == entry.player
        assert row[f"{entry.stat}_value"] == entry.value


def test_large_report_is_split_into_globally_sorted_files(spark, as_if_huge, tmp_path):
    df = spark.range(4000).selectExpr("1 AS season", "hash(id) AS place")
    csv_files.write_csv(
        df, str(tmp_path), Layout(("place",), ("place",)), folders=("season",)
    )
    places = [int(text) for text in read_csv_lines(tmp_path)[1:]]
    assert len(list(tmp_path.rglob("*.csv"))) > 1 and len(places) == 4000
    assert places == sorted(places)


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BUCKET_ROWS", 100)
    df = spark.range(600).selectExpr("id div 3 AS request_id", "id AS place")
    csv_files.write_keyed_csv(
        df, str(tmp_path), Layout(("request_id", "place")), "request_id"
    )
    fetched_df = csv_files.fetch_csv(spark, str(tmp_path), 70)
    assert collect_sorted_rows(fetched_df, "Puesto") == [(210,), (211,), (212,)]
    assert len(fetched_df.inputFiles()) == 1 < len(list(tmp_path.rglob("*.csv")))
