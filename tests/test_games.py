from boxspark.operators import audits, games
from boxspark.plans.archive import Archive
from tests.builders import make_box_score, fixture, line, collect_sorted_rows, table


def make_archive(spark, lines, fixtures):
    results_df = games.get_game_results(table(spark, "fixtures", fixtures))
    return Archive(table(spark, "box_lines", lines), results_df)


def test_game_result_uses_only_latest_fixture_record(spark):
    fixtures = [
        fixture(1),
        fixture(1, 2, result=" 70 -\t70\n", home_team="Búhos "),
        fixture(2),
        fixture(2, 2, result="-"),
        fixture(3, away_team="owls"),
        fixture(4, home_team=None),
    ]
    results_df = games.get_game_results(table(spark, "fixtures", fixtures * 2))
    columns = ("game_id", "home_team", "home_pts", "away_pts")
    assert collect_sorted_rows(results_df, *columns) == [(1, "BUHOS", 70, 70)]


def test_team_rows_are_symmetric_and_ties_have_no_winner(spark):
    archive = make_archive(
        spark,
        make_box_score(1) + make_box_score(2),
        [fixture(1), fixture(2, result="9-9")],
    )
    assert collect_sorted_rows(
        archive.team_games(), "game_id", "team", "opp", "diff", "win"
    ) == [
        (1, "FOXES", "OWLS", -6, False),
        (1, "OWLS", "FOXES", 6, True),
        (2, "FOXES", "OWLS", 0, False),
        (2, "OWLS", "FOXES", 0, False),
    ]


def test_games_are_numbered_chronologically_not_by_id(spark):
    fixtures = [
        fixture(1, stage=2),
        fixture(2, round_no=9),
        fixture(3),
        fixture(4, round_no=1),
    ]
    archive = make_archive(
        spark,
        [row for game_id in range(1, 5) for row in make_box_score(game_id)],
        fixtures,
    )
    numbered_games = collect_sorted_rows(
        archive.numbered_games().filter("home"), "game_no", "game_id", "last3"
    )
    assert numbered_games == [(1, 4, False), (2, 3, True), (3, 2, True), (4, 1, True)]


def test_lines_are_deduplicated_and_aggregated_by_player_name(spark):
    same_name_line = line(
        1, 7, player=" Ruíz,  Ana", starter=" ", pts="5", clock="0:30"
    )
    player_games_df = make_archive(
        spark, [*make_box_score(), same_name_line] * 2, [fixture()]
    ).player_games()
    merged_df = player_games_df.filter("player = 'RUIZ, ANA'")
    assert collect_sorted_rows(merged_df, "pts", "secs", "starter") == [(13, 660, True)]


def test_every_game_is_included_or_has_exclusion_reason(spark):
    lines = (
        make_box_score(1) * 2
        + make_box_score(2)
        + make_box_score(3)
        + make_box_score(4)
    )
    lines += make_box_score(6) + make_box_score(6, 1, pts="x")
    lines += make_box_score(7) + [line(7, 9, player="\xa0")]
    lines += make_box_score(8) + make_box_score(8, 1)[:-1]
    fixtures = [
        fixture(3, result=None),
        fixture(4, away_team=""),
        *map(fixture, (1, 5, 6, 7, 8)),
    ]
    archive = make_archive(spark, lines, fixtures)
    excluded_df = audits.find_excluded_games(
        archive.lines, table(spark, "fixtures", fixtures)
    )
    assert collect_sorted_rows(archive.team_games(), "game_id") == [(1,), (1,)]
    reasons = (
        "no_fixture no_result bad_teams no_lines no_players bad_total bad_total".split()
    )
    assert collect_sorted_rows(excluded_df, "game_id", "reason") == list(
        enumerate(reasons, start=2)
    )
