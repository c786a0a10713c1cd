"""Tests for merging, refreshing and backfilling stored tables, and resuming after a restart."""

import random
from types import SimpleNamespace

import pytest

from boxspark import storage
from boxspark.operators.lines import get_current_lines
from boxspark.plans import backfill, refresh, serving
from boxspark.sinks.tables import write_table
from tests.builders import (
    make_box_score,
    make_calendar_page,
    read_csv_lines,
    fixture,
    make_game_page,
    line,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.compare import assert_same_rows


def test_refresh_rewrites_only_affected_seasons(spark, tmp_path):
    lines = [
        row for game in (1, 2, 3) for row in make_box_score(game)
    ] + make_box_score(3, 400, pts="30")
    fixtures = [fixture(game, season=2000 + game) for game in (1, 2, 3)]
    fixtures.append(fixture(2, 300, season=2009))
    tables_dir = write_tables(tmp_path / "tables", box_lines=lines, fixtures=fixtures)

    def run_refresh():
        report_df = refresh.league_report_refresh(spark, tables_dir, str(tmp_path))
        return collect_sorted_rows(
            report_df.where("player = 'SOL, EVA'"), "season", "pts", "rewritten"
        )

    assert (
        run_refresh()
        == run_refresh()
        == [(2001, 8, False), (2003, 30, True), (2009, 8, True)]
    )
    fixtures.append(fixture(3, 500, season=2003, result="-"))
    write_tables(tmp_path / "tables", fixtures=fixtures)
    assert run_refresh() == [(2001, 8, False), (2009, 8, False)]
    # A late-arriving game whose fetch time is much earlier than that of the latest row.
    fixtures.append(fixture(4, 5, season=2004))
    updated_tables = {"box_lines": lines + make_box_score(4, 5), "fixtures": fixtures}
    write_tables(tmp_path / "tables", **updated_tables)
    assert run_refresh() == [(2001, 8, False), (2004, 8, True), (2009, 8, False)]


@pytest.fixture
def stored_pages(tmp_path):
    return write_tables(
        tmp_path / "tables",
        calendar_pages=[
            make_calendar_page(1, 2001, ["a", "a", "missing", "b"]),
            make_calendar_page(2, 2002, ["b"]),
            make_calendar_page(3, 2002, ["error"], league_id=2),
            make_calendar_page(4, 1990, ["a"]),
        ],
        game_pages=[
            make_game_page(1, "a", make_box_score()),
            make_game_page(2, "error", None),
            make_game_page(3, "b", [line(pts="x"), *make_box_score(pts="3")]),
        ],
        season_rounds=[{"season": 2001, "rounds": 3}, {"season": 2002, "rounds": 3}],
    )


def test_single_season_backfills_accumulate_and_can_be_reprocessed(
    spark, stored_pages, tmp_path, as_if_huge
):
    def run_backfill(season, **options):
        summary_df = backfill.season_backfill(
            spark, stored_pages, str(tmp_path), seasons=[season], waves=1, **options
        )
        unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_game_pages")
        return collect_sorted_rows(summary_df, "season", "pts"), collect_sorted_rows(
            unreadable_df, "page_id"
        )

    assert run_backfill(2001) == ([(2001, 64)], [])
    assert run_backfill(2002) == ([(2002, 0), (2002, 12)], [(2,)])
    write_tables(
        tmp_path / "tables",
        game_pages=[make_game_page(4, "a", make_box_score(pts="1"), 9)],
    )
    assert run_backfill(2001) == ([(2001, 64)], [(2,)])
    assert run_backfill(2001, redo=True) == ([(2001, 8)], [(2,)])


def test_rerunning_a_season_overwrites_only_that_season(spark, stored_pages, tmp_path):
    backfill.pages_to_unified_dataset(spark, stored_pages, str(tmp_path))
    write_tables(
        tmp_path / "tables",
        game_pages=[make_game_page(4, "b", make_box_score(pts="5"))],
    )
    unified_df = backfill.pages_to_unified_dataset(
        spark, stored_pages, str(tmp_path), seasons=[2002]
    )
    assert (
        collect_sorted_rows(unified_df, "season", "pts")
        == [(2001, 8)] * 4 + [(2002, 5)] * 4
    )
    csv_lines = read_csv_lines(tmp_path / "unified_csv")
    assert len(csv_lines) == 9 and csv_lines[0].startswith("Nombre;Temporada;Equipo;")
    assert csv_lines[-1].startswith("SOL, EVA;2002;OWLS;1;10.50;5.00;")


def test_saved_models_score_forms_and_are_not_retrained(
    spark, medium_tables, tmp_path, monkeypatch
):
    predictions = serving.season_files_to_served_models(
        spark, medium_tables, str(tmp_path)
    ).toArrow()
    baseline_pdf = serving.score_forms(spark, medium_tables).toPandas()
    expected_pdf = baseline_pdf.query(
        "status == 'ok' and model_key in ('levels', 'roles')"
    )
    joined_pdf = predictions.to_pandas().merge(
        expected_pdf, on=["request_id", "model_key"], validate="1:1"
    )
    assert len(joined_pdf) == len(expected_pdf) == len(predictions)
    assert (
        joined_pdf.query("model_key == 'levels'").eval("label_x == label_y").mean()
        >= 0.7
    )
    assert set(joined_pdf.query("model_key == 'roles'").code_x) == {0, 1, 2, 3}

    monkeypatch.delattr(serving.classifiers, "fit_classifier")
    monkeypatch.delattr(serving.profiles, "fit_profiles")
    rerun_df = serving.season_files_to_served_models(
        spark, medium_tables, str(tmp_path)
    )
    assert_same_rows(rerun_df, predictions)


def test_write_table_refuses_to_overwrite_directory_with_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
