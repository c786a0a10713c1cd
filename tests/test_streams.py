"""Tests for live tables that ingest one file at a time, restarting the stream between files."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from boxspark.plans import streams
from boxspark.session import run_concurrently
from boxspark.sources.replay import read_stream, replay_table
from boxspark.sources.tables import read_table
from boxspark.streaming import live
from boxspark.streaming.batches import run_available_now, for_each_batch
from tests.builders import (
    make_box_score,
    make_timestamp,
    fixture,
    make_game_page,
    line,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_same_rows, expected_result


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes one new file per source table and processes all available data."""

    def write_and_process(table, *static_inputs, **rows_by_table):
        input_streams = []
        for name, rows in rows_by_table.items():
            landing_dir = tmp_path / "landing" / name
            write_tables(
                landing_dir / str(len(list(landing_dir.glob("*")))), **{name: rows}
            )
            input_streams.append(read_stream(spark, str(landing_dir), name))
        run_available_now(table.writer(*input_streams, *static_inputs))
        return table.read()

    return write_and_process


def test_replay_delivers_each_row_once_across_multiple_batches(
    spark, small_tables, tmp_path
):
    batch_sizes = []
    stream = replay_table(spark, small_tables, "fixtures", str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    run_available_now(
        for_each_batch(
            stream, checkpoint, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert (
        len(batch_sizes) >= 3
        and sum(batch_sizes) == read_table(spark, small_tables, "fixtures").count()
    )


def test_rows_added_between_runs_are_ingested_for_every_table_layout(
    spark, small_tables, tmp_path
):
    layouts_by_plan = {
        "stream_team_form": {"fixtures": "partitioned"},
        "stream_team_games": {"fixtures": "file", "box_lines": "partitioned"},
        "stream_player_totals": {"box_lines": "folder"},
        "stream_game_pages": {"game_pages": "folder"},
        "stream_season_files": {"season_files": "file"},
        "stream_form_scoring": {"score_requests": "folder", "model_store": "fixed"},
    }

    def write_source_table(path, layout, is_second_run):
        rows = pq.read_table(f"{small_tables}/{path.name}")
        half = rows.take(list(range(is_second_run, len(rows), 2)))
        if layout in ("file", "fixed"):
            return pq.write_table(
                rows if is_second_run or layout == "fixed" else half, path
            )
        existing_files = set(path.rglob("*.parquet"))
        pq.write_to_dataset(half, path, ["season"] if layout == "partitioned" else None)
        for file in (
            set(path.rglob("*.parquet")) - existing_files if is_second_run else ()
        ):
            os.utime(file, (1e9, 1e9))

    def run_twice(name):
        (tmp_path / name).mkdir()
        for is_second_run in (False, True):
            for table, layout in layouts_by_plan[name].items():
                write_source_table(
                    tmp_path / name / f"{table}.parquet", layout, is_second_run
                )
            result_df = getattr(streams, name)(
                spark, *[str(tmp_path / name)] * 2, batches=1
            )
        assert_same_rows(result_df, expected_result(name, small_tables))

    run_concurrently(spark, *(partial(run_twice, name) for name in layouts_by_plan))


def test_game_is_published_once_box_score_and_fixture_arrive_and_can_be_retracted(
    spark, tmp_path, feed
):
    table = live.LiveTeamGames(spark, str(tmp_path))
    assert feed(
        table,
        box_lines=make_box_score(1) + make_box_score(2)[:3],
        fixtures=[fixture(2)],
    ).isEmpty()
    team_games_df = feed(
        table, box_lines=make_box_score(2)[2:], fixtures=[fixture(1, 3)]
    )
    assert collect_sorted_rows(team_games_df.filter("home"), "game_id", "diff") == [
        (1, 6),
        (2, 6),
    ]
    late_fixtures = [fixture(1, 1, result="-"), fixture(1, 4, result="1-9")]
    team_games_df = feed(
        table, box_lines=make_box_score(2, 9)[:5], fixtures=late_fixtures
    )
    assert collect_sorted_rows(team_games_df.filter("home"), "game_id", "diff") == [
        (1, -8)
    ]


def test_earlier_game_replaces_voided_game_in_team_form(spark, tmp_path, feed):
    table = live.LiveTeamForm(spark, str(tmp_path))
    columns = ("team", "games", "last3", "last3_diff")
    played_fixtures = [
        fixture(4, away_team="HARES"),
        fixture(1, result="5-5"),
        fixture(2),
        fixture(3),
    ]
    team_form = collect_sorted_rows(feed(table, fixtures=played_fixtures), *columns)
    assert team_form[1:] == [("HARES", 1, "L", -6), ("OWLS", 4, "WWW", 18)]
    team_form = feed(
        table, fixtures=[fixture(4, 2, result="void"), fixture(3, -1, result="0-9")]
    )
    assert collect_sorted_rows(team_form, *columns) == [
        ("FOXES", 3, "LLL", -12),
        ("OWLS", 3, "LWW", 12),
    ]


def test_only_a_newer_readable_page_replaces_a_game(spark, tmp_path, feed):
    table = live.LivePageLines(spark, str(tmp_path))
    feed(
        table,
        game_pages=[
            make_game_page(1, "a", make_box_score(), 5),
            make_game_page(2, "b", make_box_score()),
        ],
    )
    second_batch = [
        make_game_page(3, "a", None, 9),
        make_game_page(4, "a", make_box_score(), 1),
        make_game_page(5, "b", [line(), line(pts="x")]),
    ]
    lines_df = feed(table, game_pages=second_batch)
    assert collect_sorted_rows(
        lines_df.groupBy("page_id").count(), "page_id", "count"
    ) == [(1, 6), (5, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_pages"), "page_id"
    ) == [(3,)]


def test_duplicate_season_file_is_ingested_once(spark, tmp_path, feed):
    table = live.LiveSeasonMeans(spark, str(tmp_path))
    files = [
        {
            "path": f"{league}/2001/pDIA-PlAv.csv",
            "modified_at": make_timestamp(0),
            "content": content,
        }
        for league, content in enumerate(("Puntos\n1\nx\n", "Puntos\n4\n1;2\n"))
    ]
    feed(table, season_files=files[:1])
    means_df = feed(table, season_files=files).filter("metric IN ('pts', 'reb')")
    assert collect_sorted_rows(means_df, *means_df.columns[1:]) == [
        ("pts", 2, 3, 2, 2.5),
        ("reb", 2, 3, 0, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/unified").count() == 3


def test_requests_are_deduplicated_within_and_across_batches(
    spark, small_tables, tmp_path, feed
):
    table = live.LiveAnswers(spark, str(tmp_path))
    model_store_df = read_table(spark, small_tables, "model_store")
    requests = [
        {"request_id": request_id, "submitted_at": make_timestamp(0.99), "form": "{}"}
        for request_id in (1, 2)
    ]
    feed(table, model_store_df, score_requests=requests[:1] * 2)
    counts_df = feed(table, model_store_df, score_requests=requests)
    assert collect_sorted_rows(counts_df, *counts_df.columns) == [
        (make_timestamp(0).date(), "", "unknown_model", "", 2, None)
    ]
    assert collect_sorted_rows(table.answers.read(), "request_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "request_id"
    ) == [(1,), (2,)]
