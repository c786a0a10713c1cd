"""Tests for parsing and validating scraped box score lines. The malformed values are synthetic."""

import pytest

from boxspark.operators import lines, ordering
from boxspark.plans import audits, ingest
from boxspark.sources.tables import SchemaError, enforce_schema
from tests.builders import (
    make_box_score,
    line,
    collect_sorted_rows,
    table,
    write_tables,
)

VALID_NUMBERS = {"7": 7, "27": 27, " 0042\n": 42, "\x0b9999\f": 9999}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-3",
    "+3",
    "10000",
    "1.0",
    "1O",
    "٣",
    "3\xa0",
    "1\x01",
    "1 2",
]
VALID_SHOTS = {
    "3/7": (3, 7),
    "\t13/27 4/2 x\ny": (13, 27),
    "3/7\n": (3, 7),
    " 9/0 42,9% ": (9, 0),
}
INVALID_SHOTS = [
    None,
    "3/",
    "/7 1%",
    "3-7 1%",
    "3 /7",
    "3/7\t42%",
    "3/7%",
    "3/77777",
    "3/7/1",
]
CLOCK_CASES = {
    "12:34": 754,
    " 200:30\n": 12030,
    "1:75": 135,
    "12": 0,
    "1:2:3": 0,
    "1: 2": 0,
    None: 0,
}


def make_box_lines_df(spark, column, values):
    rows = [
        line(line_no=line_no, **{column: value}) for line_no, value in enumerate(values)
    ]
    return table(spark, "box_lines", rows)


def test_numbers_must_be_one_to_four_ascii_digits(spark):
    typed_df = lines.get_current_lines(
        make_box_lines_df(spark, "pts", [*VALID_NUMBERS, *INVALID_NUMBERS])
    )
    assert collect_sorted_rows(typed_df, "line_no", "pts") == list(
        enumerate(VALID_NUMBERS.values())
    )


def test_rating_accepts_negative_values(spark):
    typed_df = lines.get_current_lines(
        make_box_lines_df(spark, "val", [" -12 ", "--1", "-"])
    )
    assert collect_sorted_rows(typed_df, "val") == [(-12,)]


def test_parses_made_and_attempted_shots_ignoring_trailing_text(spark):
    typed_df = lines.get_current_lines(
        make_box_lines_df(spark, "t3", [*VALID_SHOTS, *INVALID_SHOTS])
    )
    expected = [(line_no, *shots) for line_no, shots in enumerate(VALID_SHOTS.values())]
    assert collect_sorted_rows(typed_df, "line_no", "t3m", "t3a") == expected


def test_invalid_clock_defaults_to_zero_without_rejecting_line(spark):
    typed_df = lines.get_current_lines(make_box_lines_df(spark, "clock", CLOCK_CASES))
    assert collect_sorted_rows(typed_df, "line_no", "secs") == list(
        enumerate(CLOCK_CASES.values())
    )


def test_reports_invalid_cells_with_reason_and_rejection_flag(spark):
    rows = [
        line(1, 1, clock="NJ"),
        line(1, 2, pts=" ", t2="x"),
        line(1, 3),
        line(1, 4, -1, pf="x"),
    ]
    invalid_df = lines.find_invalid_cells(table(spark, "box_lines", rows * 2))
    assert collect_sorted_rows(
        invalid_df, "line_no", "cell", "raw", "reason", "line_rejected"
    ) == [
        (1, "clock", "NJ", "malformed", False),
        (2, "pts", " ", "missing", True),
        (2, "t2", "x", "malformed", True),
    ]


def test_load_deduplicates_latest_fetch_and_quarantines_invalid_lines(spark, tmp_path):
    rows = (
        make_box_score(1)
        + [line(1, 1, 5, pts="20")] * 3
        + make_box_score(2)
        + [line(2, 1, 5, pts="?")]
    )
    loaded_df = ingest.box_line_load(
        spark, write_tables(tmp_path, box_lines=rows), str(tmp_path)
    )
    assert collect_sorted_rows(loaded_df, "game_id", "line_no", "pts") == [(1, 1, 20)]
    assert (tmp_path / "typed_lines" / "season=2020").is_dir()
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines")
    assert collect_sorted_rows(rejected_df, "game_id", "pts", "reason") == [
        (2, "?", "unreadable pts")
    ]


@pytest.mark.parametrize("task_rows", [1, 100, 1000])
def test_removes_duplicates_regardless_of_window_row_limit(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", task_rows)
    typed_df = lines.get_current_lines(
        table(spark, "box_lines", make_box_score(1) + [line(2)] * 500)
    )
    assert collect_sorted_rows(
        typed_df.groupBy("game_id").count(), "game_id", "count"
    ) == [(1, 6), (2, 1)]


def test_schema_error_lists_all_mismatches(spark):
    raw_df = table(spark, "box_lines", [line()])
    with pytest.raises(
        SchemaError, match="home is string, not boolean; clock is missing"
    ):
        enforce_schema(
            raw_df.drop("clock").withColumn("home", raw_df.home.cast("string")),
            "box_lines",
        )


def test_approx_distinct_counts_are_accurate_and_use_normalized_names(spark, tmp_path):
    rows = [line(n // 5, n, player=f"Ñu {n}", team=f"t{n % 7}") for n in range(20_000)]
    rows += [
        line(player=name, team=None, league_id=2)
        for name in ("ÑU 1", " nu  1", "", None)
    ]
    counts_df = audits.approx_distinct_names(
        spark, write_tables(tmp_path, box_lines=rows)
    )
    large_league, small_league = collect_sorted_rows(
        counts_df, "league_id", "n_rows", "games", "teams", "players"
    )
    assert large_league == (
        1,
        20_000,
        pytest.approx(4000, 0.03),
        7,
        pytest.approx(20_000, 0.03),
    )
    assert small_league == (2, 4, 1, 0, 1)
