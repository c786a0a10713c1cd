"""Builders for small input tables. All names, numbers, pages and defects are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxspark.operators.pages import CELL_CLASSES, TEAM_SPAN_IDS
from boxspark.sources.tables import RAW_CELLS, SCHEMAS


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def line(game_id: int = 1, line_no: int = 1, fetched: float = 0, **cells) -> dict:
    defaults = dict.fromkeys(RAW_CELLS, "1") | {
        "league_id": 1,
        "season": 2020,
        "home": True,
        "team": "OWLS",
        "player": "RUIZ, ANA",
        "starter": "*",
        "clock": "10:30",
        "pts": "8",
        "t2": "2/4 50%",
        "t3": "1/3 33,3%",
        "t1": "1/2 50%",
    }
    return (
        defaults
        | {
            "game_id": game_id,
            "line_no": line_no,
            "fetched_at": make_timestamp(fetched),
        }
        | cells
    )


def make_box_score(game_id: int = 1, fetched: float = 0, **cells) -> list[dict]:
    """Build two player rows and a totals row per team. ``cells`` overrides player rows only."""
    totals = {
        "player": "",
        "clock": "200:00",
        "pts": "40",
        "t2": "10/20 50%",
        "t1": "5/8 62,5%",
    }
    entries = ((True, "RUIZ, ANA"), (True, "SOL, EVA"), (True, ""))
    entries += ((False, "PAZ, IRIS"), (False, "MAR, LIA"), (False, ""))
    return [
        line(
            game_id,
            line_no,
            fetched,
            home=home,
            **({"player": name} | cells if name else totals),
        )
        for line_no, (home, name) in enumerate(entries, start=1)
    ]


def fixture(game_id: int = 1, fetched: float = 0, **fields) -> dict:
    defaults = {
        "league_id": 1,
        "season": 2020,
        "stage": 1,
        "round_no": game_id,
        "result": "81-75",
    }
    teams = {"home_team": "OWLS", "away_team": "FOXES"}
    return (
        defaults
        | teams
        | {"game_id": game_id, "fetched_at": make_timestamp(fetched)}
        | fields
    )


def make_request(request_id: int, target: str | None = "owl", **fields) -> dict:
    return {
        "request_id": request_id,
        "league_id": 1,
        "season": 2020,
        "target": target,
    } | fields


def make_game_page(
    page_id: int, game_code: str, lines: list[dict] | None, fetched: float = 0
) -> dict:
    """Build a game page record containing ``lines``, or an error page if there are none."""
    teams = zip(TEAM_SPAN_IDS, ("Owls", "Foxes"))
    spans = "".join(f'<span id="{span_id}">{team}</span>' for span_id, team in teams)
    rows = (
        "".join(
            f'<td class="{css_class}">{row[cell]}</td>'
            for cell, css_class in CELL_CLASSES.items()
        )
        for row in lines or []
    )
    html = (
        f"{spans}<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        if lines
        else "<p>Error</p>"
    )
    return {
        "page_id": page_id,
        "game_code": game_code,
        "fetched_at": make_timestamp(fetched),
        "html": html,
    }


def make_calendar_page(
    page_id: int, season: int, game_codes: list[str], **fields
) -> dict:
    """Build a calendar page record with one game per round."""
    tables = (
        f'<table><tr><td>Owls</td><td><a href="game?p={code}">81-75</a></td><td>Foxes</td></table>'
        for code in game_codes
    )
    metadata = {"page_id": page_id, "league_id": 1, "season": season, "stage": 1}
    return (
        metadata | {"fetched_at": make_timestamp(0), "html": "".join(tables)} | fields
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def read_csv_lines(directory: Path) -> list[str]:
    """Return one header, then the data lines of all CSV files under a directory, in path order."""
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(directory.rglob("*.csv"))
    ]
    return lines_per_file[0][:1] + [
        text for lines in lines_per_file for text in lines[1:]
    ]
