"""Tests for unifying season files. The files and their data quality issues are synthetic."""

import pytest

from boxspark.functions.labels import HEADERS
from boxspark.plans import dataset, season_files
from boxspark.sinks.csv_files import fetch_csv
from tests.builders import read_csv_lines, collect_sorted_rows
from tests.compare import assert_same_rows

FILES = {
    "a/2001/pDIA-PlAv.csv": (
        "\ufeffNombre;Equipo;Puntos;Otro;Puntos\r\n"
        "b'ANA';\"['CB; SOL']\"; 12.5 ;x;99\r\n"
        "\r\n"
        "too;short\r\n"
        '"b""D\'OR"" \\ "" """;[\'\'];3,5;x;99\r\n'
        "b' A\rB';#;-12345678.9;x;99"
    ),
    "b/2001/pDIA-PlAv.csv": "Rebotes;Nombre\n;b'EVA'\n;b'EVA'\n1e3;b'LIA'\n",
    "b/draft/pDIA-PlAv.csv": "Puntos\n7\n",
    "b/2002/pDIA-PlAv.csv": "",
    "b/2002/tDIA-PlAv.csv": "Puntos\n1\n",
    "b/2002/pDIA-PlAv.csv.bak": "Puntos\n1\n",
}


@pytest.fixture
def root(tmp_path):
    for name, content in FILES.items():
        file = tmp_path / "tree" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())
    return str(tmp_path / "tree")


def test_unifies_files_by_header_and_round_trips_through_csv(spark, root, tmp_path):
    season_files.unify_season_files(spark, "", str(tmp_path), root=f"{root}/b")
    unified_df = season_files.unify_season_files(spark, "", str(tmp_path), root=root)
    assert collect_sorted_rows(
        unified_df, "season", "line_no", "player", "team", "pts", "reb"
    ) == [
        (None, 2, None, None, 7.0, None),
        (2001, 2, "ANA", "CB; SOL", 12.5, None),
        (2001, 2, "EVA", None, None, None),
        (2001, 3, "EVA", None, None, None),
        (2001, 4, "LIA", None, None, None),
        (2001, 5, 'D\'OR" \\ " ', None, None, None),
        (2001, 6, " A\rB", "#", -12345678.9, None),
    ]
    assert read_csv_lines(tmp_path / "unified_files")[0].startswith(
        "Nombre;Temporada;Equipo;Partidos;"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_file_lines")
    assert collect_sorted_rows(quarantined_df, "line_no", "line") == [(4, "too;short")]


def test_imported_dataset_is_readable_by_downstream_jobs(spark, small_tables, tmp_path):
    imported_df = season_files.dataset_import(spark, small_tables, str(tmp_path))
    unified_df = season_files.unify_season_files(spark, small_tables).filter(
        "season IS NOT NULL"
    )
    common_columns = imported_df.columns[2:]
    assert_same_rows(
        imported_df.select(*common_columns), unified_df.select(*common_columns)
    )
    distinct_id_count = imported_df.select("row_id").distinct().count()
    assert (
        dataset.dataset_overview(spark, str(tmp_path)).first().n_rows
        == distinct_id_count
        > 0
    )


def test_import_preserves_leagues_and_assigns_order_independent_ids(spark, tmp_path):
    paths = ["x/liga007/2001/f", "x/liga012/2001/f", "x/north/2001/f", "x/south/2001/f"]
    rows = [f"ANA;2001;{path};{line_no}" for path in paths for line_no in (2, 10)]
    header = ";".join(
        HEADERS[name].spanish for name in ("player", "season", "path", "line_no")
    )

    def run_import(lines):
        (tmp_path / "unified.csv").write_text("\n".join([header, *lines]))
        imported_df = season_files.dataset_import(
            spark, "", str(tmp_path), csv=f"{tmp_path}/unified.csv"
        )
        return collect_sorted_rows(imported_df, "row_id", "league_id")

    actual = run_import(rows)
    assert actual == run_import(rows[::-1])
    assert (
        actual[4:] == [(5, 7), (6, 7), (7, 12), (8, 12)]
        and actual[0][1] < actual[2][1] < 0
    )


def test_import_handles_missing_columns_and_non_numeric_values(spark, tmp_path):
    file = tmp_path / "unified.csv"
    header = "Nombre;Temporada;Reb. Ofensivos;Puntos"
    file.write_text(f"{header}\r\nANA;2001;1.5;n/d\r\nEVA;draft;1;2\r\n")
    imported_df = season_files.dataset_import(spark, "", str(tmp_path), csv=str(file))
    columns = ("league_id", "season", "player", "team", "orb", "pts")
    assert collect_sorted_rows(imported_df, *columns) == [
        (0, 2001, "ANA", None, 1.5, None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows_without_season"), "player"
    ) == [("EVA",)]


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        season_files.unify_season_files(spark, "", root=f"{tmp_path}/nowhere")


def test_build_test_set_assigns_contiguous_indices_and_supports_lookup_by_path(
    spark, root, tmp_path
):
    test_sets_df = season_files.build_test_set(spark, "", str(tmp_path), root=root)
    fetched_df = fetch_csv(
        spark, f"{tmp_path}/test_sets", collect_sorted_rows(test_sets_df, "path")[0][0]
    )
    assert collect_sorted_rows(fetched_df, "Indice", "Puntos") == [
        (0, 12.5),
        (1, None),
        (2, -12345679.0),
    ]
    assert fetched_df.columns[14:17] == ["Reb_Ofensivos", "Reb_Defensivos", "Rebotes"]


def test_audit_distinguishes_absent_empty_and_unreadable_cells(spark, root):
    audit_df = season_files.season_file_audit(spark, "", root=root)
    result_df = audit_df.filter("folder = '2001' AND metric IN ('pts', 'reb')")
    assert collect_sorted_rows(
        result_df, "metric", "n_absent", "n_empty", "n_numeric", "n_unreadable"
    ) == [
        ("pts", 3, 0, 2, 1),
        ("reb", 3, 2, 0, 1),
    ]
