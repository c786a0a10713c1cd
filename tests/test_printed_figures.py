"""Check that metric computation and formatting generate code the JVM can compile."""

from decimal import Decimal

from boxspark.columns import ADDITIVE_COLUMNS
from boxspark.operators import reports
from boxspark.sinks import csv_files
from boxspark.sinks.layouts import Layout
from tests.builders import read_csv_lines, collect_sorted_rows


def test_metrics_are_formatted_as_strings_and_read_back_as_decimals(spark, tmp_path):
    format_cases = {
        0.0: "0.00",
        -0.004: "0.00",
        -0.5: "-0.50",
        2 / 3: "0.67",
        1e15: f"{10**15}.00",
    }
    format_cases |= dict.fromkeys((None, float("nan"), float("inf")), "")
    df = spark.createDataFrame(list(enumerate(format_cases)), "place int, pts double")
    layout = Layout(("place", "pts"), ("place",))
    assert layout.render(df, "English").dtypes[1] == ("Points", "string")

    csv_files.write_csv(df, str(tmp_path), layout)
    assert read_csv_lines(tmp_path)[1:] == [
        f"{n};{text}" for n, text in enumerate(format_cases.values())
    ]
    written_rows = collect_sorted_rows(
        csv_files.read_written_csv(df, str(tmp_path), layout), "place", "pts"
    )
    assert [pts for _, pts in written_rows] == [
        Decimal(t) if t else None for t in format_cases.values()
    ]


def test_team_metrics_are_compiled_separately_from_aggregation(spark, capsys):
    totals_exprs = (
        f"array_repeat(id, {len(ADDITIVE_COLUMNS)}) AS {side}_totals"
        for side in ("team", "opp")
    )
    report_df = reports.team_report(
        spark.range(4).selectExpr("id", *totals_exprs), ["id"]
    )
    report_df.collect()
    report_df.explain()
    metrics_node = next(
        node for node in capsys.readouterr().out.splitlines() if "AS minutes" in node
    )
    assert "- Project" in metrics_node
