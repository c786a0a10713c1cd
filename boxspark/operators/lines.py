"""Validate, parse and deduplicate scraped box-score lines.

A game may be fetched many times, and a later fetch replaces the whole game. The input may also
contain duplicate rows. A line is valid if all its count cells can be parsed; rejecting a line does
not affect any other line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS
from boxspark.functions import cells
from boxspark.functions.selecting import named
from boxspark.functions.text import fold_name
from boxspark.operators.distribution import repartition_by_keys
from boxspark.operators.ordering import fits_one_task
from boxspark.sources.tables import RAW_CELLS
from boxspark.storage import materialize

FETCH_KEYS = ("game_id", "fetched_at")

# Columns produced by parsing a line's team and raw cells.
TYPED_COLUMNS = ("team", "player", "is_total", "starter", *ADDITIVE_COLUMNS)


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Filter to valid lines and cast their stat cells to numbers. Other columns pass through."""
    return _cast_cells(raw_lines.filter(cells.counts_are_valid()))


def normalise_names(lines: DataFrame) -> DataFrame:
    """Normalise ``team`` and ``player``, and flag lines without a player as team totals."""
    normalised = lines.withColumns(
        {"team": fold_name("team"), "player": fold_name("player")}
    )
    return normalised.withColumn("is_total", F.col("player") == "")


def size_aggregates() -> list[Column]:
    """Return the per-game size aggregates that ``deduplicate_lines`` uses to detect skew."""
    return [
        F.count("*").alias("n_rows"),
        F.expr("1L + max(line_no) - min(line_no) AS n_numbers"),
    ]


def deduplicate_lines(
    lines: DataFrame, game_sizes: DataFrame, keys: tuple[str, ...] = FETCH_KEYS
) -> DataFrame:
    """Deduplicate ``lines`` and partition them by ``keys`` for downstream steps.

    One shuffle does both, unless ``game_sizes`` shows a game too large for one task. If duplicates
    cause the skew, they are first removed map-side. If the game has that many distinct lines,
    repartitioning is skipped and downstream steps shuffle as needed.
    """
    size_stats = game_sizes.agg(
        F.max("n_rows"), F.max("n_numbers"), F.sum("n_rows")
    ).first()
    max_rows, max_line_span, total_rows = (size or 0 for size in size_stats)
    if fits_one_task(max_rows):
        return repartition_by_keys(lines, keys, total_rows).distinct()
    return (
        repartition_by_keys(lines.distinct(), keys, total_rows)
        if fits_one_task(max_line_span)
        else lines.distinct()
    )


def split_current_and_rejected(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each game's latest fetch into parsed valid lines and raw rejected lines.

    ``raw_lines`` is scanned twice; one of the scans reads only the key columns.
    """
    latest_fetches = materialize(get_latest_fetches(raw_lines, *size_aggregates()))
    rejected_struct = F.when(
        ~F.expr(cells.counts_are_valid()), F.struct(*raw_lines.columns)
    )
    deduplicated = deduplicate_lines(
        _cast_cells(raw_lines.withColumn("rejected", rejected_struct)), latest_fetches
    )
    current_lines = materialize(
        deduplicated.join(latest_fetches, list(FETCH_KEYS), "left_semi")
    )
    valid_lines = normalise_names(
        current_lines.filter("rejected IS NULL").drop("rejected")
    )
    return valid_lines, get_rejected_lines(
        current_lines.filter("rejected IS NOT NULL").select("rejected.*")
    )


def get_current_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the valid lines of each game's latest fetch, parsed and deduplicated."""
    return split_current_and_rejected(raw_lines)[0]


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_lines`` drops, with a ``reason`` listing invalid cells."""
    invalid_cells = ", ".join(
        f"if({cells.fits(cell)}, NULL, '{cell}')" for cell in cells.COUNT_CELLS
    )
    reason = f"'unreadable ' || concat_ws(', ', {invalid_cells}) AS reason"
    return (
        raw_lines.filter(f"NOT {cells.counts_are_valid()}")
        .distinct()
        .selectExpr("*", reason)
    )


def get_latest_fetches(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest ``fetched_at`` per ``game_id``, along with any ``extra_aggs``."""
    return df.groupBy("game_id").agg(
        F.max("fetched_at").alias("fetched_at"), *extra_aggs
    )


def filter_to_latest_fetch(lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to each game's latest fetch in ``raw_lines``."""
    return lines.join(get_latest_fetches(raw_lines), list(FETCH_KEYS), "left_semi")


def find_invalid_cells(raw_lines: DataFrame) -> DataFrame:
    """Return one row per invalid cell in each game's latest fetch, flagging rejected lines."""
    checks = ", ".join(
        f"('{cell}' AS cell, {cell} AS raw, {cells.fits(cell)} AS readable)"
        for cell in ("clock", *cells.COUNT_CELLS)
    )
    is_rejected = f"NOT {cells.counts_are_valid()}"
    reason = r"if(raw RLIKE r'\S', 'malformed', 'missing') AS reason"
    lines_with_errors = raw_lines.filter(
        f"{is_rejected} OR NOT {cells.fits('clock')}"
    ).distinct()
    return (
        filter_to_latest_fetch(lines_with_errors, raw_lines)
        .withColumn("line_rejected", F.expr(is_rejected))
        .selectExpr("game_id", "line_no", "line_rejected", f"inline(array({checks}))")
        .filter("NOT readable")
        .selectExpr("game_id", "line_no", "cell", "raw", reason, "line_rejected")
    )


def _cast_cells(raw_lines: DataFrame) -> DataFrame:
    passthrough_columns = [name for name in raw_lines.columns if name not in RAW_CELLS]
    starter = r"(starter RLIKE r'\S') IS TRUE AS starter"
    return raw_lines.selectExpr(
        *passthrough_columns, "player", starter, *named(cells.parse_stat_cells())
    )
