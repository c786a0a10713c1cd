"""Parse season report files with varying headers into a single typed dataset.

Spark's CSV reader maps columns by position against one schema. These files have missing, extra and
reordered columns, so columns are instead resolved by header name, once per file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxspark.columns import PLAYER_STATS, PROFILE_FEATURES
from boxspark.functions.delimited import split_fields
from boxspark.functions.labels import HEADERS
from boxspark.functions.selecting import unpack_array
from boxspark.functions.text import (
    blank_to_null,
    strip_bytes_literal,
    strip_list_literal,
)
from boxspark.operators.ordering import with_running_totals
from boxspark.storage import materialize

# File name prefix and suffix of the per-league player average reports.
FILE_PREFIX = "pDIA"
FILE_SUFFIX = "PlAv.csv"

# Path pattern and Spanish header of the player reports exported by this library's league jobs.
_EXPORTED_REPORT_PATTERN = (
    r"/player_report/league_id=-?\d+/season=(-?\d+)/part-[^/]*\.csv\z"
)
_EXPORTED_REPORT_HEADER = ";".join(
    HEADERS[name].spanish for name in ("player", "team", *PLAYER_STATS)
)

_COLUMNS = (*PLAYER_STATS, "player", "team")
_PLAIN_DECIMAL = r"r'\A *+-?+\d++(?:\.\d++)?+ *+\z'"


def split_lines(files_df: DataFrame, own_reports: bool = False) -> DataFrame:
    """Return one row per non-empty data line of each player report in ``files_df``.

    ``cells`` holds the line's stats, player and team in a fixed order, with null for columns missing
    from the file. The whole array is null if the line's field count differs from the header's. With
    ``own_reports``, the Spanish player reports exported by the league jobs are also included.
    """
    file_name = F.substring_index("path", "/", -1)
    is_player_report = file_name.startswith(FILE_PREFIX) & file_name.endswith(
        FILE_SUFFIX
    )
    if own_reports:
        is_player_report |= F.col("own") & F.col("content").startswith(
            _EXPORTED_REPORT_HEADER
        )
    folder = F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1)
    folder = F.when(
        F.col("own"), F.regexp_extract("path", _EXPORTED_REPORT_PATTERN, 1)
    ).otherwise(folder)
    headers = F.lit([HEADERS[column].spanish for column in _COLUMNS])
    lines = F.split(F.regexp_replace("content", "\\A\ufeff|\r(?=\n)", ""), "\n")
    cells_sql = "if(size(fields) = width, transform(places, p -> get(fields, int(p) - 1)), NULL)"
    return (
        files_df.withColumn("own", F.col("path").rlike(_EXPORTED_REPORT_PATTERN))
        .filter(is_player_report)
        .select("path", "own", lines.alias("lines"))
        .withColumn("header", split_fields(F.col("lines")[0]))
        .withColumn(
            "places", F.transform(headers, lambda h: F.array_position("header", h))
        )
        .withColumn("width", F.size("header"))
        .withColumn("folder", folder)
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter("index > 0 AND line != ''")
        .withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "path",
            "own",
            "folder",
            "index + 1 AS line_no",
            "line",
            f"{cells_sql} AS cells",
        )
    )


def cast_lines(lines_df: DataFrame) -> DataFrame:
    """Clean the names and cast the stats from ``split_lines``. Malformed rows have ``bad_line`` set."""
    player, team = (F.col("cells")[_COLUMNS.index(name)] for name in ("player", "team"))
    numbers_sql = f"transform(cells, c -> if(c RLIKE {_PLAIN_DECIMAL}, try_cast(c AS double), NULL))"
    is_exported = F.col("own")
    typed_df = lines_df.select(
        "path",
        "line_no",
        blank_to_null(
            F.when(is_exported, player).otherwise(strip_bytes_literal(player))
        ).alias("player"),
        F.expr(
            r"if(own OR folder RLIKE r'\A\d{4}\z', try_cast(folder AS int), NULL) AS season"
        ),
        blank_to_null(
            F.when(is_exported, team).otherwise(strip_list_literal(team))
        ).alias("team"),
        F.expr("if(cells IS NULL, line, NULL) AS bad_line"),
        F.expr(f"{numbers_sql} AS numbers"),
    )
    return typed_df.selectExpr(
        "* EXCEPT (numbers)", *unpack_array("numbers", PLAYER_STATS)
    )


def get_valid_rows(typed_df: DataFrame) -> DataFrame:
    """Return the valid rows as the unified dataset: path, line number, player, season, team and 44 stats."""
    return typed_df.filter("bad_line IS NULL").drop("bad_line")


def get_bad_lines(typed_df: DataFrame) -> DataFrame:
    """Return the malformed lines that ``get_valid_rows`` excludes, with their original text."""
    return typed_df.filter("bad_line IS NOT NULL").selectExpr(
        "path", "line_no", "bad_line AS line", "'wrong_number_of_fields' AS reason"
    )


def league_id_from_path(path: Column) -> Column:
    """Extract the league ID from a LEAGUE/SEASON/FILE path, using the league folder's numeric suffix.

    A folder name without a numeric suffix is hashed to a negative ID. A missing folder yields null.
    """
    folder = F.regexp_extract(path, r"([^/]+)/[^/]+/[^/]+\z", 1)
    numeric_suffix = F.regexp_extract(folder, r"(?:(?<==)-)?\d+\z", 0).try_cast(
        "bigint"
    )
    return F.when(
        folder != "", F.coalesce(numeric_suffix, F.xxhash64(folder).bitwiseOR(-(2**63)))
    )


def as_player_seasons(unified_df: DataFrame) -> DataFrame:
    """Convert unified rows with a non-null season to the ``player_seasons`` schema.

    A null ``league_id`` is derived from ``path``, falling back to 0. Row IDs are assigned by league,
    season, path and line number, so they do not depend on input order.
    """
    league_id = F.coalesce("league_id", league_id_from_path(F.col("path")), F.lit(0))
    seasons_df = materialize(
        unified_df.filter("season IS NOT NULL").withColumn("league_id", league_id)
    )
    output_cols = ["league_id", "season", "player", "team", *PLAYER_STATS]
    sort_keys = [
        "league_id",
        "season",
        "path",
        "line_no",
        "player",
        "team",
        F.xxhash64(*output_cols),
    ]
    numbered_df = with_running_totals(
        seasons_df, [], sort_keys, {"row_id": F.lit(1)}, sliced=True
    )
    return numbered_df.select("row_id", *output_cols)


def build_profile_inputs(unified_df: DataFrame) -> DataFrame:
    """Build the profile model's input, with a zero-based row index per file and 23 float features."""
    # Each file is read as a single value, so its window partition is known to fit in one task.
    position = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return unified_df.withColumn("position", position).selectExpr(
        "path",
        "position - 1L AS row_index",
        "player",
        "team",
        *(f"float({name}) AS {name}" for name in PROFILE_FEATURES),
    )


def count_cells_by_status(lines_df: DataFrame) -> DataFrame:
    """Count absent, empty, numeric and unreadable cells per folder name and stat."""
    status_sql = f"""CASE WHEN cell IS NULL THEN 'absent' WHEN cell RLIKE {_PLAIN_DECIMAL} THEN 'numeric'
                     WHEN trim(cell) = '' THEN 'empty' ELSE 'unreadable' END"""
    statuses = ("absent", "empty", "numeric", "unreadable")
    stat_cells = F.slice("cells", 1, len(PLAYER_STATS))
    return (
        lines_df.select("folder", F.posexplode(stat_cells).alias("position", "cell"))
        .withColumn("state", F.expr(status_sql))
        .groupBy("folder", "position")
        .agg(
            *(
                F.count_if(F.col("state") == status).alias(f"n_{status}")
                for status in statuses
            )
        )
        .withColumn("metric", F.lit(list(PLAYER_STATS))[F.col("position")])
        .select("folder", "metric", *(f"n_{status}" for status in statuses))
    )
