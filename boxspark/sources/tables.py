"""Input tables and their declared schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from boxspark.columns import PLAYER_STATS

# Unparsed string columns of a box-score line.
RAW_CELLS = tuple(
    "player shirt starter clock pts t2 t3 t1 orb drb ast stl tov blk blkr dunk pf pfr val".split()
)

SCHEMAS = {
    "box_lines": (
        "game_id bigint, fetched_at timestamp, line_no int, league_id bigint, season int, "
        "home boolean, team string, "
        + ", ".join(f"{cell} string" for cell in RAW_CELLS)
    ),
    "fixtures": (
        "game_id bigint, fetched_at timestamp, league_id bigint, season int, stage int, "
        "round_no int, home_team string, away_team string, result string"
    ),
    "report_requests": (
        "request_id bigint, league_id bigint, season int, division string, target string, "
        "top_teams array<string>, bottom_teams array<string>, players string, first_round int, "
        "last_round int, phase_games int, min_games int, lang string"
    ),
    "game_pages": "page_id bigint, game_code string, fetched_at timestamp, html string",
    "calendar_pages": (
        "page_id bigint, league_id bigint, season int, stage int, fetched_at timestamp, html string"
    ),
    "season_files": "path string, modified_at timestamp, content string",
    "player_seasons": (
        "row_id bigint, league_id bigint, season int, player string, team string, "
        + ", ".join(f"{stat} double" for stat in PLAYER_STATS)
    ),
    "score_requests": "request_id bigint, submitted_at timestamp, model_name string, form string",
    "prediction_log": (
        "prediction_id bigint, model string, actual string, predicted string, "
        "p_alto double, p_bajo double, p_medio double"
    ),
    "model_store": (
        "model_key string, config string, kind string, "
        "features array<struct<name string, mean double, scale double, weights array<double>>>, "
        "intercepts array<double>, classes array<int>"
    ),
    "season_rounds": "season bigint, rounds int",
    "route_rules": (
        "rule_id bigint, division string, group_code string, season_from int, season_to int, "
        "competition string, site_group string"
    ),
}
SCHEMAS["page_requests"] = SCHEMAS["report_requests"]

# Upstream writers differ in integer width and in whether timestamps are time zone aware.
_COMPATIBLE_TYPES = ((IntegralType,), (TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when an input is missing required columns or has incompatible column types."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return enforce_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the schema of table ``name``, or raise ``SchemaError`` with all mismatches."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.to(expected_schema)


def require_columns(
    df: DataFrame, required_cols: tuple[str, ...], purpose: str
) -> None:
    """Fail fast with a ``SchemaError`` if ``df`` is missing any of ``required_cols``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"{purpose} needs the missing columns {missing_cols}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual.simpleString() == expected.simpleString() or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _COMPATIBLE_TYPES
    )
