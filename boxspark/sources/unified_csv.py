"""Read the unified dataset from semicolon-delimited CSV into the ``player_seasons`` schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from boxspark.functions.labels import HEADERS
from boxspark.sources.tables import SCHEMAS, require_columns


def read_unified_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``player_seasons`` columns except ``row_id``, plus ``path`` and ``line_no``.

    Columns are matched by Spanish header. Missing columns and invalid numeric values become null.
    """
    raw_df = spark.read.csv(path, sep=";", header=True, escape='"', enforceSchema=False)
    require_columns(raw_df, (HEADERS["season"].spanish,), "the unified dataset")

    def cast_field(field: StructField) -> Column:
        header = HEADERS[field.name].spanish
        raw_col = F.col(f"`{header}`") if header in raw_df.columns else F.lit(None)
        return raw_col.try_cast(field.dataType).alias(field.name)

    schema = StructType.fromDDL(
        f"{SCHEMAS['player_seasons']}, path string, line_no int"
    )
    return raw_df.select(
        *(cast_field(field) for field in schema if field.name != "row_id")
    )
