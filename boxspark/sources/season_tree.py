"""Read a directory tree of season report files into the ``season_files`` schema."""

from pyspark.sql import DataFrame, SparkSession

from boxspark.storage import exists


def read_season_tree(
    spark: SparkSession, root: str, file_pattern: str = "*"
) -> DataFrame:
    """Return one row per file under ``root`` matching ``file_pattern``; other files are not opened."""
    if not exists(spark, root):
        raise FileNotFoundError(f"the folder of season files does not exist: {root}")
    files_df = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=file_pattern
    )
    return files_df.selectExpr(
        "path",
        "modificationTime AS modified_at",
        "make_valid_utf8(string(content)) AS content",
    )
