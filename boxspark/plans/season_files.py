"""Jobs that process season report files.

Input comes from the ``season_files`` table or, if ``root`` is set, from a directory tree. Directory
reads also include the player reports written by this library's league jobs.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.operators import season_files
from boxspark.operators.distribution import ensure_parallelism
from boxspark.plans.archive import Source
from boxspark.plans.league import league_player_report
from boxspark.session import run_concurrently
from boxspark.sinks import layouts
from boxspark.sinks.csv_files import read_written_csv, write_csv, write_keyed_csv
from boxspark.sinks.tables import write_table
from boxspark.sources.season_tree import read_season_tree
from boxspark.sources.tables import read_table
from boxspark.sources.unified_csv import read_unified_csv
from boxspark.storage import materialize, resolve_output_folder


def unify_season_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    root: str | None = None,
) -> DataFrame:
    """Merge the season report files into one typed dataset with clean names, and read it back.

    Writes ``unified_files`` as semicolon-delimited CSV, and ``bad_file_lines``.
    """
    out = resolve_output_folder(spark, out)
    typed_df = materialize(season_files.cast_lines(read_lines(spark, data_dir, root)))
    valid_df = season_files.get_valid_rows(typed_df)
    path = f"{out}/unified_files"
    layout = layouts.UNIFIED_FROM_FILES
    run_concurrently(
        spark,
        lambda: write_csv(valid_df, path, layout),
        lambda: write_table(
            season_files.get_bad_lines(typed_df), f"{out}/bad_file_lines"
        ),
    )
    return read_written_csv(valid_df, path, layout).select(*valid_df.columns)


def dataset_import(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    csv: str | None = None,
) -> DataFrame:
    """Import a unified CSV as the ``player_seasons`` table used by the models and dashboard.

    ``csv`` is a file or directory in the format exported by either unification job. If omitted, the
    season files are unified first. Downstream jobs can then use ``out`` as their ``data_dir``.
    Each row's league is derived from its source file's directory. Rows with a null season are
    written to ``rows_without_season``.
    """
    out = resolve_output_folder(spark, out)
    if csv is None:
        unify_season_files(spark, data_dir, out)
    unified_df = read_unified_csv(spark, csv or f"{out}/unified_files")
    return run_concurrently(
        spark,
        lambda: write_table(
            season_files.as_player_seasons(unified_df), f"{out}/player_seasons.parquet"
        ),
        lambda: write_table(
            unified_df.filter("season IS NULL"), f"{out}/rows_without_season"
        ),
    )[0]


def league_reports_to_dataset(
    spark: SparkSession, data_dir: str, out: str | None = None, **source: Unpack[Source]
) -> DataFrame:
    """Build league player reports from box scores and convert them to the model input dataset.

    Writes ``player_report``, then derives ``player_seasons.parquet`` and its ``unified_csv`` export
    from those files alone. Downstream jobs can then use ``out`` as their ``data_dir``.
    """
    out = resolve_output_folder(spark, out)
    league_player_report(spark, data_dir, out, **source)
    typed_df = season_files.cast_lines(
        read_lines(spark, data_dir, f"{out}/player_report")
    )
    valid_df = season_files.get_valid_rows(typed_df).withColumn(
        "league_id", F.lit(None).cast("bigint")
    )
    seasons_df = write_table(
        season_files.as_player_seasons(valid_df), f"{out}/player_seasons.parquet"
    )
    write_csv(seasons_df, f"{out}/unified_csv", layouts.UNIFIED_FROM_PAGES)
    return seasons_df


def build_test_set(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    root: str | None = None,
) -> DataFrame:
    """Convert each season report file to the 25-column test set the profile model expects.

    Writes ``test_sets``. Use ``fetch_csv`` to retrieve the test set for a single source file.
    """
    valid_df = season_files.get_valid_rows(
        season_files.cast_lines(read_lines(spark, data_dir, root))
    )
    test_sets_df = materialize(season_files.build_profile_inputs(valid_df))
    path = f"{resolve_output_folder(spark, out)}/test_sets"
    return write_keyed_csv(test_sets_df, path, layouts.TEST_SET, "path").select(
        *test_sets_df.columns
    )


def season_file_audit(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count missing, empty and non-numeric values per season directory and column."""
    return season_files.count_cells_by_status(read_lines(spark, data_dir, root))


def read_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read and split lines from the files under ``root`` if set, else the table in ``folder``."""
    if root is None:
        files_df = read_table(spark, folder, "season_files")
    else:
        pattern = f"{season_files.FILE_PREFIX}*{season_files.FILE_SUFFIX}"
        files_df = read_season_tree(spark, root, f"{{{pattern},part-*.csv}}")
    return season_files.split_lines(
        ensure_parallelism(files_df), own_reports=root is not None
    )
