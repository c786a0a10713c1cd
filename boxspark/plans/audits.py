"""Data-quality jobs over the scraped tables."""

from pyspark.sql import DataFrame, SparkSession

from boxspark.operators import audits
from boxspark.operators.distribution import ensure_parallelism
from boxspark.plans.archive import Archive
from boxspark.sources.tables import read_table


def box_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games included in reports that have inconsistent totals, points, shots, starters or results."""
    archive = Archive.read(spark, data_dir)
    return audits.find_inconsistencies(archive.lines, archive.team_games())


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games excluded from all reports, with the reason, so they can be fetched again."""
    raw_df = read_table(spark, data_dir, "box_lines")
    return audits.find_excluded_games(raw_df, read_table(spark, data_dir, "fixtures"))


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings of team and player names that normalise to the same name."""
    return audits.find_spelling_variants(read_table(spark, data_dir, "box_lines"))


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games, teams and players in each league's raw data."""
    raw_df = read_table(spark, data_dir, "box_lines").select(
        "league_id", "game_id", "team", "player"
    )
    return audits.estimate_cardinalities(ensure_parallelism(raw_df))
