"""Jobs that compute each category of advanced metrics from season totals, not per-game averages."""

from pyspark.sql import DataFrame, SparkSession

from boxspark.columns import PLAYER_SEASON_KEYS, TEAM_METRICS, TEAM_SEASON_KEYS
from boxspark.operators.metrics import with_player_metrics, with_team_metrics
from boxspark.operators.totals import (
    CONTEXT,
    aggregate_player_totals,
    aggregate_team_totals,
)
from boxspark.plans.archive import Archive


def team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute possessions, pace, efficiency and seven other rates for teams and their opponents."""
    totals_df = aggregate_team_totals(
        Archive.read(spark, data_dir).team_games(), TEAM_SEASON_KEYS
    )
    return with_team_metrics(totals_df).select(*TEAM_SEASON_KEYS, "side", *TEAM_METRICS)


def player_context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate team and opponent totals over only the games each player was listed in."""
    return _compute_season_metrics(spark, data_dir, *CONTEXT, "poss")


def player_shooting_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective field goal %, true shooting %, free-throw rate and points per shot."""
    return _compute_season_metrics(spark, data_dir, "efg", "ts", "ft_rate", "pps")


def player_rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's on-court assist, rebound, steal and usage rates, plus touches."""
    rate_cols = ("ast_pct", "reb_pct", "drb_pct", "orb_pct", "stl_pct", "usage_pct")
    return _compute_season_metrics(spark, data_dir, *rate_cols, "touches")


def player_index_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute composite indices per player season: game score, versatility and win score."""
    return _compute_season_metrics(
        spark, data_dir, "gscore", "versatility", "win_score"
    )


def player_possession_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's scoring possessions, non-scoring possessions and floor percentage."""
    return _compute_season_metrics(spark, data_dir, "sc_poss", "nsc_poss", "floor_pct")


def player_offense_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points produced and offensive rating; ``from_team`` flags a team-rating fallback."""
    return _compute_season_metrics(spark, data_dir, "produced", "oer", "from_team")


def player_defense_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defensive stops, plus defensive and net ratings per 100 possessions."""
    return _compute_season_metrics(spark, data_dir, "stops", "der", "net")


def _compute_season_metrics(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    totals_df = aggregate_player_totals(
        Archive.read(spark, data_dir).player_games(), PLAYER_SEASON_KEYS
    )
    return with_player_metrics(totals_df).select(*PLAYER_SEASON_KEYS, *names)
