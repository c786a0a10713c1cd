"""Career aggregations across teams, leagues and seasons, keyed by player name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxspark.columns import GAME_ORDER
from boxspark.functions.numeric import finite_or_null, safe_divide
from boxspark.operators.ordering import (
    SLICE_COLUMN,
    has_large_group,
    with_range_slices,
    keep_first,
)
from boxspark.operators.totals import sums
from boxspark.storage import materialize

_ORDER = ("season", *GAME_ORDER, "team")
_OUTPUT_STATS = ("pts", "reb", "ast", "val")


def summarise_careers(player_games: DataFrame) -> DataFrame:
    """Return one row per player name with career span, team changes and per-40-minute stats.

    Box scores have no player ids, so players with the same name are merged, and a placeholder name
    can be a hot key.
    """
    game_stats = materialize(
        player_games.withColumn("reb", F.expr("orb + drb")).select(
            "player", *_ORDER, "secs", *_OUTPUT_STATS
        )
    )
    stints = game_stats.groupBy("player", "season", "team").agg(
        F.count("*").alias("games"), *sums(("secs", *_OUTPUT_STATS))
    )
    career_totals = stints.groupBy("player").agg(
        *sums(("games", "secs", *_OUTPUT_STATS)),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("team").alias("teams"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return career_totals.join(_count_team_changes(game_stats), "player").selectExpr(
        "player",
        "games",
        "seasons",
        "teams",
        "moves",
        "first_season",
        "last_season",
        "first_team",
        "last_team",
        "secs / 60 AS minutes",
        *(
            f"{safe_divide(f'2400D * {name}', 'secs')} AS {name}_40"
            for name in _OUTPUT_STATS
        ),
    )


def transitions(clustered_df: DataFrame) -> DataFrame:
    """Count players' ``cluster`` transitions between consecutive seasons of a league.

    Multiple rows for a player and season are deduplicated to the one with the most games.
    """
    player_keys = ("league_id", "player")
    named_players = clustered_df.filter("player != ''").selectExpr(
        *player_keys,
        "season",
        "row_id",
        "cluster",
        *(f"{finite_or_null(name)} AS {name}" for name in ("games", "val")),
    )
    deduplicated_df = keep_first(
        named_players, (*player_keys, "season"), [F.desc_nulls_last("games"), "row_id"]
    )
    # Each player now has at most one row per season, so the window partitions stay small.
    career_window = Window.partitionBy(*player_keys).orderBy("season")
    return (
        deduplicated_df.withColumn(
            "later", F.lead(F.struct("season", "cluster", "val")).over(career_window)
        )
        .filter("later.season = season + 1L")
        .groupBy(
            F.col("cluster").alias("from_cluster"),
            F.col("later.cluster").alias("to_cluster"),
        )
        .agg(F.count("*").alias("n"), F.expr("avg(later.val - val) AS val_change"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy("from_cluster"))
        )
        .select("from_cluster", "to_cluster", "n", "share", "val_change")
    )


def _count_team_changes(player_games: DataFrame) -> DataFrame:
    """Compute ``moves``, ``first_team`` and ``last_team`` per player.

    Each game starts as a career segment with no team changes. Segments are then merged in order,
    in two stages if any player has too many games for one task.
    """
    segments = player_games.selectExpr(
        "player", *_ORDER, "0L AS moves", "team AS first_team", "team AS last_team"
    )
    if not has_large_group(player_games, ["player"]):
        return _merge_career_segments(segments, ("player",), _ORDER)
    slice_segments = _merge_career_segments(
        with_range_slices(segments, ["player"], _ORDER),
        ("player", SLICE_COLUMN),
        _ORDER,
    )
    return _merge_career_segments(slice_segments, ("player",), (SLICE_COLUMN,))


def _merge_career_segments(
    segments: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged_segments = segments.withColumns(
        {
            "position": F.row_number().over(window),
            "moved": F.lag("last_team").over(window) != F.col("first_team"),
        }
    )
    return flagged_segments.groupBy(*keys).agg(
        (F.sum("moves") + F.count_if("moved")).alias("moves"),
        F.min_by("first_team", "position").alias("first_team"),
        F.max_by("last_team", "position").alias("last_team"),
    )
