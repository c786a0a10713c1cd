"""Data quality checks on the scraped data: consistency, completeness and name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS
from boxspark.functions.text import blank_to_null, fold_name
from boxspark.operators import games
from boxspark.operators.lines import FETCH_KEYS, filter_to_latest_fetch
from boxspark.operators.totals import sums

STARTERS = 5

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def find_inconsistencies(raw_df: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return one row per failed consistency check for each team in an included game."""
    player_totals = (
        games.get_player_lines(raw_df)
        .groupBy(*games.SIDE_KEYS)
        .agg(
            *sums(ADDITIVE_COLUMNS),
            F.expr("count_if(pts != 2 * t2m + 3 * t3m + t1m) AS wrong_points"),
            F.expr("count_if(t2m > t2a OR t3m > t3a OR t1m > t1a) AS wrong_shots"),
            F.count_if("starter").alias("starters"),
        )
    )
    team_total_exprs = {
        name: f"team_totals[{index}]" for index, name in enumerate(ADDITIVE_COLUMNS)
    }
    checks = {
        **{f"sum_{name}": (name, team_total_exprs[name]) for name in ADDITIVE_COLUMNS},
        "result": ("score", team_total_exprs["pts"]),
        "points": (0, "wrong_points"),
        "shots": (0, "wrong_shots"),
        "starters": (STARTERS, "starters"),
    }
    check_structs = ", ".join(
        f"('{name}' AS check_name, bigint({expected}) AS expected, bigint({found}) AS found)"
        for name, (expected, found) in checks.items()
    )
    return (
        games.join_sides(team_games, player_totals)
        .selectExpr("game_id", "team", f"inline(array({check_structs}))")
        .filter("expected != found")
    )


def find_excluded_games(raw_df: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return games in either table that all reports exclude, with the first matching reason."""
    latest_fixtures = games.parse_results(
        games.get_latest_fixtures(fixtures)
    ).withColumnRenamed("fetched_at", "listed_at")
    first_line = F.expr(
        "max((fetched_at, -bigint(line_no), league_id, season)) AS first_line"
    )
    reason_sql = """CASE
        WHEN listed_at IS NULL THEN 'no_fixture'
        WHEN reason IS NOT NULL THEN reason
        WHEN fetched_at IS NULL THEN 'no_lines'
        WHEN NOT has_players THEN 'no_players'
        WHEN NOT has_totals THEN 'bad_total'
    END"""
    return (
        latest_fixtures.join(games.box_scores(raw_df, first_line), "game_id", "full")
        .selectExpr(
            "game_id",
            "coalesce(league_id, first_line.league_id) AS league_id",
            "coalesce(season, first_line.season) AS season",
            f"{reason_sql} AS reason",
            "greatest(listed_at, fetched_at) AS last_fetched_at",
        )
        .filter("reason IS NOT NULL")
    )


def find_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Return team and player names with multiple spellings in the latest fetched lines."""
    latest_lines = filter_to_latest_fetch(
        raw_df.select(*FETCH_KEYS, "line_no", "team", "player").distinct(), raw_df
    )
    spelling_counts = (
        latest_lines.unpivot([], ["team", "player"], "kind", "raw")
        .groupBy("kind", "raw")
        .count()
    )
    return (
        spelling_counts.withColumn("name", fold_name("raw"))
        .groupBy("kind", "name")
        .agg(
            F.count_if(F.col("name") != "").alias("spellings"),
            F.sum("count").alias("lines"),
            F.min(F.struct(-F.col("count"), "raw"))["raw"].alias("usual"),
        )
        .filter("spellings >= 2")
    )


def estimate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Return each league's exact row count and approximate distinct games, teams and players."""

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    normalised_df = raw_df.withColumns(
        {"team": fold_name("team"), "player": fold_name("player")}
    )
    return normalised_df.groupBy("league_id").agg(
        F.count("*").alias("n_rows"),
        estimate_distinct(F.col("game_id")).alias("games"),
        estimate_distinct(blank_to_null(F.col("team"))).alias("teams"),
        estimate_distinct(blank_to_null(F.col("player"))).alias("players"),
    )
