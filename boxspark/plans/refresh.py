"""Incremental refresh of the stored player report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import LEAGUE_SEASON_KEYS, PLAYER_SEASON_KEYS
from boxspark.operators import games, reports
from boxspark.operators.distribution import broadcast_if_small, get_distinct_keys
from boxspark.operators.lines import FETCH_KEYS
from boxspark.plans.archive import Archive
from boxspark.sinks.revised import RevisedTable
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder


def league_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    settled_days: int = 180,
) -> DataFrame:
    """Refresh the stored player report, rewriting only the league seasons that changed.

    The initial load uses rows fetched at least ``settled_days`` days before the latest box score
    fetch. ``applied_inputs`` stores a fingerprint of each league season's input rows, so
    late-arriving data is detected regardless of its fetch time. ``rewritten`` flags rows in the
    league seasons replaced by the latest refresh.
    """
    out = resolve_output_folder(spark, out)
    source_dfs = [
        read_table(spark, data_dir, name) for name in ("box_lines", "fixtures")
    ]
    report_table = RevisedTable(spark, f"{out}/stored_report", LEAGUE_SEASON_KEYS)

    def get_fingerprint_path(revision: int) -> str:
        return f"{out}/applied_inputs/revision={revision}"

    if not report_table.revisions():
        # Use epoch microseconds so the cutoff is independent of the time zone.
        latest_fetch_micros = (
            source_dfs[0].agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
        )
        cutoff_micros = latest_fetch_micros - timedelta(days=settled_days) // timedelta(
            microseconds=1
        )
        is_within_cutoff = F.col("fetched_at") <= F.timestamp_micros(
            F.lit(cutoff_micros)
        )
        box_lines_df, fixtures_df = (df.filter(is_within_cutoff) for df in source_dfs)
        write_table(
            _compute_fingerprints(box_lines_df, fixtures_df), get_fingerprint_path(0)
        )
        report_table.commit(
            0, _build_report(Archive(box_lines_df, games.get_game_results(fixtures_df)))
        )

    (box_lines_df, fixtures_df), revision = source_dfs, report_table.next_revision()
    current_df = write_table(
        _compute_fingerprints(box_lines_df, fixtures_df), get_fingerprint_path(revision)
    )
    previous_df = spark.read.schema(current_df.schema).parquet(
        get_fingerprint_path(revision - 1)
    )
    diff_df = (
        current_df.union(previous_df)
        .groupBy(*current_df.columns)
        .count()
        .filter("count = 1")
    )
    changed_seasons_df = materialize(diff_df.select(*LEAGUE_SEASON_KEYS).distinct())
    if not changed_seasons_df.isEmpty():
        changed_archive = Archive(
            box_lines_df, _get_season_results(changed_seasons_df, fixtures_df)
        ).narrowed()
        report_table.commit(
            revision, _build_report(changed_archive), changed_seasons_df
        )

    is_rewritten = F.col("revised_in") == max(report_table.revisions()[-1], 1)
    return report_table.read(with_revision=True).select(
        *PLAYER_SEASON_KEYS,
        "games",
        "minutes",
        "pts",
        "val",
        "net",
        is_rewritten.alias("rewritten"),
    )


def _compute_fingerprints(box_lines_df: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Sum the row key hashes per league season, across all games ever listed under it."""
    keys_df = box_lines_df.select(*FETCH_KEYS, "line_no").unionByName(
        fixtures.select(*FETCH_KEYS), True
    )
    row_hash = F.xxhash64(*keys_df.columns).cast("decimal(19, 0)")
    game_hashes_df = keys_df.groupBy("game_id").agg(
        F.sum(row_hash).alias("fingerprint")
    )
    season_games_df = (
        fixtures.select("game_id", *LEAGUE_SEASON_KEYS)
        .distinct()
        .join(game_hashes_df, "game_id")
    )
    return season_games_df.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.sum("fingerprint").alias("fingerprint")
    )


def _get_season_results(seasons: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return results for the games currently in the given league seasons.

    Games can move between league seasons, so every fetch of a game is considered.
    """
    seasons = broadcast_if_small(seasons)
    candidate_ids_df = get_distinct_keys(
        fixtures.join(seasons, seasons.columns, "semi"), ["game_id"]
    )
    results_df = games.get_game_results(
        fixtures.join(candidate_ids_df, "game_id", "semi")
    )
    return results_df.join(seasons, seasons.columns, "semi")


def _build_report(archive: Archive) -> DataFrame:
    return reports.player_report(archive.player_games(), PLAYER_SEASON_KEYS)
