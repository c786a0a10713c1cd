"""Jobs that backfill the live tables by replaying historical data as a stream.

A rerun with the same ``out`` resumes after the last completed micro-batch and ingests rows added to
the source tables since then. To ingest a directory continuously, pass
``sources.replay.read_stream`` to the table's ``writer`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from boxspark.sources.replay import BATCHES, replay_table
from boxspark.sources.tables import read_table
from boxspark.storage import resolve_output_folder
from boxspark.streaming import live
from boxspark.streaming.batches import run_available_now


def stream_game_pages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Parse incoming game pages into typed rows and maintain a live table of current box lines."""
    table = live.LivePageLines(
        spark, f"{resolve_output_folder(spark, out)}/live_page_lines"
    )
    run_available_now(
        table.writer(replay_table(spark, data_dir, "game_pages", table.folder, batches))
    )
    return table.read()


def stream_player_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain running season totals per player, retracting values superseded by corrections."""
    table = live.LivePlayerTotals(
        spark, f"{resolve_output_folder(spark, out)}/live_player_totals"
    )
    run_available_now(
        table.writer(replay_table(spark, data_dir, "box_lines", table.folder, batches))
    )
    return table.read()


def stream_team_games(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit each game once both its result and box score have arrived, and apply later updates."""
    table = live.LiveTeamGames(
        spark, f"{resolve_output_folder(spark, out)}/live_team_games"
    )
    box_lines_df = replay_table(spark, data_dir, "box_lines", table.folder, batches)
    fixtures_df = replay_table(spark, data_dir, "fixtures", table.folder, batches)
    run_available_now(table.writer(box_lines_df, fixtures_df))
    return table.read().select(
        "game_id",
        "team",
        "opp",
        "league_id",
        "season",
        "home",
        "diff",
        "win",
        "pts",
        "opp_pts",
        "val",
        "opp_val",
    )


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each team's win-loss record and last three games from the results stream."""
    table = live.LiveTeamForm(
        spark, f"{resolve_output_folder(spark, out)}/live_team_form"
    )
    run_available_now(
        table.writer(replay_table(spark, data_dir, "fixtures", table.folder, batches))
    )
    return table.read()


def stream_season_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest incoming season files into the unified dataset and update the season means."""
    table = live.LiveSeasonMeans(
        spark, f"{resolve_output_folder(spark, out)}/live_season_means"
    )
    run_available_now(
        table.writer(
            replay_table(spark, data_dir, "season_files", table.folder, batches)
        )
    )
    return table.read()


def stream_form_scoring(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Score incoming prediction requests and count the outcomes per day and model."""
    table = live.LiveAnswers(spark, f"{resolve_output_folder(spark, out)}/live_answers")
    requests_df = replay_table(spark, data_dir, "score_requests", table.folder, batches)
    run_available_now(
        table.writer(requests_df, read_table(spark, data_dir, "model_store"))
    )
    return table.read()
