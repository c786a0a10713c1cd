"""Ingest stored pages and scraped text into typed tables of lines, results and games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import ADDITIVE_COLUMNS
from boxspark.operators import games, lines, pages
from boxspark.operators.distribution import ensure_parallelism
from boxspark.plans.archive import Archive
from boxspark.session import run_concurrently
from boxspark.sinks.line_store import LineStore
from boxspark.sinks.tables import write_table
from boxspark.sources.replay import BATCHES, split_into_batches
from boxspark.sources.tables import RAW_CELLS, read_table
from boxspark.storage import materialize, resolve_output_folder

_GAME_CONTEXT = tuple(
    "opp league_id season stage round_no game_no home diff win".split()
)


def calendar_page_scrape(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract the games of every round from stored calendar pages.

    Writes ``calendar_games``, and ``unreadable_calendar_pages`` with a rejection reason per page.
    """
    out = resolve_output_folder(spark, out)
    checked_df = pages.check_calendar_pages(
        read_table(spark, data_dir, "calendar_pages")
    )
    return run_concurrently(
        spark,
        lambda: write_table(
            pages.extract_calendar_games(checked_df), f"{out}/calendar_games"
        ),
        lambda: write_table(
            pages.get_rejected_pages(checked_df), f"{out}/unreadable_calendar_pages"
        ),
    )[0]


def game_page_scrape(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract both teams' raw box-score lines from each game's latest readable page.

    Writes ``scraped_lines``, and ``unreadable_game_pages`` with a rejection reason per page.
    """
    out = resolve_output_folder(spark, out)
    game_pages_df = ensure_parallelism(read_table(spark, data_dir, "game_pages"))
    scraped_df = pages.scrape_and_materialize(game_pages_df)
    raw_lines_df = pages.explode_page_lines(
        pages.get_latest_pages(scraped_df, ("game_code",))
    ).select("game_code", "line_no", "page_id", "home", "team", *RAW_CELLS)
    return run_concurrently(
        spark,
        lambda: write_table(raw_lines_df, f"{out}/scraped_lines"),
        lambda: write_table(
            pages.get_rejected_pages(scraped_df), f"{out}/unreadable_game_pages"
        ),
    )[0]


def box_line_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate and cast the lines of each game's latest fetch.

    Writes ``typed_lines`` partitioned by season, and ``rejected_lines`` with their raw cells.
    """
    out = resolve_output_folder(spark, out)
    current_df, rejected_df = lines.split_current_and_rejected(
        read_table(spark, data_dir, "box_lines")
    )
    valid_df = current_df.select(
        "game_id", "line_no", "league_id", "season", "home", *lines.TYPED_COLUMNS
    )
    return run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{out}/typed_lines", ["season"]),
        lambda: write_table(rejected_df, f"{out}/rejected_lines"),
    )[0]


def box_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid cell in the current box scores, so that no data is dropped silently."""
    return lines.find_invalid_cells(read_table(spark, data_dir, "box_lines"))


def box_line_upsert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    deliveries: int = BATCHES,
) -> DataFrame:
    """Upsert scraped lines into ``current_lines`` in batches and return a summary per game.

    Corrected, late and duplicate lines may arrive in any order, and an interrupted run can be restarted.
    """
    store = LineStore(spark, f"{resolve_output_folder(spark, out)}/current_lines")
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "box_lines"), deliveries
    ):
        store.merge(batch_df)
    return (
        store.read()
        .groupBy(*lines.FETCH_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(NOT is_total) AS player_lines"),
            F.expr("sum(if(home AND NOT is_total, pts, 0)) AS home_pts"),
            F.expr("sum(if(NOT home AND NOT is_total, pts, 0)) AS away_pts"),
        )
    )


def game_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the fetched fixtures to one row per played game, with its score.

    Writes ``game_results``, and ``dropped_games`` with a rejection reason per game.
    """
    out = resolve_output_folder(spark, out)
    latest_df = games.get_latest_fixtures(read_table(spark, data_dir, "fixtures"))
    parsed_df = materialize(games.parse_results(latest_df))
    dropped_df = parsed_df.filter("reason IS NOT NULL").drop("home_pts", "away_pts")
    return run_concurrently(
        spark,
        lambda: write_table(
            games.filter_valid_results(parsed_df), f"{out}/game_results"
        ),
        lambda: write_table(dropped_df, f"{out}/dropped_games"),
    )[0]


def team_games(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one row per team and valid game, with team and opponent totals, partitioned by season."""
    team_games_df = Archive.read(spark, data_dir).settled().numbered_games()
    output_df = games.with_total_columns(team_games_df).select(
        "game_id",
        "team",
        *_GAME_CONTEXT,
        *ADDITIVE_COLUMNS,
        *(f"opp_{name}" for name in ADDITIVE_COLUMNS),
    )
    return write_table(
        output_df, f"{resolve_output_folder(spark, out)}/team_games", ["season"]
    )


def player_games(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each listed player's stats and game context for every valid game, partitioned by season."""
    archive = Archive.read(spark, data_dir).settled()
    output_df = archive.player_games(archive.numbered_games()).select(
        "game_id", "team", "player", *_GAME_CONTEXT, "starter", *ADDITIVE_COLUMNS
    )
    return write_table(
        output_df, f"{resolve_output_folder(spark, out)}/player_games", ["season"]
    )
