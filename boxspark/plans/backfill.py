"""End-to-end pipelines from stored pages to the reports and the unified dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxspark.columns import LEAGUE_SEASON_KEYS, PLAYER_STATS, PLAYER_SEASON_KEYS
from boxspark.functions.labels import SPANISH
from boxspark.operators import reports
from boxspark.operators.distribution import broadcast_if_small
from boxspark.operators.totals import union_and_sum
from boxspark.plans.archive import in_leagues_and_seasons
from boxspark.plans.league_files import LeagueReports
from boxspark.plans.page_archive import (
    PageArchive,
    listed_games,
    read_calendars,
    set_aside_calendars,
    unreadable_strays,
)
from boxspark.plans.progress import WAVES, Ledger
from boxspark.session import run_concurrently
from boxspark.sinks import layouts
from boxspark.sinks.csv_files import write_csv
from boxspark.sinks.tables import write_table
from boxspark.sources.tables import read_table
from boxspark.storage import materialize, resolve_output_folder, write_once


def season_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    leagues: list[int] | None = None,
    seasons: list[int] | None = None,
    first_round: int | None = None,
    last_round: int | None = None,
    lang: str = SPANISH,
    min_games: int | None = None,
    waves: int = WAVES,
    redo: bool = False,
) -> DataFrame:
    """Run the main pipeline: build each league season's four report files from stored pages.

    Seasons are processed in batches (``waves``), and ``finished_seasons`` tracks those whose files
    are complete. A rerun with the same ``out`` skips them unless ``redo`` is set, e.g. after a new
    fetch. Unreadable pages are quarantined and accumulate across runs. Returns the completed
    entries for the selected leagues and seasons, with each report's row count.
    """
    out, selection_filter = resolve_output_folder(spark, out), in_leagues_and_seasons(
        leagues, seasons
    )
    round_bounds = {"first_round": first_round, "last_round": last_round}
    ledger_path = f"{out}/finished_seasons"
    ledger = Ledger(
        spark,
        ledger_path,
        LEAGUE_SEASON_KEYS,
        lang=lang,
        min_games=min_games,
        **round_bounds,
    )
    if redo:
        ledger.reopen(selection_filter)

    calendars = read_calendars(spark, data_dir).filter(selection_filter)
    game_pages = read_table(spark, data_dir, "game_pages")
    pending_calendars = ledger.unfinished(calendars)
    round_filter = reports.within_rounds(F.lit(first_round), F.lit(last_round))

    def quarantine_unmatched_pages(path: str) -> None:
        planned_games = materialize(
            _get_planned_games(spark, data_dir, calendars).filter(round_filter)
        )
        write_table(unreadable_strays(game_pages, planned_games), path)

    def quarantine_unreadable_pages() -> None:
        set_aside_calendars(pending_calendars, out)
        # Pages that match no season are checked only on the first attempt of a full backfill.
        if not (leagues or seasons):
            write_once(
                spark,
                f"{out}/unreadable_game_pages/wave=-1",
                quarantine_unmatched_pages,
            )

    pending_games, _ = run_concurrently(
        spark,
        lambda: materialize(
            _get_planned_games(spark, data_dir, pending_calendars).filter(round_filter)
        ),
        quarantine_unreadable_pages,
    )
    for batch in ledger.waves(pending_games, waves):
        archive = PageArchive(batch, game_pages, out, ledger.next_wave()).whole()
        team_games = materialize(archive.team_games())
        player_games = materialize(archive.player_games(team_games))
        league_reports = LeagueReports(
            team_games,
            player_games.withColumn("min_games", F.lit(min_games).cast("int")),
        )
        league_reports.write(out, lang, batch.select(*LEAGUE_SEASON_KEYS).distinct())
        summary = union_and_sum(
            {"listed": (batch, "1"), **league_reports.tallies(out, lang, batch)},
            LEAGUE_SEASON_KEYS,
        )
        ledger.enter(summary.filter("listed > 0"))
    return ledger.read().filter(selection_filter).drop("wave")


def pages_to_unified_dataset(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    seasons: list[int] | None = None,
) -> DataFrame:
    """Build the unified player-season dataset for the models and dashboard from stored pages.

    Writes the ``unified`` table and the ``unified_csv`` export, both partitioned by season. If
    ``seasons`` is given, only those partitions are computed and overwritten.
    """
    out = resolve_output_folder(spark, out)
    calendars = read_calendars(spark, data_dir).filter(
        in_leagues_and_seasons(None, seasons)
    )
    planned_games = materialize(_get_planned_games(spark, data_dir, calendars))
    archive = PageArchive(
        planned_games, read_table(spark, data_dir, "game_pages")
    ).whole()
    report = reports.player_report(archive.player_games(), PLAYER_SEASON_KEYS)
    dataset = materialize(
        report.select("player", "season", "league_id", "team", *PLAYER_STATS)
    )

    table_path = f"{out}/unified"
    csv_path = f"{out}/unified_csv"
    layout = layouts.UNIFIED_FROM_PAGES
    if not seasons:
        return run_concurrently(
            spark,
            lambda: write_table(dataset, table_path, ["season"]),
            lambda: write_csv(dataset, csv_path, layout, folders=("season",)),
        )[0]
    # Overwrite each partition explicitly, so a season with no remaining games is also cleared.
    for season in seasons:
        season_rows = dataset.filter(F.col("season") == season)
        write_table(season_rows.drop("season"), f"{table_path}/season={season}")
        write_csv(season_rows, f"{csv_path}/season={season}", layout)
    return (
        spark.read.schema(dataset.schema).parquet(table_path).select(*dataset.columns)
    )


def _get_planned_games(
    spark: SparkSession, data_dir: str, calendars: DataFrame
) -> DataFrame:
    """Return the calendar games that fall within their season's planned rounds."""
    season_rounds = broadcast_if_small(read_table(spark, data_dir, "season_rounds"))
    return (
        listed_games(calendars)
        .join(season_rounds, "season")
        .filter("round_no <= rounds")
    )
