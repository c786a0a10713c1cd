"""Live tables. Each exposes ``writer`` to consume its input streams and ``read`` to query its rows.

The caller sets the trigger and starts the writer. A table's final contents are independent of
micro-batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boxspark.columns import (
    ADDITIVE_COLUMNS,
    GAME_ORDER,
    PLAYER_STATS,
    PLAYER_SEASON_KEYS,
    TEAM_SEASON_KEYS,
)
from boxspark.operators import forms, games, lines, pages, scoring, season_files
from boxspark.operators.distribution import ensure_parallelism
from boxspark.operators.quantiles import unpivot_metrics
from boxspark.operators.rankings import recent_form
from boxspark.session import run_concurrently
from boxspark.sinks.line_store import LineStore
from boxspark.sinks.revised import RevisedTable
from boxspark.storage import materialize
from boxspark.streaming.batches import merge_sums, append_batch, for_each_batch


class LivePageLines:
    """Parsed box-score lines from the latest parseable page of each game."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.store = LineStore(
            spark, f"{folder}/lines", "game_code", ("fetched_at", "page_id")
        )

    def writer(self, game_pages: DataFrame) -> DataStreamWriter:
        return for_each_batch(game_pages, f"{self.folder}/checkpoint", self._apply)

    def read(self) -> DataFrame:
        output_cols = ("game_code", "line_no", "page_id", "home", *lines.TYPED_COLUMNS)
        return self.store.read().select(*output_cols)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scraped_df = pages.scrape_and_materialize(ensure_parallelism(batch_df))
        raw_df = pages.explode_page_lines(scraped_df.filter("reason IS NULL"))
        unreadable_df = pages.get_rejected_pages(scraped_df)
        rejected_df = lines.get_rejected_lines(raw_df)
        run_concurrently(
            scraped_df.sparkSession,
            lambda: self.store.merge(raw_df, batch_id),
            lambda: append_batch(
                unreadable_df, f"{self.folder}/unreadable_pages", batch_id
            ),
            lambda: append_batch(
                rejected_df, f"{self.folder}/rejected_lines", batch_id
            ),
        )


class LivePlayerTotals:
    """Season totals per player. A correction retracts the game's previous contribution."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.store = LineStore(spark, f"{folder}/lines")
        self.totals = RevisedTable(spark, f"{folder}/totals", PLAYER_SEASON_KEYS)

    def writer(self, box_lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(box_lines, f"{self.folder}/checkpoint", self._apply)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = lines.get_rejected_lines(batch_df)
        (before_df, after_df), _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self.store.merge(batch_df, batch_id),
            lambda: append_batch(
                rejected_df, f"{self.folder}/rejected_lines", batch_id
            ),
        )
        merge_sums(
            self.totals,
            batch_id,
            self._added(after_df, 1).union(self._added(before_df, -1)),
            "games",
        )

    @staticmethod
    def _added(lines_df: DataFrame, sign: int) -> DataFrame:
        """Return the lines' contributions to the player totals, multiplied by ``sign``.

        Games are counted from the key columns alone to avoid shuffling the stats at game level.
        """
        player_lines_df = lines_df.filter("NOT is_total")
        signed_exprs = (f"{sign}L * {name} AS {name}" for name in ADDITIVE_COLUMNS)
        deltas_df = player_lines_df.selectExpr(
            *PLAYER_SEASON_KEYS, "0 AS games", *signed_exprs
        )
        player_games_df = player_lines_df.select(
            *PLAYER_SEASON_KEYS, "game_id"
        ).distinct()
        return deltas_df.unionByName(
            player_games_df.selectExpr(*PLAYER_SEASON_KEYS, f"{sign} AS games"),
            allowMissingColumns=True,
        )


class LiveTeamGames:
    """Team games that have both a result and a box score, updated when either is corrected.

    The two streams are unioned and aggregated by game, with fixed-size state per game. Each
    micro-batch emits only the games it affected.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.sides = RevisedTable(spark, f"{folder}/team_games", ["game_id"])

    def writer(self, box_lines: DataFrame, fixtures: DataFrame) -> DataStreamWriter:
        fixture_struct = F.struct(
            "fetched_at", *fixtures.drop("game_id", "fetched_at").columns
        )
        fixture_events_df = fixtures.select("game_id", fixture_struct.alias("listing"))
        events_df = games.classify_lines(box_lines).unionByName(
            fixture_events_df, allowMissingColumns=True
        )
        state_df = events_df.groupBy("game_id").agg(
            F.max("listing").alias("listing"), *games.box_score_aggregates()
        )
        return for_each_batch(state_df, f"{self.folder}/checkpoint", self._apply)

    def read(self) -> DataFrame:
        return games.with_total_columns(self.sides.read())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = materialize(batch_df)
        games_df = state_df.withColumn(
            "listing", F.col("listing").dropFields("fetched_at")
        )
        valid_df = games.parse_results(games_df.select("*", "listing.*")).filter(
            "reason IS NULL"
        )
        self.sides.commit(
            batch_id,
            games.get_complete_game_sides(games.with_completeness(valid_df)),
            state_df,
        )


class LiveTeamForm:
    """Each team's win-loss record and last three games.

    Results are stored twice: keyed by game to look up the result a correction replaces, and keyed
    by team so that a micro-batch recomputes only the affected teams.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.by_game = RevisedTable(spark, f"{folder}/results_by_game", ["game_id"])
        self.by_team = RevisedTable(
            spark, f"{folder}/results_by_team", TEAM_SEASON_KEYS
        )
        self.form = RevisedTable(spark, f"{folder}/form", TEAM_SEASON_KEYS)

    def writer(self, fixtures: DataFrame) -> DataStreamWriter:
        return for_each_batch(fixtures, f"{self.folder}/checkpoint", self._apply)

    def read(self) -> DataFrame:
        return self.form.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(games.parse_results(batch_df))
        before_df = self.by_game.lookup(incoming_df, batch_id, like=incoming_df)
        after_df = materialize(games.get_latest_fixtures(incoming_df.union(before_df)))
        updates_df = self._sides(after_df)
        affected_df = updates_df.union(self._sides(before_df))
        unchanged_df = self.by_team.lookup(affected_df, batch_id, like=updates_df).join(
            after_df, "game_id", "anti"
        )
        team_games_df = materialize(updates_df.unionByName(unchanged_df))
        run_concurrently(
            incoming_df.sparkSession,
            lambda: self.by_game.commit(batch_id, after_df),
            lambda: self.by_team.commit(batch_id, team_games_df, affected_df),
            lambda: self.form.commit(batch_id, recent_form(team_games_df), affected_df),
        )

    @staticmethod
    def _sides(results_df: DataFrame) -> DataFrame:
        sides_df = games.explode_sides(games.filter_valid_results(results_df))
        return sides_df.select(*TEAM_SEASON_KEYS, *GAME_ORDER, "win", "diff")


class LiveSeasonMeans:
    """The unified dataset, appended to as files arrive, and the season means for the dashboard."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.sums = RevisedTable(spark, f"{folder}/season_sums", ["season", "metric"])

    def writer(self, files: DataFrame) -> DataStreamWriter:
        deduplicated_df = files.dropDuplicates(["path"])
        return for_each_batch(deduplicated_df, f"{self.folder}/checkpoint", self._apply)

    def read(self) -> DataFrame:
        return self.sums.read().selectExpr(
            "* EXCEPT (total)", "try_divide(total, n) AS mean"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            season_files.cast_lines(season_files.split_lines(batch_df))
        )
        valid_df = season_files.get_valid_rows(parsed_df)
        file_totals_df = (
            unpivot_metrics(
                valid_df.filter("season IS NOT NULL"), PLAYER_STATS, ["season", "path"]
            )
            .groupBy("season", "path", "metric")
            .agg(
                F.lit(1).alias("files"),
                F.count("*").alias("n_rows"),
                F.count("value").alias("n"),
                F.sum("value").alias("total"),
            )
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: append_batch(valid_df, f"{self.folder}/unified", batch_id),
            lambda: append_batch(
                season_files.get_bad_lines(parsed_df),
                f"{self.folder}/bad_lines",
                batch_id,
            ),
            lambda: merge_sums(
                self.sums, batch_id, file_totals_df.drop("path"), "files"
            ),
        )


class LiveAnswers:
    """One response per prediction request, plus outcome counts by day and model.

    Requests are deduplicated against the stored responses. Spark's built-in streaming deduplication
    would send every copy of a heavily duplicated request to a single task, causing skew.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.answers = RevisedTable(spark, f"{folder}/answers", ["request_id"])
        outcome_keys = ("day", "model_key", "status", "label")
        self.counts = RevisedTable(spark, f"{folder}/counts", outcome_keys)

    def writer(self, requests: DataFrame, model_store: DataFrame) -> DataStreamWriter:
        models = forms.get_models_by_display_name(model_store)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = materialize(
                ensure_parallelism(batch_df.distinct(), scan=batch_df)
            )
            existing_df = self.answers.lookup(
                incoming_df, batch_id, like=incoming_df.select("request_id")
            )
            new_requests_df = forms.validate_forms(
                incoming_df.join(existing_df, "request_id", "anti"), models
            )
            responses_df = scoring.answers(new_requests_df).select(
                *scoring.PREDICTION_COLUMNS, "submitted_at"
            )
            self._record(self.answers.commit(batch_id, responses_df), batch_id)

        return for_each_batch(requests, f"{self.folder}/checkpoint", process_batch)

    def read(self) -> DataFrame:
        return self.counts.read().selectExpr(
            "* EXCEPT (total)", "total / n AS mean_value"
        )

    def _record(self, responses_df: DataFrame, batch_id: int) -> None:
        outcomes_df = responses_df.selectExpr(
            # Use days since the Unix epoch to get the UTC date regardless of the session time zone.
            "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400))) AS day",
            "coalesce(model_key, '') AS model_key",
            "status",
            "coalesce(label, '') AS label",
            "1 AS n",
            "value AS total",
        )
        run_concurrently(
            responses_df.sparkSession,
            lambda: append_batch(
                scoring.get_rejected_requests(responses_df),
                f"{self.folder}/refused",
                batch_id,
            ),
            lambda: merge_sums(self.counts, batch_id, outcomes_df, "n"),
        )
