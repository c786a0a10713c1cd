"""The columns, headers and row order of every report file."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from boxspark.columns import (
    BOX_SCORE_STATS,
    GAME_ORDER,
    PLAYER_STATS,
    PROFILE_FEATURES,
    RANKED_STATS,
    TEAM_STATS,
)
from boxspark.functions import labels
from boxspark.functions.labels import HEADERS, TEAM_HEADERS, Label
from boxspark.functions.numeric import format_two_decimals
from boxspark.functions.selecting import with_codegen_barrier
from boxspark.operators.segments import PLAYER_SEGMENTS, translated_segment


@dataclass(frozen=True)
class Layout:
    columns: tuple[str, ...]
    order: tuple[str, ...] = ()
    separator: str = ";"
    # Headers other than the usual ones, and SQL for columns that are worded at the last moment.
    headers: dict[str, Label] = field(default_factory=dict)
    wording: dict[str, str] = field(default_factory=dict)
    rounded: bool = True

    def header(self, column: str, lang: str) -> str:
        return (HEADERS | self.headers)[column].text(lang)

    def led_by(self, key: str) -> "Layout":
        """This layout with the rows of each ``key`` kept together."""
        return replace(self, order=(key, *self.order))

    def render(
        self,
        rows: DataFrame,
        lang: str,
        folders: tuple[str, ...] = (),
        in_place: bool = False,
    ) -> DataFrame:
        """The rows as they are printed, ordered within ``folders``, and then those columns.

        Where no folder's rows lie in more than one partition, they can be sorted ``in_place``.
        """
        worded = rows.withColumn("lang", F.lit(lang)).withColumns(
            {name: F.expr(sql) for name, sql in self.wording.items()}
        )
        sort = worded.sortWithinPartitions if in_place else worded.orderBy
        ordered = sort(*folders, *self.order) if self.order else worded
        shown = {name: name for name in self.columns}
        if figures := self._figures(rows):
            # As text at once: packing a wide decimal into a row costs more than printing it.
            shown |= {name: f"string({format_two_decimals(name)})" for name in figures}
            shown[figures[0]] = with_codegen_barrier(shown[figures[0]])
        headed = (
            f"{value} AS `{self.header(name, lang)}`" for name, value in shown.items()
        )
        return ordered.selectExpr(*headed, *folders)

    def stored_schema(
        self, rows: DataFrame, lang: str, folders: tuple[str, ...]
    ) -> StructType:
        """The columns of ``render`` as they are read again, with the rounded figures as numbers."""
        number = (
            rows.sparkSession.range(0)
            .selectExpr(format_two_decimals("id"))
            .schema[0]
            .dataType
        )
        figures = self._figures(rows)
        printed = self.render(rows, lang, folders).schema
        return StructType(
            [
                StructField(column.name, number) if name in figures else column
                for name, column in zip((*self.columns, *folders), printed)
            ]
        )

    def _figures(self, rows: DataFrame) -> list[str]:
        """The columns that are printed with two decimals."""
        doubles = [
            name
            for name, kind in rows.dtypes
            if kind == "double" and name in self.columns
        ]
        return doubles if self.rounded else []


_OUTCOME = ("home_team", "away_team", "win", "diff")
_PERIODS = {"round_label": labels.ROUND, "phase_label": labels.ROUND}
_RANKING_HEADERS = {
    f"{stat}_{part}": Label(
        *(f"{name} {word}" for name, word in zip(HEADERS[stat], words))
    )
    for stat in RANKED_STATS
    for part, words in (
        ("player", labels.RANKED_PLAYER),
        ("value", labels.RANKED_VALUE),
    )
}

PLAYER_REPORT = Layout(("player", "team", *PLAYER_STATS), ("player", "team"))
TEAM_REPORT = Layout(
    ("team", "segment", *TEAM_STATS),
    ("team", "side"),
    headers=TEAM_HEADERS,
    wording={"segment": labels.label_for_side(labels.CONDITIONS["all"].sql)},
)
RANKINGS = Layout(tuple(_RANKING_HEADERS), ("place",), headers=_RANKING_HEADERS)
ROUND_LOG = Layout(
    ("player", "round_label", "team", *BOX_SCORE_STATS, *_OUTCOME, "starter"),
    ("player", *GAME_ORDER, "team"),
    headers=_PERIODS | {"win": Label("Resultado", "Result")},
)
TEAM_ROUND_LOG = Layout(
    ("team", "round_label", "segment", *BOX_SCORE_STATS, *_OUTCOME),
    ("team", *GAME_ORDER, "side"),
    headers=TEAM_HEADERS | _PERIODS,
    wording={"segment": labels.label_for_side(HEADERS["team"].sql)},
)

SCOUT_PLAYERS = Layout(
    ("request_id", "team", "player", "segment", *PLAYER_STATS),
    ("team", "player", "segment"),
    separator=",",
    wording={"segment": translated_segment(PLAYER_SEGMENTS)},
)
SCOUT_TEAM = Layout(
    ("request_id", "team", "segment", *TEAM_STATS),
    ("team", "side", "segment"),
    separator=",",
    headers=TEAM_HEADERS,
)
SCOUT_RANKINGS = Layout(
    ("request_id", "team", "place", *_RANKING_HEADERS),
    ("team", "place"),
    separator=",",
    headers=_RANKING_HEADERS,
)
SCOUT_PHASES = Layout(
    ("request_id", "team", "player", "phase_label", *PLAYER_STATS),
    ("team", "player", "phase"),
    separator=",",
    headers=_PERIODS,
)
SCOUT_TEAM_PHASES = Layout(
    ("request_id", "team", "segment", *TEAM_STATS),
    ("team", "phase", "side"),
    separator=",",
    headers=TEAM_HEADERS,
    wording={"segment": labels.label_for_side("phase_label")},
)
SCOUT_GAMES = Layout(
    (
        "request_id",
        "team",
        "player",
        "round_label",
        *PLAYER_STATS,
        *_OUTCOME,
        "starter",
    ),
    ("team", "player", "game_no"),
    separator=",",
    headers=_PERIODS,
)
SCOUT_TEAM_GAMES = Layout(
    ("request_id", "team", "segment", *TEAM_STATS, *_OUTCOME),
    ("team", "game_no", "side"),
    separator=",",
    headers=TEAM_HEADERS,
    wording={"segment": labels.label_for_side("round_label")},
)

_DATASET = ("player", "season", "team", *PLAYER_STATS)
UNIFIED_FROM_PAGES = Layout((*_DATASET, "league_id"), ("league_id", "player", "team"))
UNIFIED_FROM_FILES = Layout((*_DATASET, "path", "line_no"), rounded=False)
CLUSTERED_DATASET = Layout(
    (*_DATASET, "cluster_label", "league_id", "row_id"), rounded=False
)
TEST_SET = Layout(
    ("row_index", "player", "team", *PROFILE_FEATURES, "path"),
    ("row_index",),
    headers={
        "orb": Label("Reb_Ofensivos", "OREB"),
        "drb": Label("Reb_Defensivos", "DREB"),
    },
    rounded=False,
)
