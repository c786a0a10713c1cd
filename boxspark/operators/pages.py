"""Scrape stored calendar and game pages."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from boxspark.functions import markup
from boxspark.operators.ordering import keep_first
from boxspark.storage import materialize

# Maximum pages per batch. Limits the HTML and parsed cells a Python worker holds in memory.
BATCH_PAGES = 128
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

# CSS class of the td elements for each box-score column.
CELL_CLASSES = {
    "player": "nombre jugador",
    "shirt": "dorsal",
    "starter": "inicial",
    "clock": "minutos",
    "pts": "puntos",
    "t2": "tiros dos",
    "t3": "tiros tres",
    "t1": "tiros libres",
    "orb": "rebotes ofensivos",
    "drb": "rebotes defensivos",
    "ast": "asistencias",
    "stl": "recuperaciones",
    "tov": "perdidas",
    "blk": "tapones favor",
    "blkr": "tapones contra",
    "dunk": "mates",
    "pf": "faltas cometidas",
    "pfr": "faltas recibidas",
    "val": "valoracion",
}

# IDs of the spans that contain the home and away team names.
TEAM_SPAN_IDS = (
    "_ctl0_MainContentPlaceHolderMaster_equipoLocalNombre",
    "_ctl0_MainContentPlaceHolderMaster_equipoVisitanteNombre",
)

CALENDAR_KEYS = ("league_id", "season", "stage")

_CALENDAR_FIELDS = """games array<struct<
    round_no int, slot int, home_team string, result string, away_team string, game_code string>>"""
_GAME_FIELDS = "teams array<string>, cells array<array<string>>, reason string"


def get_latest_pages(pages: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the most recently fetched valid page (null ``reason``) for each key."""
    newest_first = [F.desc("fetched_at"), F.desc("page_id")]
    return keep_first(pages.where("reason IS NULL"), keys, newest_first)


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with a rejection ``reason``, dropping their content columns."""
    return pages.where("reason IS NOT NULL").drop("html", "teams", "cells")


def check_calendar_pages(pages: DataFrame) -> DataFrame:
    """Validate calendar pages, adding a rejection ``reason`` that is null for valid pages."""
    visible_html = F.regexp_replace("html", markup.HIDDEN_MARKUP_PATTERN, "")
    has_table = F.regexp_extract(visible_html, markup.TABLE_TAG, 1) == ">"
    reason = F.when(F.col("html").isNull(), "no_html").when(~has_table, "no_table")
    return pages.withColumn("reason", reason)


def extract_calendar_games(checked_pages: DataFrame) -> DataFrame:
    """Extract one row per game, played or not, from each calendar's latest valid page.

    A page has one table per round, whose cells come in triples of home team, result and away team.
    """
    latest_pages = get_latest_pages(checked_pages, CALENDAR_KEYS).select(
        *CALENDAR_KEYS, "html"
    )
    return _parse_pages(latest_pages, _parse_calendar_html, _CALENDAR_FIELDS).select(
        *CALENDAR_KEYS, F.inline("games")
    )


def scrape_game_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into ``teams``, ``cells`` (one array per box-score column) and ``reason``.

    A page is valid, with a null ``reason``, if its arrays are non-empty and equal in length. The
    HTML is dropped here, before any shuffle.
    """
    return _parse_pages(pages, _parse_game_html, _GAME_FIELDS)


def scrape_and_materialize(pages: DataFrame) -> DataFrame:
    """Materialise ``scrape_game_pages`` with a temporarily reduced Arrow batch size.

    The default of thousands of rows per batch assumes rows much smaller than an HTML page.
    """
    conf = pages.sparkSession.conf
    original_batch_size = conf.get(_ARROW_BATCH_SIZE_CONF)
    conf.set(_ARROW_BATCH_SIZE_CONF, BATCH_PAGES)
    try:
        return materialize(scrape_game_pages(pages))
    finally:
        if original_batch_size != str(BATCH_PAGES):
            conf.set(_ARROW_BATCH_SIZE_CONF, original_batch_size)


def explode_page_lines(scraped_pages: DataFrame) -> DataFrame:
    """Explode each valid page's cell arrays into raw box-score lines. Other columns pass through.

    The home side runs up to and including the first line without a player, which is its total.
    """
    passthrough_columns = [
        name
        for name in scraped_pages.columns
        if name not in ("teams", "cells", "reason")
    ]
    fields = ", ".join(
        f"cells[{index}][i] AS {name}" for index, name in enumerate(CELL_CLASSES)
    )
    lines_sql = (
        f"inline(transform(cells[0], (unused, i) -> (i + 1 AS line_no, {fields})))"
    )
    return (
        scraped_pages.withColumn("home_total", F.array_position(F.col("cells")[0], ""))
        .selectExpr(*passthrough_columns, "teams", "home_total", lines_sql)
        .withColumn("home", F.expr("home_total = 0 OR line_no <= home_total"))
        .selectExpr(
            *passthrough_columns,
            "line_no",
            "home",
            "teams[if(home, 0, 1)] AS team",
            *CELL_CLASSES,
        )
    )


def _parse_calendar_html(html: str) -> tuple:
    games = []
    for round_no, cells in enumerate(
        markup.table_cells(markup.strip_hidden_markup(html)), start=1
    ):
        for slot, game_cells in enumerate(
            zip(cells[::3], cells[1::3], cells[2::3]), start=1
        ):
            link = markup.first_link(game_cells[1])
            game_code = link and link.rpartition("?p=")[2]
            games.append(
                (round_no, slot, *map(markup.plain_text, game_cells), game_code)
            )
    return (games,)


def _parse_game_html(html: str | None) -> tuple:
    if html is None:
        return None, None, "no_html"
    page = markup.strip_hidden_markup(html)
    cells = {css_class: [] for css_class in CELL_CLASSES.values()}
    for css_class, content in markup.classed_cells(page):
        if css_class in cells:
            cells[css_class].append(markup.plain_text(content))
    lengths = set(map(len, cells.values()))
    if len(lengths) > 1 or lengths == {0}:
        return None, None, "uneven_cells" if len(lengths) > 1 else "no_cells"
    teams = [
        markup.plain_text(markup.span_by_id(page, span_id)) for span_id in TEAM_SPAN_IDS
    ]
    return teams, list(cells.values()), None


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_PAGES):
            yield batch.slice(start, BATCH_PAGES)


def _parse_pages(
    pages: DataFrame, parser: Callable[[str], tuple], schema_ddl: str
) -> DataFrame:
    """Apply ``parser`` to each page, replacing ``html`` with the columns in ``schema_ddl``."""
    parsed_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parsed = pa.array(
                [parser(html.as_py()) for html in batch["html"]], arrow_type
            )
            passthrough = batch.drop_columns("html")
            yield pa.record_batch(
                passthrough.columns + parsed.flatten(),
                passthrough.schema.names + parsed_schema.names,
            )

    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, *parsed_schema])
    )
