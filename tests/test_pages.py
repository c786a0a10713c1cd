"""Tests for HTML scraping. All markup, valid or malformed, is synthetic."""

import time

import pytest

from boxspark.functions import markup
from boxspark.plans import ingest
from tests.builders import (
    make_box_score,
    make_calendar_page,
    make_timestamp,
    make_game_page,
    collect_sorted_rows,
    write_tables,
)


def test_extracts_cells_regardless_of_quoting_and_extra_attributes():
    page = markup.strip_hidden_markup("""
        <TD CLASS=puntos>1</TD> <td title='a > class="x"' class = 'tiros dos' nowrap>2
        <td data-class="puntos">no</td> <!-- <td class="puntos">no</td> -->
        <script>write('<td class="puntos">no</td>')</script>
        <td class="puntos extra">3</tr> <td class="puntos">cut of""")
    cells = [
        (name, markup.plain_text(content))
        for name, content in markup.classed_cells(page)
    ]
    assert cells == [("puntos", "1"), ("tiros dos", "2"), ("puntos extra", "3")]


def test_plain_text_strips_tags_then_decodes_entities_once():
    content = '\n <a title=">">PE&Ntilde;A</a> &#193;&#x27; '
    content += "&lt;b&gt; &amp;amp; R&D 1 < 2&nbsp;&#32;"
    assert markup.plain_text(content) == "PEÑA Á' <b> &amp; R&D 1 < 2\xa0"


def test_span_by_id_matches_exact_id_and_keeps_nested_spans():
    page = """<span id='team2'>no</span>
              <span lang=es id='team'>CB <span>SOL</span> B</span> no</span>"""
    assert markup.plain_text(markup.span_by_id(page, "team")) == "CB SOL B"
    assert markup.span_by_id(page, "tea") == ""


def test_table_cells_handles_omitted_end_tags_and_nested_tables():
    html = "<table><tr><td>A<td>1-2<td>B<tr><td>C<td>3-4<td>D</table>"
    assert markup.table_cells(html) == [["A", "1-2", "B", "C", "3-4", "D"]]
    nested_tables = markup.table_cells(
        html.replace("B", "<table><td>B</table>") + "<table><td>E<td>cut"
    )
    texts = [list(map(markup.plain_text, cells)) for cells in nested_tables]
    assert texts == [["A", "1-2", "B", "C", "3-4", "D"], ["B"], ["E"]]


@pytest.mark.parametrize(
    "piece", ["<td ", "<table ", "<a ", "<span ", '<td class="', "<td>", "<x"]
)
@pytest.mark.parametrize("end", ["", ">"])
def test_parses_malformed_page_in_linear_time(piece, end):
    page = piece * (200_000 // len(piece)) + end
    start_time = time.process_time()
    for parse in (
        markup.classed_cells,
        markup.table_cells,
        markup.plain_text,
        markup.first_link,
    ):
        parse(markup.strip_hidden_markup(page))
    markup.span_by_id(page, "team")
    assert time.process_time() - start_time < 1


def test_game_scrape_uses_latest_parseable_page(spark, tmp_path):
    truncated_page = make_game_page(4, "a", make_box_score(), 3)
    truncated_page["html"] = truncated_page["html"][:-60]
    pages = [
        make_game_page(9, "a", make_box_score(), 0),
        make_game_page(1, "a", make_box_score(), 1),
        make_game_page(2, "a", make_box_score(pts="x"), 1),
        make_game_page(3, "a", None, 2),
        truncated_page,
        make_game_page(5, "b", make_box_score()[:2]),
        make_game_page(6, "c", None) | {"html": None},
    ]
    result_df = ingest.game_page_scrape(
        spark, write_tables(tmp_path, game_pages=pages), str(tmp_path)
    )
    assert collect_sorted_rows(
        result_df, "page_id", "line_no", "home", "team", "pts"
    ) == [
        (2, 1, True, "Owls", "x"),
        (2, 2, True, "Owls", "x"),
        (2, 3, True, "Owls", "40"),
        (2, 4, False, "Foxes", "x"),
        (2, 5, False, "Foxes", "x"),
        (2, 6, False, "Foxes", "40"),
        (5, 1, True, "Owls", "8"),
        (5, 2, True, "Owls", "8"),
    ]
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_game_pages")
    expected_reasons = [(3, "no_cells"), (4, "uneven_cells"), (6, "no_html")]
    assert collect_sorted_rows(unreadable_df, "page_id", "reason") == expected_reasons


def test_calendar_scrape_parses_cell_triples_and_counts_empty_tables_as_rounds(
    spark, tmp_path
):
    html = """<!-- <table></table> --><table></table><table><tr><th>Local</th></tr>
        <tr><td>A</td><td><a name=x></a><a href='g?p=1?p=7'>1-2</a></td><td>B &amp; C</td></tr>
        <tr><td>D</td><td></td><td>E</td></tr><tr><td>F</td><td><a href=plain>-</a></td><td></td>
        <td colspan=3>stray</td></table>"""
    pages = [
        make_calendar_page(1, 2020, [], html=html),
        make_calendar_page(
            2, 2020, [], html="<!-- <table> -->", fetched_at=make_timestamp(1)
        ),
    ]
    data_dir = write_tables(tmp_path, calendar_pages=pages)
    result_df = ingest.calendar_page_scrape(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        result_df, "round_no", "slot", "home_team", "result", "away_team", "game_code"
    ) == [
        (2, 1, "A", "1-2", "B & C", "7"),
        (2, 2, "D", "", "E", None),
        (2, 3, "F", "-", "", "plain"),
    ]
    unreadable_df = spark.read.parquet(f"{data_dir}/unreadable_calendar_pages")
    assert collect_sorted_rows(unreadable_df, "page_id", "reason") == [(2, "no_table")]
