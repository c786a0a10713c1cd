"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxspark.llm import tree_crf
from boxspark.llm.dom import parse_page
from boxspark.llm.main_text import default_extractor, extract_main_text, train_extractor
from boxspark.llm.page_layouts import generate_pages
from boxspark.sources.literals import create_local_dataframe

LONG_SENTENCE = "The river rose through the night and by morning had reached the second step of the hall."

NEWS_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style>
<script>var end = "</p>";</script></head><body>
<div id="cookie-notice"><p>We use cookies to give you the best experience on this site.</p></div>
<header><h2>The Daily Example</h2>
<nav><ul><li><a href="/">Home<li><a href="/w">World</ul></nav></header>
<main><article><h1>Flood &amp; fury</h1><p title="a > b"><b>{LONG_SENTENCE}<br>Nobody was hurt.
<div class="ad">Buy boots today and save</div><p>See   the <a href="/map">map</a>&#x21;<p>Ok.</p>
<div hidden>unseen</div><!-- <p>old</p> --></article>
<section class="comments"><h3>3 comments</h3>
<div><p>{LONG_SENTENCE} I saw it. {LONG_SENTENCE}</p></div></section></main>
<aside><p>About us: {LONG_SENTENCE}</p></aside><form><p>Sign up</p><button>Go</button></form>
<footer>&copy; Example</footer>"""

DIV_LAYOUT_HTML = f"""<div><div><a href="/">Home</a> | <a href="/a">About</a></div>
<div><h1>Title</h1><p>{LONG_SENTENCE}</p><p>Short.</p><p>{LONG_SENTENCE} Again.</p></div>
<div>Imprint 2020</div></div>"""


def extract_texts(spark, sources, weights=None) -> list[str]:
    rows = [(i or None, None, source) for i, source in enumerate(sources)]
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    pages = pages.withColumns({"text": F.lit(1), "n_chars": F.lit("extra")})
    extracted = extract_main_text(
        pages, default_extractor() if weights is None else weights
    ).collect()
    assert [(row.page_id, row.n_chars) for row in extracted] == [
        (i or None, len(row.text)) for i, row in enumerate(extracted)
    ]
    return [row.text for row in extracted]


def test_extracts_only_article_text(spark):
    assert extract_texts(spark, [NEWS_HTML, DIV_LAYOUT_HTML]) == [
        f"Flood & fury {LONG_SENTENCE} Nobody was hurt. See the map! Ok.",
        f"Title {LONG_SENTENCE} Short. {LONG_SENTENCE} Again.",
    ]


def test_detects_boilerplate_from_compound_names_custom_tags_and_captions(spark):
    noise = f"<p>{LONG_SENTENCE} I saw it.</p>"
    boilerplate = [
        f'<div id="commentlist">{noise}{noise}</div>',
        f"<app-comments>{noise}</app-comments>",
        f'<div class="c7"><h3>Comments (2)</h3><div>{noise}</div><div>{noise}</div></div>',
        '<div class="adbox">Buy boots today</div>',
        '<ins class="adsbygoogle">Buy boots today</ins>',
        "<div><p>Advertisement</p><p>Buy boots today</p></div>",
    ]
    pages = [
        f"<article><h1>Title</h1><p>{LONG_SENTENCE}</p>{snippet}<p>{LONG_SENTENCE}</article>"
        for snippet in boilerplate
    ]
    assert extract_texts(spark, pages) == [
        f"Title {LONG_SENTENCE} {LONG_SENTENCE}"
    ] * len(pages)


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>flo<span hidden>a<span>b</span>c</span>od</p>", ["flood"]),
        ('<p>a<i style="display: none">never closed<p>b', ["a", "b"]),
        ('<p>a <span class="ad"><span>x</span> y</span> b', ["a b"]),
        ('<p>a <span class="ad">never closed<p>b', ["a", "b"]),
        ('<p>a <img hidden>b <i hidden class="x"/>c', ["a b c"]),
        ('<body class="ads" hidden>a <my-term>b</my-term> c', ["a b c"]),
    ],
)
def test_inline_element_hides_only_its_own_text(source, blocks):
    assert [text for text in parse_page(source).texts if text] == blocks


def test_handles_edge_case_pages(spark):
    empty_pages = [
        None,
        "",
        "<html><script>never ended",
        "<nav><a href=/>Home</a></nav>",
    ]
    content_pages = [
        LONG_SENTENCE,
        LONG_SENTENCE,
        "<div>" * 3000 + f"<article><p>{LONG_SENTENCE}<",
        f"<article>{f'<p>{LONG_SENTENCE}' * 5000}",
    ]
    expected = [
        LONG_SENTENCE,
        LONG_SENTENCE,
        f"{LONG_SENTENCE}<",
        " ".join([LONG_SENTENCE] * 5000),
    ]
    assert (
        extract_texts(spark, empty_pages + content_pages)
        == [""] * len(empty_pages) + expected
    )
    assert extract_texts(spark, []) == []


def test_exact_match_rate_on_held_out_layouts(spark):
    pages = generate_pages(400, seed=1)
    texts = extract_texts(spark, [source for source, _ in pages])
    assert (
        np.mean([text == " ".join(blocks) for text, (_, blocks) in zip(texts, pages)])
        > 0.93
    )


def test_extractor_learns_content_from_labelled_pages(spark):
    def make_page(page_no: int) -> str:
        return f"<article><p>{LONG_SENTENCE}</p></article><aside><p>note {page_no}</p></aside>"

    rows = [(make_page(i), [f"note  {i}", None]) for i in range(20)] + [
        (None, []),
        ("x", None),
    ]
    weights = train_extractor(
        create_local_dataframe(spark, rows, "html string, content array<string>")
    )
    assert extract_texts(spark, [make_page(77)], weights) == ["note 77"]


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4])
    forest = tree_crf.Forest(parents, np.array([0, 1, 2, 2, 1, 2]))
    features = rng.normal(size=(6, 4))
    weights = rng.normal(size=(4, 3, 3))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        parent_states = np.append(tree_crf.FRAME, states[parents[1:]])
        if (states >= parent_states).all() and (
            states[forest.is_leaf] != tree_crf.FRAME
        ).all():
            expected[range(6), states] += np.exp(
                (features * weights[:, parent_states, states].T).sum()
            )
    marginals = tree_crf.edge_marginals(weights, forest, features).sum(axis=1)
    np.testing.assert_allclose(marginals, expected / expected[0].sum(), atol=1e-9)


@pytest.mark.parametrize(
    "piece",
    [
        "<p ",
        '<p a="',
        "<!--",
        "<svg>",
        "<div></p>",
        "<",
        pytest.param("&#" + "9" * 5000, id="&#9"),
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * (200_000 // len(piece)))
    assert time.process_time() - start_time < 3
