"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

import time
from html import escape
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardlake.llm.main_text import extract_main_text, html_to_main_text

LONG, OTHER, COMMENT = (
    " ".join(generate_prose(Random(seed), 60).split()) for seed in range(3)
)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Page {i}</a>' for i in range(5)) + "</ul>"
ARTICLE = f"<h1>The title</h1><p>{LONG}</p><p>Yes.</p><h2>Part two</h2><p>{OTHER}</p><p>End.</p>"
EXPECTED = f"The title {LONG} Yes. Part two {OTHER} End."


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE,
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}</article><footer>x",
        f"<div>{COMMENT}</div><main><article>{ARTICLE}</article><div>{COMMENT}</div></main>",
        f"<div>{MENU}</div><div>Sale!</div><div>{ARTICLE}</div><div>{MENU}</div><div>© Site</div>",
        f"<div id=main><article class=comments-open>{ARTICLE}</article><div>{COMMENT}</div></div>",
        f"<div class=a>{COMMENT}</div><div class=b>{ARTICLE}</div><div class=c><p>{COMMENT}</div>",
        f"<section>{ARTICLE.replace('<h2>', '</section><section><h2>')}</section><p>© Site",
        f"<div class=a>{ARTICLE.replace('</h1>', '</h1></div><div class=b>')}</div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>© Site</table>",
        f"<body>{MENU}{ARTICLE}<div>© Site</div>",
        f"<p class=cookie-bar>{COMMENT}<div>{ARTICLE}</div><div id=commentList>{COMMENT * 9}",
        f'<article>{ARTICLE}<section class="comments"><article>{COMMENT}</article></section>',
        f"<article><h3><a href=/a>Teaser</a></h3>Read on</article><div>{ARTICLE}</div>",
        f"<body class=has-sidebar><form>{MENU}<div>{ARTICLE}</div><aside>{COMMENT}</aside></form>",
        f'<div>{ARTICLE}</div><form><p>{COMMENT}</p></form><div style="display: none">{COMMENT}',
        "<div>"
        + ARTICLE.replace("<p>Yes.</p>", "<div class=ad>Buy</div><p>Yes.<nav>Up</nav>"),
        "<article><header>" + ARTICLE.replace("</h1>", "</h1>By Me</header>"),
    ],
)
def test_extracts_article_from_each_layout(page):
    assert html_to_main_text(page) == EXPECTED


def test_short_blocks_are_classified_by_adjacent_blocks():
    between_prose = f"<div>{LONG}</div><div>Short</div><div>{OTHER}</div>"
    assert html_to_main_text(between_prose) == f"{LONG} Short {OTHER}"
    assert html_to_main_text(f"{MENU}<div>Short</div>{MENU}<div>{LONG}</div>") == LONG


def test_handles_short_or_missing_article():
    assert (
        html_to_main_text(f"{MENU}<div><p>Closed today.</p></div><div>© Site</div>")
        == "Closed today."
    )
    assert html_to_main_text(f"{MENU}<div>Buy now</div><div>© Site</div>") == ""
    assert html_to_main_text("No markup") == "No markup"


def test_long_blocks_are_classified_by_stop_word_and_link_density():
    keywords = "cheap shoes boots sandals " * 20
    assert html_to_main_text(f"<div>{keywords}</div>{MENU}<div>{LONG}</div>") == LONG
    assert (
        html_to_main_text(f"<p>{LONG}<p><a href=/x>{COMMENT}</a><p>{OTHER}")
        == f"{LONG} {OTHER}"
    )
    assert (
        html_to_main_text(f"<article><p>{keywords}<p>{keywords}</article>")
        == (keywords * 2).strip()
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", "a <b> &amp; é😀 ©"),
        ("<P>un<b>bro</b>ken<BR>line\n\t next</P>", "unbroken line next"),
        (
            'a<script>var end = "</p>";</SCRIPT >b<style>p {}</style><!-- <p>c</p> -->d',
            "abd",
        ),
        ('<p title="a > b" data-x=\'"\'>1 < 2 and 3 > 2', "1 < 2 and 3 > 2"),
        (
            "<p>a <button>Click</button><svg><title>x</title><path/>y</svg>b</i></div>c",
            "a b c",
        ),
        ("cut off <a href='", "cut off"),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
)
def test_strips_markup_and_decodes_entities(markup, text):
    assert html_to_main_text(f"<article>{markup}") == text


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]))))
def test_arbitrary_article_paragraphs_round_trip(paragraphs):
    page = f"<nav>{MENU}</nav><article>{''.join(f'<p>{escape(x)}</p>' for x in paragraphs)}"
    assert html_to_main_text(page) == " ".join(" ".join(paragraphs).split())


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<article><a href=x>y", "</b>", "<a ", '<a b="', "<!--", "<", "<b><p>x"],
)
def test_runs_in_linear_time_on_malformed_html(piece):
    start_time = time.thread_time()
    html_to_main_text(piece * 30_000)
    assert time.thread_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    expected = {
        None: "",
        "": "",
        MENU: "",
        f"<p>{LONG}" * 3_000: " ".join([LONG] * 3_000),
    }
    html_values = [*expected, *expected]
    pages = with_conflicting_columns(
        spark, pa.table({"html": html_values, "text": ["old"] * len(html_values)})
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        row | {"text": expected[row["html"]]} for row in collect_sorted_rows(pages)
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
