"""Main-text extraction. All pages are made up for the tests."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm import plain_pages
from tests.llm.samples import assert_columns_preserved, with_clashing_columns
from tests.support import get_executed_plan
from threatlens.llm import main_text as extraction
from threatlens.llm.html_tree import parse
from threatlens.llm.main_text import composite_density, extract_main_text, main_text

FIRST, SECOND, OTHER = (
    f"{word} sentence of some length. " * 8 + "End." for word in "ABX"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "unmarked": f"<div>{LINKS_HTML}</div><div>Buy now.</div><div>{ARTICLE_HTML}</div>"
    "<div>All rights reserved. <a href='/t'>Terms</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Made by us</table>",
    "long_comments": f"<article>{ARTICLE_HTML}</article><div id='readerComments'>"
    + f"<article><p>{OTHER}</p></article>" * 20,
    "unmarked_comments": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><a href='/u'>Reader</a><p>{OTHER}</p><a href='#r'>Reply</a></div>" * 20,
    "comments_after_article": f"<article>{ARTICLE_HTML}</article><section>"
    + f"<p>{OTHER}</p>" * 20,
    "furniture_inside": f"<article>{ARTICLE_HTML}<div class='ad-slot'>{OTHER}</div>{LINKS_HTML}<form>Mail"
    "<input></form><p hidden>x</p><p style='display: none'>x</p></article>",
    "wrapped": f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div>",
    "notice_first": f"<div role=dialog><p>{OTHER * 5}</p><p>{OTHER}</p></div><div>{ARTICLE_HTML}</div>",
    "headline_apart": f"<div>{LINKS_HTML}</div><div><div><h1>Title</h1></div><div>{ARTICLE_HTML[14:]}</div>",
    "sections": f"<div>{LINKS_HTML}</div><div><h1>Title</h1><section><p>{FIRST}</p></section>"
    f"<section><p>Short.</p></section><section><p>{SECOND}</p></section></div>",
    "line_breaks": f"<div>{LINKS_HTML}</div><div><b>Title</b><br>{FIRST}<br><br>Short.<BR/>{SECOND}",
    "bare": f"<title>Tab</title>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[name]}") == EXPECTED_TEXT


PARAGRAPHS = [
    f"Paragraph {number} has a sentence. " * 7 + "End." for number in range(8)
]
HALF, OTHER_HALF = (
    "".join(f"<p>{text}</p>" for text in PARAGRAPHS[n : n + 4]) for n in (0, 4)
)
BODY = HALF + OTHER_HALF

MISLEADING_LAYOUTS = {
    "topic_class": f"<article class='post category-social-media'><h2>Title</h2>{BODY}</article>",
    "unlucky_class": f"<div class='promo-page'><h2>Title</h2>{BODY}</div>",
    "form_around_all": f"<form id=page><div>{LINKS_HTML}</div><div><h2>Title</h2>{BODY}</div></form>",
    "layout_class": f"<h1>Title</h1><div class='content has-sidebar'>{BODY}</div>",
    "unlucky_body_class": f"<h1>Title</h1><div class='sidebar-left'>{BODY}</div>",
    "chapter_ids": f"<article><h1>Title</h1><section id='related-work'>{HALF}</section>"
    f"<section id='discussion'>{OTHER_HALF}</section></article>",
    "body_beside_article": "<article><h1>Title</h1>"
    + BODY.replace("</p>", "</p></article><div>", 1),
    "live_blog": "<article><h1>Title</h1>"
    + "".join(f"<article><p>{text}</p></article>" for text in PARAGRAPHS),
    "links_inside": f"<article><h1><a href='/'>Title</a></h1>{HALF}"
    f"<p><a href='/x'>Buy it now</a></p>{OTHER_HALF}"
    "<div><a href='/1'>Previous post</a></div><a href='/3'>Next post</a></article>",
    "two_columns": f"<div><h1>Title</h1>{HALF}</div><div>{LINKS_HTML}</div><div>{OTHER_HALF}</div>",
}


@pytest.mark.parametrize(
    "menu", ["", f"<nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>"], ids=len
)
@pytest.mark.parametrize("name", MISLEADING_LAYOUTS)
def test_misleading_markup_does_not_drop_text(name, menu):
    assert main_text(menu + MISLEADING_LAYOUTS[name]).split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


def test_extraction_matches_reference_on_random_pages():
    rng = random.Random(0)
    pages = [plain_pages.generate_random_page(rng) for _ in range(500)]
    expected = list(map(plain_pages.chosen_words, pages))
    assert [main_text(plain_pages.html(page)).split() for page in pages] == expected
    extracted_ratios = [
        len(words) / len(plain_pages.words(page))
        for page, words in zip(pages, expected)
    ]
    assert sum(0 < ratio < 1 for ratio in extracted_ratios) > 400


def test_selects_content_by_density_not_block_count(monkeypatch):
    prices = "<div>" + "<div><b>Item</b> <i>9</i></div>" * 12 + "</div>"
    page = f"<div>{LINKS_HTML}</div>{prices}<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    assert main_text(page) == f"{FIRST}\n{SECOND}"
    monkeypatch.setattr(extraction, "composite_density", lambda node, body: 1.0)
    assert FIRST not in main_text(page)


def test_density_sum_ties_resolve_to_first_node():
    def make_section(note):
        return f"<div><div>{note}</div><div><p>{FIRST}</p><p>{SECOND}</p></div></div>"

    lines = main_text(
        make_section("beside the core") + make_section("joins whole")
    ).split("\n")
    assert lines == [FIRST, SECOND, "joins whole", FIRST, SECOND]


@pytest.mark.parametrize("story", ["", "a", "Two words"])
def test_ads_are_excluded_when_article_is_short_or_empty(story):
    article = f"<article><h1>{story}</h1><p><b>{story}<br></article>"
    page = f"<nav>{LINKS_HTML}</nav><div class=ad>{OTHER[:90]}</div>{article}<footer>{OTHER}</footer>"
    assert main_text(page) == f"{story}\n{story}".strip()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\tb&nbsp;&amp;lt; &#x1F600;&eacute;&am </p>", "a b &lt; 😀é&am"),
        ("<p>in<b>li</b>ne <a href='a>b'>link</a>, 1 < 2</p>", "inline link, 1 < 2"),
        ("<p><b>one<p>two</b></i></div><ul><li>three<li>four", "one\ntwo\nthree\nfour"),
        (
            '<SCRIPT>x = "</p><p>no"</script ><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        ("<p>cut <a href='unfinished", "cut"),
        ("<p>kept<!-- never closed <p>no", "kept"),
        ("just text", "just text"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (f"<nav>{LINKS_HTML}</nav><script>never closed", ""),
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert main_text(html) == text


def test_composite_density_matches_published_formula():
    body, div, *_ = parse(
        "<div><p>" + "x" * 90 + "<a>" + "y" * 10 + "</a></div><a>" + "z" * 20
    )
    log_base = math.log(100 / 90 * 10 + 30 / 120 * 100 + math.e)
    assert composite_density(div, body) == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )


def test_parses_long_nested_and_adversarial_pages_without_truncation():
    assert main_text("<p>word</p>" * 50_000) == "\n".join(["word"] * 50_000)
    assert main_text("<div><b>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert main_text("text" + "<a b='" * 20_000) == "text"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <table> <h1> <article> <main> <nav> <b>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), "<", "<!--", "<script>", " ", "word", FIRST]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_invalid_utf8_bytes_are_replaced(spark):
    payload_df = make_df(spark, "payload binary", [(b"<p>caf\xe9 au lait",)])
    assert extract_main_text(payload_df, html="payload").collect() == [
        ("caf\ufffd au lait",)
    ]


def test_extracts_text_for_every_row_without_shuffle(spark):
    records = [
        (1, ARTICLE_HTML, "old"),
        (1, ARTICLE_HTML, None),
        (None, None, None),
        (2, "", None),
    ]
    pages = with_clashing_columns(
        make_df(spark, "page_id long, html string, text string", records)
    )
    result = extract_main_text(pages)
    rows = result.collect()
    assert [(row.page_id, row.text) for row in rows] == [(1, EXPECTED_TEXT)] * 2 + [
        (None, ""),
        (2, ""),
    ]
    assert_columns_preserved(result, rows)
    assert "Exchange" not in get_executed_plan(result)
    assert extract_main_text(pages.limit(0)).collect() == []
