"""Main text of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from tessera.llm import html_text

BODY = [f"Paragraph {k} tells, at some length, what happened; it has commas, stops and many plain words." for k in range(6)]
ARTICLE = "".join(f"<p>{text}</p>" for text in BODY)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News, weather</a><li><a href='/x'>Sport</a></ul>"


def text_of(html: str) -> list[str]:
    return html_text.main_text(html).split("\n\n")


@pytest.mark.parametrize("wrapper", ["div class='layout with-sidebar'", "div id='search-results-page'", "form action='/'",
                                     "div class='sidebar'", "div class='menu content'"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_a_wrapper_named_after_something_else_keeps_its_article(wrapper, article):
    page = f"<body><{wrapper}><nav>{MENU}</nav><{article}>{ARTICLE}</{article}><div class='comments'><p>First!</p></div></div></form>"
    assert text_of(page) == BODY


def test_ids_of_headings_and_paragraphs_are_anchors():
    page = (f"<article><h1 id='share-prices'>Prices</h1>{ARTICLE}<h2 id='related-work'>Earlier work</h2><p id='notice-period'>"
            "A month.</p><p class='advert'>Buy now.</p><div id='related-work'><p>Others wrote about it, too.</p></div></article>")
    assert text_of(page) == ["Prices", *BODY, "Earlier work", "A month.", "Others wrote about it, too."]


def test_formulas_stay_in_their_sentence():
    page = (f"<article>{ARTICLE}<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></mrow>"
            "<annotation encoding='tex'>x=y^2</annotation></semantics></math> holds.</p></article>")
    assert text_of(page)[-1] == "So x=y2 holds."


def test_ratios_find_the_text_of_pages_without_an_article():
    page = (f"<body><div>{MENU}</div><h1>Headline</h1><p>The lead, in short.</p><section>{ARTICLE}</section>"
            f"<table><tr><th>Year<th>Sum<tr><td>2024<td>17</table><p>{BODY[0]}</p><div>{MENU}</div><div>{MENU}</div></body>")
    assert text_of(page) == ["Headline", "The lead, in short.", *BODY, "Year", "Sum", "2024", "17", BODY[0]]


def test_nothing_but_links_is_still_a_text():
    assert text_of("<a href='/'>one</a>") == ["one"]
    assert html_text.main_text("<body><nav>x</nav><p>y</p><p></p>") == "y"


@pytest.mark.parametrize("piece", ['<a "', "<a '", '<a href="', "<a x=' y=\"", "<", "<!--", "<p class='ad'>", "<b>", "</p"])
def test_broken_markup_takes_time_in_proportion(piece):
    def seconds(n: int) -> float:
        began = time.perf_counter()
        html_text.main_text(piece * n)
        return time.perf_counter() - began
    seconds(100)
    assert seconds(4_000) < 1


def test_extract_keeps_every_page(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "clash"), (1, "u", f"<article>{ARTICLE}</article>", "clash"), (2, None, None, None),
            (None, "v", "", ""), (3, "w", f"<p>{'very long text. ' * 50_000}</p>", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(((r.page_id, r.url, r.text) for r in html_text.extract(pages).collect()), key=repr)
    whole = "\n\n".join(BODY)
    assert got == sorted([(1, "u", whole), (1, "u", whole), (2, None, ""), (None, "v", ""), (3, "w", ("very long text. " * 50_000).strip())], key=repr)
    assert html_text.extract(pages.limit(0)).count() == 0
