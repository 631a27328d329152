"""Main text of awkward pages: broken markup, none that names its article, long blocks."""

from __future__ import annotations

import time

import pytest

from tidewell.llm import page_text

PAGES = "page_id long, url string, html string, text string"


@pytest.mark.parametrize("broken", ["<a ", "<!", "<a '\"", "<a \"<a", "</", "<div>x", "<div></p>", "<!--", "<script", "class ="])
def test_a_megabyte_of_broken_markup_takes_seconds(broken):
    began = time.monotonic()
    page_text.blocks("<p>start</p>" + broken * (1_000_000 // len(broken)))
    assert time.monotonic() - began < 20


def test_unclosed_tags_are_text():
    assert [b.text for b in page_text.blocks("<p>if a < b and <b>c</b></p><p>1 <x 2")] == ["if a < b and c", "1 <x 2"]


def test_every_word_of_a_block_counts():
    first = "same " * 400
    one, other = (page_text.vectors([page_text.Block(("html",), first + "late " * n, 0.0)], {}) for n in (10, 200))
    assert abs(one - other).max() > 0.1


def test_pages_that_name_no_article_lose_menu_and_footer(spark):
    def page(n: int) -> str:  # pages made up for the test
        body = "".join(f"<p>Paragraph {k} of page {n} tells at some length what happened on that day in town.</p>" for k in range(4))
        return (f"<html><body><nav class='menu'><a href='/'>Home</a><a href='/n'>News {n}</a></nav>"
                f"<div class='content'>{body}</div><footer>All rights reserved {n}</footer></body></html>")

    rows = [(n, f"u{n}", page(n), "x") for n in range(40)] + [(99, None, None, None), (100, "u", "", "x")]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r for r in page_text.extract_text(pages, page_text.fit_labeller(pages)).collect()}
    assert (got[99].text, got[100].text) == ("", "")
    right = [got[n].text == "\n".join(
        f"Paragraph {k} of page {n} tells at some length what happened on that day in town." for k in range(4)) for n in range(40)]
    assert sum(right) >= 38
    page_text.fit_labeller(pages.limit(0))
