"""Main texts of pages with misleading names and missing end tags, made up for these tests."""

import time

import pytest

from reelframe.llm import extract

LONG = "This sentence belongs to the article and says something of interest to its readers. " * 3


def text_of(html):
    return extract.main_text(html, extract.fitted())


@pytest.mark.parametrize("name", ["related-work", "search-method", "form-and-function", "share-of-votes", "header-files"])
def test_sections_of_an_article_stay_whatever_they_are_called(name):
    page = f"<nav>Menu</nav><article><h1>Title</h1><p>{LONG}</p><section class='{name}'><h2>Part</h2><p>{LONG}</p></section></article>"
    assert text_of(page) == " ".join(f"Title {LONG} Part {LONG}".split())


@pytest.mark.parametrize("name", ["related", "site-footer", "comment-list", "share links", "ad", "newsletter-box"])
def test_extras_inside_an_article_go(name):
    page = f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><div class='{name}'><ul><li><a href='#'>More</a></li></ul></div></article>"
    assert text_of(page) == " ".join(f"Title {LONG} {LONG}".split())


@pytest.mark.parametrize("tag", ["button", "select", "object"])
def test_unclosed_hidden_elements_end_with_their_parent(tag):
    page = f"<article><h1>Title</h1><div><{tag}>Press</div><p>{LONG}</p></article>"
    assert text_of(page) == " ".join(f"Title {LONG}".split())


def test_hidden_elements_may_hold_blocks():
    page = f"<article><div><template><div>No</div><p>No</template><p>{LONG}</p></div><svg><g><text>No</text></g></svg><p>{LONG}</p></article>"
    assert text_of(page) == " ".join(f"{LONG} {LONG}".split())


def test_deep_pages_with_stray_end_tags_take_linear_time():
    start = time.perf_counter()
    nodes = extract.parse("<div>" * 50_000 + "</table>" * 50_000 + "x")
    assert len(nodes) == 50_001 and time.perf_counter() - start < 5
