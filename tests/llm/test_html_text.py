"""Main text of hand-written and of generated pages the labeller has not seen."""

from __future__ import annotations

import pytest

from tidemart.llm.html_text import main_text, page_blocks, train, with_main_text
from tidemart.llm.page_samples import labelled_pages

SCHEMA = "page_id long, url string, html string, text string"

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-banner">We use
cookies to improve this site.</div><div class="ad">Buy now, pay later, never regret.</div>
<article><h1>A headline &amp; more</h1><p><b>First&nbsp;paragraph,
 in   two lines.<br><p>Second one is here.</p><!-- hidden --><p>Short.</p><ul><li>An item, listed.<li>Another.</ul></article>
<aside>Related: <a href="/x">other story</a></aside><div id="comments"><p>I read this and I liked it a lot, thank you.</p></div>
<form>Your mail <input><button>Send</button></form><footer>&copy; 2024 Someone</footer></body></html>"""


@pytest.fixture(scope="module")
def labeller():
    return train(labelled_pages())


def test_written_page(labeller):
    assert main_text(PAGE, labeller).split("\n") == [
        "A headline & more", "First paragraph, in two lines.", "Second one is here.", "Short.", "An item, listed.", "Another."]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>One.</p><p>Two.</p>",
    "<head><title>T</title><style>p{}</style><p>One.</p><p>Two.</p>",
    "<head><title>T</title>One.<p>Two.</p>",
    "<title>T</title><p>One.</p><p>Two.</p>",
    "<p>One.</p><svg width=1 /><p>Two.</p>",
    "<p>One. <math/></p><p>Two.</p>",
    "<p>One.</p><svg><title/><style/><text>T</text></svg><p>Two.</p>",
    "<head><title>T</title></head><body><p>One.</p><svg><title>T</title><text>T</text></svg><p>Two.</p>"])
def test_silent_elements_end_where_they_should(page):
    assert [b.text for b in page_blocks(page)] == ["One.", "Two."]


def test_unseen_generated_pages(labeller):
    right = total = 0
    for page in labelled_pages(200, seed=9):
        blocks = page_blocks(page)
        right += sum(int(b.label or 0) == label for b, label in zip(blocks, labeller.labels(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.95


def test_stored_pages_keep_the_article_alone(spark, data_dir, labeller):
    kept = lost = 0
    for row in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("html").collect():
        blocks = page_blocks(row.html or "")
        for block, label in zip(blocks, labeller.labels(blocks), strict=True):
            inside = "in article" in block.features and not any(f.startswith("hint") for f in block.features)
            kept += label and not inside
            lost += inside and not label
    assert (kept, lost) == (0, 0)


def test_odd_pages(spark, labeller):
    pages = [None, "", "plain words", "<p>unclosed <b>bold", "<article>" + "<p>Long text, indeed.</p>" * 20000, "<script>x",
             "<" * 3000, PAGE, PAGE]
    df = spark.createDataFrame([(i, None, html, "old") for i, html in enumerate(pages)], SCHEMA)
    got = {r.page_id: r.text for r in with_main_text(df, labeller).collect()}
    assert got[0] == got[1] == got[5] == ""
    assert got[4].count("\n") == 19999
    assert got[7] == got[8] == main_text(PAGE, labeller)
    assert with_main_text(df.limit(0), labeller).count() == 0
