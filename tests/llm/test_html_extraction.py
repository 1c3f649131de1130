"""Main text of pages that the tests put together from known parts."""

from __future__ import annotations

import html

import pytest

from duesledger.llm import html_extraction
from duesledger.llm.html_blocks import read_page

MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News {n}</a></ul></nav>"


def marked(n: int, title: str, blocks: list[str]) -> str:
    body = "".join(f"<p><b>{html.escape(b)}</b><br>" for b in blocks)
    return (
        f"<!DOCTYPE html><html lang=en><head><title>{title}</title><script>var t='</p>';</script></head><body>{MENU.format(n=n)}"
        f"<!-- ad --><div class='ad'>Buy {n} now</div><article class='post-{n}'><h1>{html.escape(title)}</h1>{body}"
        f"<aside>See also {n}</aside><form>Your name <input></form></article><article class=comment>First!</article>"
        f"<footer>&copy; site {n}</footer></body></html>"
    )


def unmarked(n: int, title: str, blocks: list[str]) -> str:
    body = "".join(f"<div class=t>{html.escape(b)}</div>" for b in blocks)
    return (
        f"<table><tr><td><a href=/x>Top {n}</a><td><a href=/y>All {n}</a></table><div>We use your data</div>"
        f"<div class=c><h2>{title}</h2>{body}</div><div class=cookie-notice>OK {n}</div>"
    )


@pytest.mark.parametrize("layout", [marked, unmarked])
def test_main_text_is_what_the_page_was_made_of(spark, layout):
    rows, want = [], {}
    for n in range(40):
        blocks = [f"Fish & chips <{n}>  cost\n\t{i} pounds; the same in all pages." for i in range(1 + n % 3)] + ["Repeated line."] * (n % 2)
        rows.append((n, f"https://Site.example.com/{n}", layout(n, f"Title {n}", blocks), n, "x"))
        want[n] = "\n".join([f"Title {n}", *(" ".join(b.split()) for b in blocks)])
    got = html_extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, host int, text string").repartition(5)
    )
    assert got.columns == ["page_id", "url", "html", "host", "text"]
    assert {r["page_id"]: r["text"] for r in got.collect()} == want


def test_copies_and_odd_pages(spark):
    """Pages that are all alike keep their article; every row gives a row."""
    page = marked(1, "Same", ["One text."])
    rows = [(1, "http://a.example", page)] * 6 + [
        (2, "http://b.example/1", page), (3, None, page), (4, "http://b.example/2", None), (5, "x", ""), (None, "http://c.example", "just text &amp; more"),
        (6, "http://a.example/2", "<main><p>Another layout</main>"), (7, "http://d.example", "<p>" + "long " * 200_000 + "<"), (8, "", "a < b <"),
    ]
    got = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = [(r["page_id"], r["text"]) for r in got]
    assert len(texts) == len(rows)
    assert texts.count((1, "Same\nOne text.")) == 6
    found = dict(texts)
    assert found[2] == found[3] == "Same\nOne text." and found[4] == found[5] == ""
    assert found[None] == "just text & more" and found[6] == "Another layout" and found[8] == "a < b <"
    assert found[7] == "long " * 200_000 + "<"


def test_hosts_join_the_same_way_whatever_their_size(spark, monkeypatch):
    rows = [(n, f"http://h{n % 7}.example", marked(n, f"T{n}", ["Text."])) for n in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = sorted(html_extraction.extract_text(pages).select("page_id", "text").collect())
    monkeypatch.setattr(html_extraction, "LARGE_HOSTS", 0)
    assert sorted(html_extraction.extract_text(pages).select("page_id", "text").collect()) == want


def test_no_pages(spark):
    assert html_extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_paths_follow_implied_ends():
    elements, runs = read_page("<ul><li>a<li>b<p>c<p>d</ul><td>e<td>f<a href='>'>g</a><br/>h")
    assert elements == ["/ul", "/ul/li", "/ul/li", "/ul/li/p", "/ul/li/p", "/td", "/td", "/td/a", "/td/br"]
    assert [(r.path, r.text, r.link) for r in runs if r.text != " "] == [
        ("/ul/li", "a", False), ("/ul/li", "b", False), ("/ul/li/p", "c", False), ("/ul/li/p", "d", False),
        ("/td", "e", False), ("/td", "f", False), ("/td/a", "g", True), ("/td", "h", False),
    ]
