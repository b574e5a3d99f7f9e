"""Main text of pages: markup, comparison with the nearest page, and its alignment. All pages are made up for the tests."""

from __future__ import annotations

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from conftest import data_root
from tillroll.llm import page_text

MARKED = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="ad">Buy<p>now</div><p>Loose line
<article class="post comments-open"><header><h1>Title &amp; more</h1></header><p>One&nbsp; <b>bold</b>,\n\tline &lt;p&gt;<p>Two<br>halves &#233;&eacute; &am &amp
<div class="cookie-notice">We use <div>cookies</div></div><table><tr><td>a<td>b</td></tr><tr><td>c</table>
<form>Name <input> <button>Go</button></form><aside>More</aside><ul><li>x<li>y</ul>
<section id="comments"><article class="comment"><p>First!</article></section><span class="share">Tell <span>friends</span></span><p hidden>secret<p>End</article>
<footer>&copy; Site</footer></body></html>"""
MARKED_TEXT = "Title & more\nOne bold, line <p>\nTwo halves éé &am &\na b\nc\nx\ny\nEnd"


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@given(st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14), st.sampled_from([1 << 30, 9]))
def test_alignment_is_a_longest_common_subsequence(a, b, most_bits):
    places = page_text.shared(a, b, most_bits)
    assert places == sorted(set(places)) and len(places) == longest(a, b)
    rest = iter(b)
    assert all(a[i] in rest for i in places)


def old_page(number, site, top=("Home | News", "Welcome to {}"), bottom=("All rights reserved by {}",)):
    own = [f"Report {number} about topic {number * 7}", "A line of the trade", f"It closes with figure {number * 13}, which is {'long ' * 20}end"]
    lines = [x.format(site) for x in top] + own + [x.format(site) for x in bottom]
    return "<body>" + "".join(f"<div>{x}</div>" for x in lines), own


def test_marked_and_compared_pages(spark):
    rows, want = [], {}

    def add(url, html, text):
        rows.append((len(rows), url, html, 1, "x"))
        want[len(rows) - 1] = text

    add("http://a.example/1", MARKED, MARKED_TEXT)
    add(None, MARKED, MARKED_TEXT)
    add("http://a.example/2", None, "")
    add("http://a.example/3", "", "")
    add("nonsense", "plain <text", "plain")
    for site in ("old.example", "other.example"):
        for n in range(40):
            html, own = old_page(n, site)
            # The line that stands in every page is shared like the rest of the furniture.
            text = "\n".join(x for x in own if x != "A line of the trade")
            add(f"http://{site}/news/{n:03}", html, text)
            if n % 9 == 0:
                add(f"HTTPS://www.{site}/news/{n:03}.html?page=2#top", html, text)
    html, own = old_page(1, "lone.example")
    everything = "\n".join(["Home | News", "Welcome to lone.example", *own, "All rights reserved by lone.example"])
    add("http://lone.example/", html, everything)
    add(None, html, everything)
    add("http://mirror.example/a", html, everything)
    add("http://mirror.example/b", html, everything)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, text string").repartition(5)
    found = page_text.main_text(pages).collect()
    assert {r.page_id: r.text for r in found} == want and len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found)


def test_articles_are_compared_too_and_keep_what_they_quote(spark):
    page = "<div>Loose {0}</div><div>All news</div><article><p>Own text {0}, {1}<p>A quoted line</article>"
    rows = [(n, f"http://a.example/{n}", page.format(n, "long " * 20)) for n in range(6)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"Own text {n}, {('long ' * 20).strip()}\nA quoted line" for n in range(6)}
    assert [r.n_repeated for r in found] == [2] * 6


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_very_long_and_broken_pages(spark):
    long = "<article>" + "<p>word <b>" * 200_000
    rows = [(1, "http://a.example/", long), (1, "http://a.example/", long), (None, "http://a.example/b", "<article><p>cut <scr"), (2, None, "<div>" * 50_000 + "deep")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r.page_id: r.text for r in found}
    assert len(found) == 4 and by_id[1] == "\n".join(["word"] * 200_000)
    assert by_id[None] == "cut" and by_id[2] == "deep"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_page_is_returned(spark, folder):
    pages = spark.read.parquet(os.path.join(data_root(), folder, "pages.parquet"))
    found = page_text.main_text(pages)
    assert found.count() == pages.count()
    assert found.where("text like '%<p>%'").count() == 0
