"""Main text of small web pages that the tests make up."""

import pytest

from recordflow.llm import main_text

ARTICLE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar menu-open"><nav>menu</nav><header>Top</header>
<div class="cookie-notice">We use cookies</div><div class="content-sidebar"><article class="post"><header><h1>Salt &amp; sea&nbsp; air</h1></header>
<p>One <b>bo</b>ld<br>line<script>var a = "</p>";</script><div class="ad">buy</div><p>Two<aside>aside</aside><ul><li>x<li>y</ul><form>name</form><!-- <p>no</p> -->1 < 2 &lt;b&gt;
<section id="comments"><article>I agree</article></section></article></div><div id="comments"><article>Me too</article></div><footer>&copy;</footer>"""


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, `a.b` int").repartition(2)
    out = main_text.extract_main_text(df)
    assert out.columns == ["page_id", "url", "a.b", "text"]
    return sorted(((r.page_id, r.text) for r in out.collect()))


def test_article_keeps_its_own_blocks(spark):
    rows = [(1, "http://a.example/1", ARTICLE, 1), (2, None, None, 1), (3, "", "", 1), (3, "", "", 1), (4, "http://a.example/1", ARTICLE, 1), (5, "x", "<article>" + "<p>long word</p>" * 50_000, 1)]
    want = "Salt & sea air\nOne bold line\nTwo\nx\ny\n1 < 2 <b>"
    assert texts(spark, rows) == [(1, want), (2, ""), (3, ""), (3, ""), (4, want), (5, "\n".join(["long word"] * 50_000))]


@pytest.mark.parametrize("limit", [8 << 20, 60])
def test_pages_without_article_lose_what_their_host_repeats(spark, monkeypatch, limit):
    """Repeats are found within one sorted block of pages and across blocks."""
    monkeypatch.setattr(main_text, "SORTED_BYTES", limit)
    site = "<div>Welcome to the best shop for garden tools in town</div>"
    rows = [(i, f"http://user@shop.example:80/{i}", f"{site}<p>Page {i} tells about its own tool number {i}</p>", 0) for i in range(6)]
    rows += [(6, "http://other.example/", f"{site}<p>Elsewhere</p>", 0)]
    rows += [(i, "http://copies.example/", "<p>An address that answers with the same page every time</p>", 0) for i in (7, 8)]
    assert texts(spark, rows) == [
        *[(i, f"Page {i} tells about its own tool number {i}") for i in range(6)], (6, "Welcome to the best shop for garden tools in town\nElsewhere"),
        *[(i, "An address that answers with the same page every time") for i in (7, 8)],
    ]


def test_broken_markup_is_read_to_its_end():
    for html, want in [('<p>a<a title="b>c</a> d', "ac d"), ("a < b", "a < b"), ("<p>a</i></p></p>b", "a\nb"), ("<![if x]>a<?php b ?>c", "ac"), ("a<!-- b", "a"), ("<b><p>a</b>b", "ab"), ("a&#x110000;&am", "a�&am")]:
        assert "\n".join(t for _, t in main_text.Page(html).blocks) == want


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
