"""Main text of made-up pages in several layouts."""

from __future__ import annotations

from vaultflow.llm import pages

ARTICLE = """<!DOCTYPE html><html><head><title>T {0}</title><style>p{{margin:0}}</style></head><body class="has-sidebar">
<script>var t="</p>";</script><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy {0}</div>
<article><header><h1>Title&nbsp;{0}</h1></header><p><b>First &amp; <i>foremost</i>
  line {0}.<br><p>Second {0}.</p><div class="promo-box">Join us {0}</div><ul><li>one {0}<li>two</ul></article>
<section id="comments"><p>Nice {0}!</p></section><aside>More {0}</aside><form><p>Search</p></form><footer>&copy; {0}</footer>"""
ARTICLE_TEXT = "Title {0}\nFirst & foremost line {0}.\nSecond {0}.\none {0}\ntwo"
DIVS = """<html><body><div class="top">Welcome to the site</div><div class="story"><h2>News {0}</h2><div>Text {0} {1}</div>
<div class="box">Always the same call to read on</div><div>End</div></div><div class="x">Made by hand</div></body></html>"""


def test_layouts(spark):
    rows = [(i, f"http://a.example/{i}", ARTICLE.format(i)) for i in range(8)]
    rows += [(100 + i, f"https://b.example:80/{i}", DIVS.format(i, "words " * (20 + i))) for i in range(8)]
    rows += [(200, "http://c.example", None), (201, None, ""), (202, None, "plain <b>text</b> only"), (203, "http://d.example/", ARTICLE.format("x"))]
    rows += [(204, "http://e.example/", DIVS.format(1, "x"))] * 9
    rows += [(205, "http://f.example/", "<p>" + "<div>" * 3000 + "deep <" + "y" * 200_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_texts(df).collect()}
    for i in range(8):
        assert got[i] == ARTICLE_TEXT.format(i)
        assert got[100 + i].split("\n")[:2] == [f"News {i}", f"Text {i} " + " ".join(["words"] * (20 + i))]
        assert "Welcome" not in got[100 + i] and "by hand" not in got[100 + i]
    assert (got[200], got[201], got[202], got[203]) == ("", "", "plain text only", ARTICLE_TEXT.format("x"))
    assert got[204].split("\n")[1:3] == ["News 1", "Text 1 x"]
    assert got[205] == "deep <" + "y" * 200_000
    assert pages.main_texts(df).count() == len(rows)
    assert pages.main_texts(df.limit(0)).count() == 0
