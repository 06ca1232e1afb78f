"""Page texts worked out by hand, and no visible word lost."""

from __future__ import annotations

import re
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm import pages

CASES = {
    "<p>One<p>two <b>bo</b>ld<br>line": "One\n\ntwo bold\nline",
    "<html><head><title>t</title><style>x</style></head><body>a<script>var b='</p>'</script>c</body>": "ac",
    "<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end": "- a\n- b\n  1. c\n  2. d\n\nend",
    "<table><tr><th>Name<th>N<tr><td>Long name<td>1<tr><td>x<td>22</table>after": "Name       N\nLong name  1\nx          22\n\nafter",
    "<div hidden>no</div><div style='display: none'>no</div><p title='hidden x'>yes": "yes",
    "<pre>a\n  b</pre>c &amp; d &copy;": "a\n  b\n\nc & d ©",
    "a < b <3 &lt;p&gt; </i></table>c": "a < b <3 <p> c",
    "<div>a</div>b<section>c</section>": "a\nb\nc",
    "<p>a <b aria-hidden='true'>5 €</b><svg><title>t</title><defs><text>no</text></defs><text>b</text><text>c</text></svg>d": "a 5 € b c d",
    "": "", "<": "<", "<!-- x": "", "<p": "", 'text <img src="data:abc': "text",
    """<p class="a"">Hello</p><p class="b"">World</p>""": "Hello\n\nWorld",
    """<p style=display:none>no</p><p style='font-family:"A";display:none'>no</p><a title='>'>yes</a x="y">!""": "yes!",
    "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>": "yes",
    "a<!-->b<!-- x > -->c</ d>e<?x y>f<script >g</script x>h": "abcefh",
    "<p =x hidden>no</p><svg><path d='m'/><text>a</text></svg>b<div/>c": "a b\nc",
    "<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>": "in ner  out",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert pages.render(pages.build(html)) == CASES[html]


def test_long_cells_stay_in_their_column():
    lines = pages.render(pages.build(f"<table><tr><td>{'word ' * 20}<td>one<tr><td>{'w' * 60}<td>two<tr><td>x<td>three</table>")).split("\n")
    assert [line.find(n) for n in ("one", "two", "three") for line in lines if n in line] == [42, 42, 42]
    assert " ".join(lines).split().count("word") == 20 and "w" * 60 in lines


class Slow(HTMLParser):
    """All text outside of elements that never show any, read by the standard library."""

    def __init__(self, html):
        super().__init__()
        self.words, self.unseen = [], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.unseen += tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.unseen -= tag in ("script", "style", "title") and self.unseen > 0

    def handle_data(self, data):
        self.words += data.split() if not self.unseen else []


@given(st.lists(st.sampled_from(["<p>", "</p>", "<b class='x'>", "</b>", '<i a="b>" c=d>', "</i >", " one ", "two ", "&amp; ", "<br/>", "<!-- > no -->", "<script>var a = '<b>';</script>", '<a b="c"">', " é "]), max_size=40).map("".join))
def test_same_words_as_a_simple_parser(html):
    assert "".join(pages.render(pages.build(html)).split()) == "".join(Slow(html).words)


@pytest.mark.parametrize("html", ["<" + "a" * 1_000_000, "<a " * 300_000, "<!--" * 250_000, "<a b='" * 150_000, "<script>" * 100_000, "<a =\"" * 150_000 + ">", "<p" + " x=1" * 200_000])
def test_broken_pages_take_linear_time(html):
    start = time.process_time()
    pages.render(pages.build(html))
    assert time.process_time() - start < 10


def test_deep_and_long_pages():
    assert pages.render(pages.build("<div>" * 50_000 + "x")) == "x"
    assert pages.render(pages.build("<b>y</i>" * 50_000)).count("y") == 50_000
    assert len(pages.render(pages.build("<table>" + "<tr><td>a<td>b" * 1000 + "<tr><td>" + "w " * 50_000))) < 200_000


def test_no_visible_word_is_lost(spark, data_dir):
    folder = str(data_dir / "odd")
    html = {r.page_id: r.html for r in pages.table(spark, folder, "pages").collect()}
    for row in pages.page_texts(spark, folder).collect():
        shown = re.sub(r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", " ", html[row.page_id] or "")
        words = re.findall(r"\w+", pages.unescape(shown))
        assert [w for w in re.findall(r"\w+", row.text or "") if not w.isdigit()] == [w for w in words if not w.isdigit()]


def test_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, "")], "page_id long, html string").withColumn("text", pages.F.lit(1))
    assert sorted((r.page_id, r.text) for r in pages.visible_text(df).collect()) == [(1, None), (2, ""), (2, "")]
