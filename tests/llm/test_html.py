"""Tests for HTML-to-text rendering. All pages are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.html_text import extract_text, render_page

LAYOUT_CASES = {
    "white space collapses": ("<p> a \n\t<b> b</b>c <i> </i> d </p>", "a bc d"),
    "blocks": (
        "<h1>T</h1>x<div>y</div><div><div>z</div></div><p>a<p>b<hr>c",
        "T\n\nx\ny\nz\n\na\n\nb\n\nc",
    ),
    "line breaks": ("<br>a<br>b<br/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "a block ends a paragraph": ("<p hidden>a<div>b</div>c</p>d", "b\nc\n\nd"),
    "lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li>e</ul>f",
        "* a\n  b\n  9. c\n  10. d\n* e\n\nf",
    ),
    "numbers": ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
    "indentation": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>q<p>r",
        "a\n  b\nc\n\n  q\n\n  r",
    ),
    "preformatted": (
        "a<pre>\n x  y\n\n<b> z</b></pre><p style='white-space: pre-line'>b  c\n d",
        "a\n\n x  y\n\n z\n\nb c\nd",
    ),
    "references": (
        "&lt;b&gt; &amp;amp; &copy &#x41;&#66;&nbsp;so&shy;ft &nope;",
        "<b> &amp; © AB soft &nope;",
    ),
    "scripts": (
        "<script>if (a<b) w('</p><p>x')</script><STYLE>p{}</Style >a<!-- <p>b -->c<?x?>",
        "ac",
    ),
    "hidden": (
        "a<div hidden>b</div><i style='color:red; DISPLAY: none'>c</i><template><p>d</template>e",
        "ae",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
        "b",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "hidden formatting goes on": ("<p>a<b hidden>b<p>c</b>d", "a\n\nd"),
    "misnested formatting": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "display": (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    "an unclosed head": (
        "<html><head><title>t</title><meta charset=utf-8><p>a</body></html> b",
        "a b",
    ),
    "stray marks": (
        "1 < 2 <3 </span></div>> <a title='x>y' href=z/>a</a><td>b",
        "1 < 2 <3 > ab",
    ),
    "cut off": ('<p>a<a href="never closed>b', "a"),
    "graphics": (
        "<svg><title/><path/><desc>a</desc></svg><noscript><p>b</noscript>c",
        "c",
    ),
    "aligned cells": (
        "<table><tr><th>Name<th>N<tr><td>Al<td>1000<tr><td>日本語<td>2",
        "Name    N\nAl      1000\n日本語  2",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>wide cell<td>f</table>",
        "a  b       c\n   dd      e\nwide cell  f",
    ),
    "nested tables": (
        "<table><td>a<br>b<td><table><td>c<td>d<tr><td>ee<td>f</table><td>g",
        "a  c   d  g\nb  ee  f",
    ),
    "table parts": (
        "<table>x<caption>c</caption><tfoot><td>f<tbody><tr hidden><td>h<tr><td><td>b</table>y",
        "x\n\nc\n   b\nf\n\ny",
    ),
}
TAGS = "p div li ul ol dd table tr td th tbody caption pre b a h1 h2 br svg select option button blockquote".split()


@pytest.mark.parametrize(("source", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(source, text):
    assert render_page(source)[1] == text


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "<{} style=x colspan=40 rowspan=0>"]),
            st.sampled_from(TAGS),
        )
    )
)
def test_malformed_html_renders_visible_text_exactly_once(tags):
    _, text = render_page(
        "".join(
            f"{template.format(tag)}[{i}]" for i, (template, tag) in enumerate(tags)
        )
    )
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b style=a>x<p>", "<td>x", "</i><span>x"],
)
def test_deeply_nested_and_long_pages_preserve_all_text(unit):
    _, text = render_page(f"<table>{unit * 10_000}&#{'9' * 5000};")
    assert text.count("x") == 10_000 and len(text) < 1_000_000


def test_extract_text_renders_every_row_and_preserves_other_columns(spark):
    page = "<title> A &amp;\n B </title><p>Body"
    rows = [(1, page, 7), (1, page, 7), (2, None, 7), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    actual = extract_text(pages).select("page_id", "title", "text").collect()
    assert actual == [
        (1, "A & B", "Body"),
        (1, "A & B", "Body"),
        (2, None, ""),
        (None, None, ""),
    ]
    assert extract_text(pages.limit(0)).collect() == []
