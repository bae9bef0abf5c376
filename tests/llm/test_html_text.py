"""Test HTML-to-text rendering against handwritten cases."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgerank.llm.html_text import extract_text, render
from lodgerank.llm.jobs import page_texts
from lodgerank.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic (HTML, expected text) pairs, including malformed markup.
CASES = {
    "blocks": ("<h1>A</h1><div>b</div><div>c</div><p>d<p>e", "A\n\nb\nc\n\nd\n\ne"),
    "inline": (
        "<p> a<b>b</b>\n <i> c </i> d&nbsp;e &amp; 1 < 2 &lt;p&gt;",
        "ab c d e & 1 < 2 <p>",
    ),
    "breaks": ("<br>a<br>b<br/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "preformatted": ("a<pre>\n  b   c\n\n\td</pre>e", "a\n\n  b   c\n\n\td\n\ne"),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g",
        "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "table": (
        "<table><caption>T</caption><th>name<th>n<tr><td>x<td>12<tr><td><td>3</table>",
        "T\nname  n\nx     12\n      3",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>fffffff<td>g</table>",
        "a  bb    c\n   d     e\nfffffff  g",
    ),
    "wide characters": (
        "<table><tr><td>東京<td>a<tr><td>x<br>y<td>b</table>",
        "東京  a\nx     b\ny",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "stray table content": (
        "<table>a<tr><td>b</td></tr></table><td>c<td>d",
        "a\nb\n\nc d",
    ),
    "never shown": (
        'a<script>x="</p>"</script><style>p{}</style><!-- <p>c --><template><p>t</template>b',
        "ab",
    ),
    "hidden": (
        'a<p hidden>x<b>y</b><p>b<span style="color:red; DISPLAY: none">z</span>',
        "a\n\nb",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b>y</div>',
        "a",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "implied end of a hidden item": ("<ul><li hidden>x<li>a</ul>", "- a"),
    "display": (
        'a<span style="display:block">b</span><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "hidden by a sheet": (
        "<style>.a,#b,I,p.c.d,[data-e]{display:none}</style><b class='z a'>x</b><b id=b>x</b><i>x</i><b data-e>x</b>"
        "<p class='d c'>x<p class=c>a<p class=A>b",
        "a\n\nb",
    ),
    "cascade": (
        "<style>#a{display:block}.b{display:none}.c{display:block}.d{display:none!important}</style>"
        "<b id=a class=b>a</b><b class='b c'>b</b><b class=b style=display:block>c</b>"
        "<b id=a class=d style=display:block>x</b>",
        "a\nb\nc",
    ),
    "sheet after the content": (
        "a<b class=x>x</b><style>.x{visibility:hidden}</style>",
        "a",
    ),
    "conditional rules hide nothing": (
        "<style>p b,b:hover,b::after,b[a=b]{display:none}@media (max-width:9px){b{display:none}}</style><b>a</b>",
        "a",
    ),
    "conditional rules may show": (
        "<style>.t,.u{display:none}.tabs>.t.on,.u::after{display:block}@media print{.u{display:block}}</style>"
        "<div class=tabs><b class='t on'>a</b><b class=t>x</b><b class=u>x</b></div>",
        "a",
    ),
    "sheets that do not apply": (
        "<style media=print>b{display:none}</style><template><style>b{display:none}</style></template>"
        "<style>/* b{display:none} */i{content:'}b{display:none}'}}}{</style><b>a</b>",
        "a",
    ),
    "menu set in a row": (
        "<style>@import url(a);li{display:inline}</style><ul><li>a<li>b</ul>",
        "- a\n- b",
    ),
    "spacing kept by a sheet": (
        "<style>code{white-space:pre}</style><code>a  b\nc</code>",
        "a  b\nc",
    ),
    "attributes": ("<a title='x > y' href=it's data-hidden>a</a>", "a"),
    "stray ends": ("a</div></b>b</p>c</body></html>d<p", "ab\n\ncd"),
    "endless references": (
        f"&#{'0' * 5000}65;&#{'9' * 5000};",
        "A\N{REPLACEMENT CHARACTER}",
    ),
    "unclosed comment": ("a<!-- b", "a"),
    "vector image": ("<svg><title/><desc>x</desc><text>a</text></svg>", "a"),
}

TAGS = "p div b ul ol li table tr td th pre br dl dd h1 h2 a caption tbody blockquote".split()


@pytest.mark.parametrize(("page", "text"), CASES.values(), ids=CASES)
def test_renders_expected_layout(page, text):
    assert render(page)[0] == text


@given(
    st.lists(
        st.sampled_from(
            [None] * 12 + [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    parts = [tag or f" w{i} " for i, tag in enumerate(tags)]
    assert sorted(re.findall(r"w\d+", render("".join(parts))[0])) == sorted(
        re.findall(r"w\d+", "".join(parts))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</i><span>"]
)
def test_deep_nesting_preserves_text_order(opening):
    start_time = time.process_time()
    text, _ = render(
        "".join(f"{opening} w{i} " for i in range(5000)) + "<i hidden>x</i>"
    )
    assert re.findall(r"[wx]\d*", text) == [f"w{i}" for i in range(5000)]
    assert time.process_time() - start_time < 10


@given(st.text("{}[]().#:;,*>@!/'= bx", max_size=40), st.text("{}(;/*'x", max_size=10))
def test_malformed_stylesheet_preserves_visible_text(prefix, suffix):
    assert (
        render(f"<style>{prefix}{{display:block}}{suffix}</style><b class=x>a</b>")[0]
        == "a"
    )


def test_css_rule_matching_is_not_quadratic():
    rules = "".join(f".item.n{i}{{display:none}}" for i in range(0, 20_000, 2))
    elements = "".join(f"<div class='item n{i}'>{i}</div>" for i in range(20_000))
    start_time = time.process_time()
    assert render(f"{elements}<style>{rules}</style>")[0].split() == [
        str(i) for i in range(1, 20_000, 2)
    ]
    assert time.process_time() - start_time < 10


def test_extract_text_handles_edge_case_rows_and_conflicting_columns(spark):
    long_html = "<p>word " * 50_000
    input_rows = [
        (None, None),
        (1, ""),
        *[(2, "<title> A &amp;\nB </title>c")] * 2,
        (3, long_html),
    ]
    result_df = extract_text(
        with_conflicting_columns(
            create_small_df(spark, input_rows, "page_id long, html string"), "text"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    actual = [(row.title, row.text) for row in result_df.collect()]
    assert actual == [(None, "")] * 2 + [("A & B", "c")] * 2 + [
        (None, "\n\n".join(["word"] * 50_000))
    ]
    assert extract_text(create_small_df(spark, [], "html string")).collect() == []


def test_job_preserves_all_visible_words_in_sample_pages(spark, data_dir):
    rows_by_id = collect_by_key(page_texts(spark, data_dir), "page_id")
    for page in read_sample_rows(data_dir, "pages"):
        body = re.sub(
            r"<(script|style|title)>.*?</\1>", "", page["html"], flags=re.DOTALL
        ).replace("<li>", " - ")
        assert (
            rows_by_id[page["page_id"]].text.split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
