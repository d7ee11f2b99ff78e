"""Tests that HTML text extraction follows browser layout. All markup is synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtally.llm.html_text import extract_text, render
from labtally.llm.queries import page_texts, read_table
from tests.llm.corpus import edge_case_rows
from tests.results import get_physical_plan, collect_rows

LAYOUT_CASES = {
    "blocks and paragraphs": (
        "<h1>T</h1>a<div>b</div><div>c</div><p>d</p><p></p><p>e",
        "T\n\na\nb\nc\n\nd\n\ne",
    ),
    "white space": (" a \n <b> b</b><i>c </i> <u></u> d&nbsp;&nbsp;e ", "a bc d  e"),
    "line breaks": ("<br>a<br>b<br/><br> c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "entities": (
        "&lt;p&gt; &amp;amp; &#x1F9B7; &copy &#00000000065; a < b &x;",
        "<p> &amp; \N{TOOTH} © A a < b &x;",
    ),
    "preformatted": (
        "x<pre>\n  a\n\n\t<b>b</b></pre><p style='white-space: pre'>c  d",
        "x\n\n  a\n\n\tb\n\nc  d",
    ),
    "head without tags": ("<title>T</title><meta a=b><style>p{}</style>shown", "shown"),
    "raw text": (
        '<script>if (a<b) "</p><!--"</SCRIPT >a<textarea><b>&lt;</textarea>',
        "a<b><",
    ),
    "comments": ("<!DOCTYPE html><?x y?>a<!-- <p> -->b<!-->c<!-- open", "abc"),
    "quoted bracket": (
        "<a title='a > b' href=\"x>y\">c</a><img alt=it's>d<a href='cut",
        "cd",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><template><p>d</template>",
        "b",
    ),
    "visibility": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b><i>c</i></div>",
        "b",
    ),
    "closed": (
        "<details>a<summary>b</summary><p>c</details><dialog>d</dialog><details open>e",
        "b\ne",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "important": (
        "<p style='display:none !important;display:block'>a<p style='display:none;display:block'>b",
        "b",
    ),
    "sheet": (
        "<p class='x y'>a<p id=z>b<p class=X>c<style>/* p{display:none} */ .x, P#z {display: none}</style>",
        "c",
    ),
    "specificity": (
        "<style>#z{display:block}p.x{display:none}.x{display:block}</style><p class=x id=z>a<p class=x>b",
        "a",
    ),
    "later rule": (
        "<style>.x{display:none}.y{display:inline}</style><p class='y x'>a<p class=y>b",
        "a\n\nb",
    ),
    "sheet against inline": (
        "<style>i{display:none}b{display:none!important}</style><i style=display:inline>a</i><b style=display:inline>b",
        "a",
    ),
    "sheet visibility": (
        "<style>p{visibility:hidden}b{visibility:visible}</style><p>a<b>b</b>",
        "b",
    ),
    "other media": (
        "<style>@media print{p{display:none}}</style><style media=print>p{display:none}</style><p>a",
        "a",
    ),
    "rule that may show": (
        "<style>@import 'a';.x,.y{display:none}.open>p.x{display:block}</style><p class=x>a<p class=y>b",
        "a",
    ),
    "rules that never hide": (
        "<style>body,p:empty,a p{display:none}</style><template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "broken sheet": (
        "<style>}}{,{display:none}p{display:none</style><svg><style><g/></style></svg><p>a",
        "a",
    ),
    "foreign title": ("<svg><title>a</svg>b", "b"),
    "hidden item ends": ("<ul><li hidden>a<li>b</ul>", "* b"),
    "foreign self-closing": (
        "<svg><title/><desc>no</desc><text>a</text></svg><div hidden/>b",
        "a",
    ),
    "stray end tags": ("a</div></b></table>b</p>c</body></html>d", "ab\n\ncd"),
    "inline across blocks": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "headings": ("<h1>a</h2>b<h2 hidden>c<h3>d", "a\n\nb\n\nd"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "numbering": ("<ol reversed><li>a<li value=7>b<li><ul><li>c", "3. a\n7. b\n6. * c"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "implied rows": (
        "<table><th>name<th>n<tr><td>a<td>12<tr><td><td>3</table>z",
        "name  n\na     12\n      3\n\nz",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>e<tr><td>b<td>c<td>d",
        "a  wide cell  e\n   b  c       d",
    ),
    "tall cells": (
        "<table><tr><td>a<br>bbb<td>c<tr><td>漢<td><ul><li>d<li>e",
        "a    c\nbbb\n漢   * d\n     * e",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f",
        "a  b   c  f\n   dd  e",
    ),
    "outside the cells": (
        "<table><caption>cap<tr><td>a</td>stray<td hidden>x<td>b</table>",
        "cap\nstray\na  b",
    ),
    "cells outside a table": ("<td>a</td><tr>b", "ab"),
}
TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre h1 br select option button svg".split()


@pytest.mark.parametrize("html, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render(html) == text


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "<{} colspan=2 rowspan=2>"]),
            st.sampled_from(TAGS),
        )
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(
        f"{template.format(tag)}w{i};" for i, (template, tag) in enumerate(tags)
    )

    assert sorted(map(int, re.findall(r"w(\d+);", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<b>x</p>",
        "<td colspan=99 rowspan=99>x",
        "<tr><td rowspan=9999>x",
        "x< ",
    ],
)
def test_pathological_nesting_preserves_all_words_with_linear_output_size(unit):
    text = render("<table><td>" + unit * 20_000)

    assert text.count("x") == 20_000 and len(text) < 20_000 * 250


@pytest.mark.parametrize(
    "unit", ["{", "/*", "a ", "p,", "b{display:none}", "p{display:block}"]
)
def test_pathological_stylesheet_preserves_all_words(unit):
    assert (
        render(
            f"<style>{unit * 20_000}{{display:block}}</style>{'<p>x' * 20_000}"
        ).count("x")
        == 20_000
    )


def test_out_of_range_character_reference_is_replaced():
    assert render(f"&#{'9' * 5000};") == "\N{REPLACEMENT CHARACTER}"


def test_preserves_visible_words_in_order_on_sample(spark, sample):
    pages = (
        page_texts(spark, sample)
        .join(read_table(spark, sample, "pages"), ["page_id", "url"])
        .collect()
    )

    assert len(pages) == 250
    for page in pages:
        body = re.sub(
            "<[^>]*>", " ", page.html.partition("<body>")[2].replace("<li>", " * ")
        )
        assert page.text.split() == unescape(body).split()


def test_extract_text_handles_edge_case_rows(odd_documents, table):
    columns = {"id_column": "doc_id", "html_column": "text"}

    texts = extract_text(odd_documents, **columns)

    assert texts.count() == len(edge_case_rows())
    assert collect_rows(texts.filter("doc_id < 5")) == [
        (0, None),
        (1, ""),
        (2, ""),
        (3, "a"),
        (4, ""),
    ]
    assert "Exchange" not in get_physical_plan(texts)
    assert extract_text(table([]), **columns).collect() == []
