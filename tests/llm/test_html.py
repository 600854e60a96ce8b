"""Tests for extracting visible text from HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm.html import extract_text
from rackrank.llm.html.layout import render
from rackrank.llm.html.tree import parse
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    add_conflicting_columns,
)

PAGES = {
    "blocks": (
        "<h1>A</h1><p>b\n  <b>c</b>d</p><div>e</div><div>f<br>g<br><br>h</div>",
        "A\n\nb cd\n\ne\nf\ng\n\nh",
    ),
    "implied_ends": (
        "<p><b>a<br><p>b<h2>c<h3>d</h2>e</p>f",
        "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": (
        "x<pre>\n  if a &lt; b:\n\n    go</pre>",
        "x\n\n  if a < b:\n\n    go",
    ),
    "table": (
        "<table><caption>Stock<tr><th>Name<th>No<tr><td>Long coat<td>7<tr><td><td>8<tr><td>帽子<td>9</table>",
        "Stock\nName       No\nLong coat  7\n           8\n帽子       9",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide title<td>z<tr><td>b<br>bb<td>c<td>d</table>",
        "a  wide title  z\n   b   c       d\n   bb",
    ),
    "nested": (
        "<table>stray<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>",
        "stray\na  b   c\n   dd  e",
    ),
    "scripts": (
        '<title>T</title><script>"</p><!--"</script><style>p{}</style>a<!-- <p>b -->c<noscript>d',
        "ac",
    ),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY: none">b<p>c<template><p>d</template><dialog>e</dialog>',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>',
        "b",
    ),
    "opacity": ("<i style=opacity:0.0>a</i><i style=opacity:0.5>b", "b"),
    "style_sheet": (
        "<style>.x,#y{display:none} @media print{.z{display:none}}</style><p class='w x'>a<p id=y>b<p class=z>c",
        "c",
    ),
    "later_rule": (
        "<style>.h{display:none}.s{display:block}</style><p class='s h'>a<p class='h s'>b",
        "a\n\nb",
    ),
    "specific_rule": (
        "<style>#x{display:block} P.h.k{display:block} .h{display:none}</style>"
        "<p class=h id=x>a<p class='k h'>b<p class=h>c",
        "a\n\nb",
    ),
    "important": (
        "<style>.h{display:none ! important;display:block} .k{display:none}</style>"
        "<p class=h style=display:block>a<p class=k style=display:block>b",
        "b",
    ),
    "ancestors": (
        "<style>.menu ul ul, body > i, div>b{display:none}</style>"
        "<div class=menu><ul><li>a<ul><li>b</ul></ul><b>c</b><i><b>d</b></i></div><i>e</i><ul><ul><li>f",
        "- a\n\nd\n\n- f",
    ),
    "attributes": (
        '<style>[data-x], p[lang="de"]{display:none}</style><p data-x=1>a<p lang=de>b<p lang=en>c',
        "c",
    ),
    "other_selectors": (
        "<style>p:hover, p + p, p::after, [id^=x], , >p{display:none}</style><p>a<p id=x>b",
        "a\n\nb",
    ),
    "hidden_body": (
        "<style>html, body{visibility:hidden; display:none}</style><body>a",
        "a",
    ),
    "styled_blocks": (
        "<style>i{display:flex}</style>a<b style='display: block'>b</b><i>c</i>d<u>e",
        "a\nb\nc\nde",
    ),
    "details": (
        "<details><summary>a</summary>b<p>c</details><details open>d</details>",
        "a\nd",
    ),
    "characters": (
        "1 < 2&nbsp;&amp; caf&eacute; &#x41;<a title='>'>!</a><p class=",
        "1 < 2 & café A!",
    ),
    "self_closing": ("<svg><title/><path/><desc>a</desc></svg>b<div hidden/>c", "b"),
}
TAGS = "p div b a ul ol li dl dd table tr td th tbody caption pre br h1 select option button svg".split()


def text_of(html):
    return render(parse(html).body)


@pytest.mark.parametrize("case", PAGES)
def test_layout(case):
    assert text_of(PAGES[case][0]) == PAGES[case][1]


@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
@settings(deadline=None, max_examples=300)
def test_visible_text_appears_exactly_once_for_any_tag_order(tags):
    text = text_of(
        "".join(f"<{slash}{tag}>[{i}]" for i, (slash, tag) in enumerate(tags))
    )
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<table><td>", "<p>", "<a href='", "&#" + "9" * 5000]
)
def test_preserves_visible_text_in_deeply_nested_or_long_markup(opening):
    n_repeats = 60_000 // len(opening)
    text = text_of(f"{opening}'>x" * n_repeats + "<div hidden><div><b>y")
    assert (text.count("x"), text.count("y")) == (n_repeats, 0)


def test_handles_thousands_of_css_rules_and_nested_elements():
    css_rules = "".join(f".c{i} b{{display:none}}" for i in range(5000))
    nested_html = "".join(f"<i class=c{i}>x<b>y</b>" for i in range(5000))
    assert text_of(f"<style>{css_rules}</style>{nested_html}") == "x" * 5000


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    page = "<title> A &amp;\nB </title><p>Text"
    pages_df = add_conflicting_columns(
        frame(spark, [(1, page), (1, page), (None, None), (2, "")], "page_id", "html"),
        "TEXT",
    )
    rows = extract_text(pages_df).collect()
    assert [(row.title, row.text) for row in rows] == [("A & B", "Text")] * 2 + [
        (None, "")
    ] * 2 and preserves_conflicting_columns(rows)
    assert extract_text(pages_df.limit(0)).collect() == []
