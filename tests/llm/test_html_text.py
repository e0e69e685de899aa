"""Tests for HTML-to-text extraction on synthetic web pages."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.html_text import extract_text, render
from clickloom.llm.queries import page_texts, read_corpus_table
from clickloom.sources.frames import create_small_df
from tests.llm.support import collect_records, with_clashing_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two <b> three</b><p>fo<i>ur</i><div>five</div>six": (
        "Title\n\none two three\n\nfour\n\nfive\nsix"
    ),
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol><li>g</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  2. f\n- g"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>x<p>y</blockquote>": "term\n  meaning\nnext\n\n  x\n\n  y",
    "<p>code:<pre>\n if x:\n\n\t<b>y</b></pre>": "code:\n\n if x:\n\n        y",
    "&lt;a&gt;&nbsp;&amp;&#233;&#x41;&copy 1 < 2 <3": "<a> &éA© 1 < 2 <3",
    "<table><caption>Prices<tr><th>Item<th>Cost<tr><td>Green tea<td align=right>3<tr><td>日本<td>12</table>": (
        "Prices\nItem      | Cost\nGreen tea |    3\n日本      | 12"
    ),
    "<table><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f<br>g</table>": (
        "a | b |   | c\n  | d | e | f\n  |   |   | g"
    ),
    "<table>stray<tbody><tr><td><table><td>a<td>b</table><td>c</table>after": "stray\na | b | c\n\nafter",
    "<a title='1 > 0' href=\"x>y\">link</a><A HREF=z>two": "linktwo",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>X</title><style>p{}</style><meta name=X></head>seen",
    '<script>var s = "</p><script>X";</SCRIPT >seen',
    "<!DOCTYPE html><!-- <p>X</p> --><!--><?X?>seen<!-- X",
    "<p hidden>X<b>X<p>seen",
    "<li style='color: red; DISPLAY : none !important'>X</li>seen",
    "<div style=visibility:hidden>X<span style=visibility:visible>seen</span>X</div>",
    "<template><td>X</template><noscript>X</noscript><dialog>X</dialog><dialog open>seen</dialog>",
    "<details><summary>seen</summary>X</details>",
    "<table><tr hidden><td>X<tr><td hidden>X<td>seen</table>",
    "<span class=hidden data-hidden=1 title=' hidden '>seen</span><img hidden>",
    "<svg><defs/><title>X</title></svg>seen<script>X",
    "<svg><title/></svg>seen<a href='X",
    "<p class='a b'>X<p id=c>X<p class=a>seen<aside>X</aside><style>p.a.b, #c, aside { display: none }</style>",
    "<style>#a{display:block} .b{display:block} .c{display:none}</style><p class='c b'>X<p id=a class=c>seen",
    "<style>p{display:none} .a{display:none!important}</style><p style=display:block>seen<p class=a style=display:x>X",
    "<style>@import 'x;'; /* } */ a{content:'}'} div{visibility:hidden} b{visibility:visible}</style><div>X<b>seen",
    "<style>@media (max-width: 9em) { p {display:none} } nav p, p:hover, p[x] {display:none}</style><p>seen",
    "<style>.tab{display:none} .open > .tab:not(.a, .b){display:block}</style><div class=open><p class=tab>seen",
    "<style>p{display:none} p:before, p::marker{display:block} @media print{p{display:block}}</style>seen<p>X",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>seen",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_only_visible_text_is_emitted(html):
    assert render(html)[1] == "seen"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|b|a|li|ol|dd|table|tr|td|tbody|caption|pre|h1|br|body|select)>",
            fullmatch=True,
        )
    )
)
def test_arbitrary_tag_nesting_preserves_all_words(tags):
    html = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert Counter(re.findall(r"w\d+", render(html)[1])) == Counter(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<ul><li>x", "<table><td>x", "<td colspan=999999999>x", "<b>x</i>"],
)
def test_extreme_nesting_preserves_all_text(piece):
    assert render("<table>" + piece * 3000)[1].count("x") == 3000


@pytest.mark.parametrize(
    "piece", ["{", "}", "/*", "'", "(", "[", ":", "a", ".a", "a ", ",", "!", "@media{"]
)
def test_large_malformed_stylesheet_does_not_hide_text(piece):
    assert (
        render(f"<style>{piece * 50_000}{{display:none}}</style><p>seen")[1] == "seen"
    )


def test_edge_case_pages(spark):
    long_html = "<p>word" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n b </title>c"),
        (3, long_html),
        (4, "&#" + "9" * 5000 + "<a " * 50_000),
    ]
    pages = with_clashing_columns(
        create_small_df(spark, [*rows, (2, "")], "page_id bigint, html string")
    )
    assert [tuple(row.values()) for row in collect_records(extract_text(pages))] == [
        (1, None, ""),
        (2, None, ""),
        (None, "A b", "c"),
        (3, None, "\n\n".join(["word"] * 50_000)),
        (4, None, "\ufffd"),
        (2, None, ""),
    ]
    assert extract_text(pages.filter("page_id < 0")).isEmpty()


def test_sample_pages_preserve_visible_characters_in_order(spark, sample_source):
    pages = page_texts(spark, sample_source).join(
        read_corpus_table(spark, sample_source, "pages"), ["page_id", "url"]
    )
    for page in collect_records(pages):
        stripped = unescape(
            re.sub(r"(?s)<(script|style|title)>.*?</\1>|<[^>]*>", "", page["html"])
        )
        assert re.sub(r"[\s-]", "", page["text"]) == re.sub(r"[\s-]", "", stripped)
