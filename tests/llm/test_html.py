"""Tests for HTML-to-text rendering. The malformed markup is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.html_text import extract_text, render
from tests.llm.corpora import assert_colliding_columns_preserved, documents

CASES = {
    "blocks": (
        "<h1>T</h1><p>a\n  b<p>c<div>d</div><div>e<br>f<br></div>g",
        "T\n\na b\n\nc\n\nd\ne\nf\ng",
    ),
    "inline": (
        "a<b>b </b> <i> c</i>d&nbsp;&amp;&copy;&#x41;&bogus; 1 < 2",
        "ab cd &©A&bogus; 1 < 2",
    ),
    "head": (
        '<!DOCTYPE html><head><title>t</title><script>"</p>"</script><!-- <p> -->a<body>b</body>c',
        "abc",
    ),
    "attributes": ("<A HREF='x>y' title=\"<p>\">a</A><input hidden>b<img alt=c", "ab"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><li>e</ul>f",
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "numerals": (
        "<ol type=I><li value=1994>x<li value=4000>y</ol>",
        "MCMXCIV. x\n4000. y",
    ),
    "countdown": ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote><p>e<p>f",
        "a\n  b\nc\n  d\n\n  e\n\n  f",
    ),
    "preformatted": ("a<pre>\n b  c\n\n  <b>d</b></pre>e", "a\n\n b  c\n\n  d\n\ne"),
    "table": (
        "<table><th>name<th>n<tr><td>a<td>100<tr><td><td>東<td>x</table>",
        "name  n\na     100\n      東   x",
    ),
    "spans": (
        "<table><tr><td rowspan=2>aa<td colspan=2>wide cell<td>z<tr><td>b<br>c<td>d<td>e</table>",
        "aa  wide cell  z\n    b  d       e\n    c",
    ),
    "strays": (
        "<table>x<caption>c</caption><tfoot><td>f<tbody><td>b</table><td>y",
        "x\nc\nb\nf\n\ny",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "layout table": ("<table><td><p>a<p>b<td>menu</table>", "a\n\nb\nmenu"),
    "hidden": (
        'a<p hidden>b<p>c</p><i style="color:red; DISPLAY : none">d</i><template><p>e</template>f',
        "a\n\nc\n\nf",
    ),
    "visibility": (
        'a<i style="visibility:hidden">b<b style="visibility:visible">c</b></i>',
        "a c",
    ),
    "folded": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "style sheet": (
        "<style>/* { */ .x, u {display:none} #k {display:block} @media print {b {display:none}}"
        "s {display:none!important}"
        '</style><b>a</b><i class="y x">b</i><u>c</u><i class=x id=k>d</i><s style="display:inline">e</s>',
        "a\nd",
    ),
    "combined selectors": (
        '<style>I.x.y {display:none}</style><i class=x>a</i><i class="y x">b</i><b class="x y">c</b>',
        "ac",
    ),
    "nested selectors": (
        "<style>.m i, .m>u {display:none}</style><b class=m><u>a</u><s><u>b</u><i>c</i></s></b><i>d</i>",
        "bd",
    ),
    "specificity": (
        "<style>b .x {display:inline} .x {display:none} b i {display:block}</style>"
        "<b>a<i class=x>b</i></b><i class=x>c</i>",
        "ab",
    ),
    "from the root": (
        "<style>body, html body.home > i {display:none}</style><body class=home>a<i>b</i>",
        "a",
    ),
    "other selectors": (
        "<style>i:hover, b + i, i[x], > i, u:not(s, i, b), {display:none}</style><b>a</b><i>b</i>",
        "ab",
    ),
    "misnested": ("<b>a<p>b</b>c</p></div></p>d</br>e", "a\n\nbc\n\nd\ne"),
    "foreign": ("<svg><title/><text>a</text></svg>b", "ab"),
}


@pytest.mark.parametrize(("markup", "text"), CASES.values(), ids=CASES)
def test_rendering(markup, text):
    assert render(markup) == text


TAGS = "p div b a ul ol li dd table tr td tbody caption pre br h1 select option svg".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*["#"] * 10, *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        ),
        max_size=60,
    )
)
def test_malformed_markup_does_not_drop_or_duplicate_text(tokens):
    assert render("".join(tokens)).count("#") == tokens.count("#")


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<blockquote>", "<b>"]
)
def test_deep_nesting_keeps_all_text(opening):
    assert render(f"{opening}#" * 3000).count("#") == 3000


def test_long_selector_does_not_backtrack():
    assert (
        render(f"<style>{'div ' * 60}p {{display:none}}</style>{'<div>' * 140}a<p>b")
        == "a"
    )


def test_out_of_range_character_references_and_cell_spans():
    assert (
        render(f"&#{'9' * 9000};<table><td colspan={'9' * 9000}>a<td rowspan=-1>b")
        == "�\n\na  b"
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word" * 50_000),
    ]
    result_df = extract_text(documents(spark, rows, "page_id long, html string"))
    expected = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join(["word"] * 50_000)),
    ]
    assert Counter((row.page_id, row.text) for row in result_df.collect()) == Counter(
        expected
    )
    assert_colliding_columns_preserved(result_df)
    assert (
        extract_text(documents(spark, [], "page_id long, html string")).collect() == []
    )


def test_replaces_invalid_utf8_bytes(spark):
    assert (
        extract_text(spark.sql("SELECT string(X'3C703E61FF') AS html")).first().text
        == "a�"
    )
