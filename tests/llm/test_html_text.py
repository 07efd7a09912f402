"""Tests that text extracted from synthetic HTML pages matches what a browser renders."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelcast.llm import queries
from reelcast.llm.html_layout import render
from reelcast.llm.html_text import extract_text
from reelcast.llm.html_tree import parse_page
from tests.support import get_physical_plan, make_df

HTML_TO_TEXT_CASES = {
    "<h1>Top</h1><p>a \n <b>b</b>c<p>d<br>e<div>f</div>g": "Top\n\na bc\n\nd\ne\n\nf\ng",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "1 < 2 &amp; 3&nbsp;&nbsp;&#x41;&copy &bogus;": "1 < 2 & 3  A© &bogus;",
    "<pre>\n a\n\n  b</pre>c": " a\n\n  b\n\nc",
    "<a title='x>y' href=z>a</a><!-- <p>b --><?pi?>c<i": "ac",
    '<head><title>t</title><script>"</p>"</script><body>a<noscript>b</noscript>': "a",
    "<p hidden>a<p>b<span style='DISPLAY: none'>c<i>d</i></span>e": "be",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style>"
    "<p class='z x'>a<p id=y>b<p>c": "c",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "a<input type=hidden value=b><input type=submit value=Go>d": "a Go d",
    "a<svg><title>b</title><defs/><text>c</text></svg>": "ac",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f": "- a\n  - b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>b<li>c<br>d<li value=2>e</ol>": "9. a\n10. c\n    d\n2. e",
    "<ol reversed><li>a<li>b</ol><dl><dt>c<dd>d<dt>e</dl>": "2. a\n1. b\n\nc\n  d\ne",
    "<table><caption>t<tr><th>name<th>n<tr><td>a<td>10</table>": "t\nname  n\na     10",
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>efghi": "a  b  d\n   c\n   efghi",
    "<table><tr><td>日本<td>a<tr><td><td>b<tr hidden><td>c</table>": "日本  a\n      b",
    "<table>x<tr><td><table><tr><td>a<td>b</table><td>c</table>": "x\na  b  c",
    "<div><table><tr><td>a</div>b<td>c</table>d": "ab  c\n\nd",
}
TAGS = "p div ul ol li table tbody tr td b h1 h2 br pre dl dd a form caption select option".split()


def text_of(html: str) -> str:
    return render(parse_page(html))


@pytest.mark.parametrize("html", HTML_TO_TEXT_CASES)
def test_renders_expected_layout(html):
    assert text_of(html) == HTML_TO_TEXT_CASES[html]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    html = "".join(f"{tag} w{n} " for n, tag in enumerate(tags))
    rendered_words = [word for word in text_of(html).split() if word.startswith("w")]
    assert sorted(rendered_words) == sorted(f"w{n}" for n in range(len(tags)))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<ul><li>x", "<table><td>x", "x</b>", "x< ", "<td>x"]
)
def test_pathological_pages_render_in_linear_time_without_text_loss(unit):
    start_time = time.process_time()
    assert text_of("<table>" + unit * 10_000 + "&#" + "9" * 5000).count("x") == 10_000
    assert time.process_time() - start_time < 20


def test_nesting_beyond_depth_limit_preserves_order_and_visibility():
    nested_html = "<div>" * 300 + "a<b>b</b><script>c</script>d" + "</div>" * 300
    # The bold element becomes a sibling of its block instead of a child, so it starts a new line.
    assert text_of(f"<div hidden>{nested_html}e</div>{nested_html}f") == "a\nbd\nf"


def test_handles_edge_case_rows_and_column_collisions(spark):
    page = "<title> A\n&amp; B </title><p>c"
    pages_df = make_df(spark, "html string", [(None,), ("",), (page,), (page,)])
    result_df = extract_text(pages_df.withColumn("text", lit(1))).select(
        "title", "text"
    )
    assert result_df.collect() == [(None, "")] * 2 + [("A & B", "c")] * 2
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_sample_page_texts_contain_no_markup(spark, data_dir):
    texts = [row.text for row in queries.page_texts(spark, data_dir).collect()]
    assert all(texts) and not any("</" in text or "&amp;" in text for text in texts)
