"""Tests for main-text extraction from HTML. All inline pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renewcast.llm import queries
from renewcast.llm.html_extraction import (
    LineBlockConfig,
    extract_main_text,
    with_main_text,
)
from tests.llm.made_up import get_executed_plan, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows had become a lake."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, as their parents had done in every wet spring before."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Again.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood\n\n{FIRST_PARAGRAPH}\n\nAgain.\n\n{SECOND_PARAGRAPH}\n\nEnd."
BOILERPLATE = "Some other words that are long enough to look like a paragraph, yet are no part of it."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'

PAGES = {
    "landmarks": f"<header>{BOILERPLATE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>",
    "class names": f'<div class="cookieNotice">{BOILERPLATE}</div><div class="post">{BODY}'
    f'<div id="reader-comments">{f"<p>{BOILERPLATE}</p>" * 9}</div></div>',
    "no hints": f"<div>{MENU}</div><div>{BOILERPLATE}</div><div><div>{BODY}</div>"
    f"<div><h3>About</h3><p>{BOILERPLATE}</p></div></div>"
    f"<div>{f'<div><b>Ann</b><p>{BOILERPLATE}</p></div>' * 5}</div><div>{BOILERPLATE}</div>",
    "table layout": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{BOILERPLATE}<p>More</table>",
    "interrupted": "<div>"
    + BODY.replace(
        "<p>Again.", f'<div class="ad"><p>{BOILERPLATE}<p>Buy</div>{MENU}<p>Again.'
    )
    + f"<form><label>{BOILERPLATE}</label><input></form></div>",
    "wrapped in furniture": f'<form><div class="with-sidebar"><div>{BODY}</div>'
    '<div class="sidebar">Tags</div></div></form>',
    "title in a header": "<article>"
    + BODY.replace("<h1>Flood</h1>", "<header><h1>Flood</h1></header>")
    + "</article>",
    "in sections": f"<section><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Again.</section>"
    f"<section><p>{SECOND_PARAGRAPH}<p>End.</section><div>Imprint</div>",
    "title outside the text": f'<div>{BOILERPLATE}</div><div class="post-header"><h1>Flood</h1></div>'
    f"<div>{BODY.removeprefix('<h1>Flood</h1>')}</div>",
    "deeply nested": f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><p>Again.<div><p>{SECOND_PARAGRAPH}<p>End.",
    "flat": f"<div>Welcome back</div>{BODY}<div>{BOILERPLATE}</div>",
    "nested comments": f'<article class="has-comments">{BODY}<article>{BOILERPLATE}</article></article>'
    f"<div>{f'<p>{BOILERPLATE}</p>' * 9}</div>",
    "anchors": "<main>" + BODY.replace("<h1>", '<h1 id="social-impact">') + "</main>",
    "hidden parts": f"<title>{BOILERPLATE}</title><style>p{{}}</style><div>{BODY}<!-- <p>{BOILERPLATE}</p> -->"
    f'<script>let x = "</p>{BOILERPLATE}"</script><p hidden>{BOILERPLATE}</p>'
    f'<p style="display: none">{BOILERPLATE}</p></div>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(f"<html><body>{PAGES[layout]}</body></html>") == ARTICLE


def test_dense_regions_span_from_threshold_to_next_gap():
    lengths = [9, 0, 0, 0, 5, 60, 0, 40, 2, 0, 0, 0, 30, 0, 0, 0, 90]
    regions = LineBlockConfig(window=3, surge=80).hills(lengths)
    assert [[lengths[i] for i in region if lengths[i]] for region in regions] == [
        [5, 60, 40, 2],
        [90],
    ]


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<p>Fish &amp;\n\tchips&nbsp;&#233;<b>t&eacute;<br>here"
    page += "<p>1 &lt;b&gt; <a href=x>2</a><br><br>3"
    assert extract_main_text(page) == "Fish & chips été here\n\n1 <b> 2\n\n3"


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & &# x p div a td br nav script = \" '".split()
        )
    )
)
def test_malformed_markup_never_raises(parts):
    text = extract_main_text("".join(parts))
    assert text == text.strip()


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?", "<![", "<a b='"])
def test_drops_unterminated_markup_without_hanging(opening):
    assert extract_main_text("<p>1 < 2 &amp</p>" + opening * 100_000) == "1 < 2 &"


def test_out_of_range_character_reference_decodes_to_replacement_character():
    assert extract_main_text(f"&#1114112; &#{'9' * 5000};") == "\ufffd \ufffd"


def test_with_main_text_handles_edge_cases_without_shuffle(spark):
    nested_html = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}</p>" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, "<br>"),
        (None, "plain"),
        (None, "plain"),
        (4, nested_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    result_df = with_main_text(pages_df.withColumnRenamed("text_2", "text"))
    expected = ["", "", "", "plain", "plain", "\n\n".join([FIRST_PARAGRAPH] * 5000)]
    assert [row.text for row in result_df.collect()] == expected
    assert "Exchange" not in get_executed_plan(result_df)
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_extraction_matches_article_elements(spark, sample_folder):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    actual = queries.html_extraction(spark, sample_folder).collect()
    assert sorted(actual) == sorted(map(build_expected_row, pages))
