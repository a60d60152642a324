"""Test main-text extraction on synthetic and recorded HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitlake.llm import queries
from orbitlake.llm.extraction import extract_main_text, main_text

FIRST_PARAGRAPH = (
    "The first paragraph runs on, with commas, and more commas, for quite a while."
)
SECOND_PARAGRAPH = (
    "A second one follows it, and it, too, is long enough to earn its points."
)
BOILERPLATE_TEXT = (
    "Some other words, long enough to score, with commas, commas, commas, and commas."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS_HTML = "".join(f"<p><a href='/{n}'>{BOILERPLATE_TEXT}</a></p>" for n in range(9))


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div>{BODY}</div></body>",
        f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS_HTML}</nav>{BODY}<footer>{BOILERPLATE_TEXT}</footer>",
        f"<div>{LINKS_HTML}</div><div>{BODY}</div><div>All rights reserved</div>",
        f"<div class=post>{BODY}</div><div id=comments>{f'<p>{BOILERPLATE_TEXT}</p>' * 30}</div>",
        f"<article>{BODY}<div class='user-comments'><article>{BOILERPLATE_TEXT * 9}</article></div></article>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}<form>{BOILERPLATE_TEXT}</form>",
        f"<article><p>{FIRST_PARAGRAPH}</p><aside>{BOILERPLATE_TEXT}</aside><ul><li>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}</p></article>",
        f"<div class='row has-sidebar'><main>{BODY}</main><div class=sideBar>{BOILERPLATE_TEXT}</div></div>",
        f"<form id=page><div class=content>{BODY}</div><button>Send</button></form>",
        f"<div class=sidebar><div class=content>{BOILERPLATE_TEXT}</div></div><div>{BODY}</div>",
        f"<div class=cookie-notice>{BOILERPLATE_TEXT}</div><div hidden>{BOILERPLATE_TEXT}</div><div>{BODY}</div>",
        f"<div role=navigation>{BOILERPLATE_TEXT}</div><div style='display: none'>{BOILERPLATE_TEXT}</div>{BODY}",
        f"<div><div class=part><p>{FIRST_PARAGRAPH}</p></div><hr><div class=part><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</p></section><div><div><p>{SECOND_PARAGRAPH}</p></div></div></article>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td>Small print</table>",
        f"<title>{BOILERPLATE_TEXT}</title><SCRIPT>x='</p><p>{BOILERPLATE_TEXT}'</SCRIPT><!-- <p>{BOILERPLATE_TEXT} -->{BODY}",
        f"<div title='a > b'><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></span></div></div>",
        f"<div class='page with-sidebar'><div class='x comments-open'>{BODY}</div></div>",
        f"<main><div class=a1>{BODY}</div><div class=b2><p>{BOILERPLATE_TEXT}</p></div></main>",
        f"<div id=story>{BODY}</div><p>{BOILERPLATE_TEXT}</p><div>{f'<p>{BOILERPLATE_TEXT}</p>' * 4}</div>",
        f"<div>{BODY}</div><p>Small print</p><div class=text-muted>{BOILERPLATE_TEXT}</div>",
        f"<article>{BODY}<section><article><p>{BOILERPLATE_TEXT}</p></article></section></article>",
        f"<div><template><p>{BOILERPLATE_TEXT}</template>{BODY}</div>",
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == ARTICLE


def test_preserves_short_blocks_links_and_inline_text_in_order():
    page = f"<article><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><ul><li>un<b>cut</b><li>b</ul>"
    page += "<p>See <a href=/x>this very long link</a>.</p></article>"
    assert (
        main_text(page)
        == f"Title {FIRST_PARAGRAPH} No. uncut b See this very long link."
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = f"<p> a&amp;lt;b &lt;i&gt;\t&eacute;&#233;&#xE9;&nbsp; 1 < 2 &#{'9' * 5000};</p>"
    assert main_text(page) == "a&lt;b <i> ééé 1 < 2 \ufffd"


def test_selects_unmarked_container_by_score_then_document_order():
    page = f"<div><p>{{}}</p></div><div>{LINKS_HTML}</div><div><p>{FIRST_PARAGRAPH}</p></div>"
    assert main_text(page.format(FIRST_PARAGRAPH.replace(",", ";"))) == FIRST_PARAGRAPH
    assert main_text(page.format(FIRST_PARAGRAPH.lower())) == FIRST_PARAGRAPH.lower()


def test_selects_parent_of_equally_scored_containers():
    assert (
        main_text(f"<div><p>{FIRST_PARAGRAPH}</p></div>" * 3)
        == f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH} {FIRST_PARAGRAPH}"
    )


def test_includes_high_scoring_sibling_of_best_container():
    page = (
        f"<div>{BODY * 5}</div><div>{LINKS_HTML}</div><div><div>{BODY * 2}</div></div>"
    )
    assert main_text(page) == " ".join([ARTICLE] * 7)


HTML_FRAGMENTS = "< > / = ' \" & <!-- <p> </p> <div> </div> <a href> </a> <li> <td> <script> <article>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.split(),
                "</html>",
                "<form>",
                "<main>",
                " ",
                FIRST_PARAGRAPH,
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages_without_dropping_rows(spark):
    nested_page = "<div>" * 20_000 + BODY
    long_page = f"<article>{BODY * 10_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{BOILERPLATE_TEXT}</nav>"),
        (4, nested_page),
        (5, long_page),
    ]
    rows += [(None, BODY)] * 2
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected = ["", "", "", ARTICLE, " ".join([ARTICLE] * 10_000), ARTICLE, ARTICLE]
    assert [row.text for row in result_df.collect()] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_element_from_recorded_pages(spark, data_root):
    pages_df = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    result_df = queries.html_extraction(spark, f"{data_root}/sf0.01").join(
        pages_df, ["page_id", "url"]
    )
    assert result_df.count() == pages_df.count()
    for row in result_df.collect():
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)
