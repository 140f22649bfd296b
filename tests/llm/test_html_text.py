"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachlake.llm import jobs
from breachlake.llm.html_text import BlockRules, extract_main_text
from breachlake.operators.frames import create_literal_df
from tests.support import rows_of

LONG_PARAGRAPH = " ".join(
    ["The mill on the river was built by a family that had come from the north."] * 4
)
MEDIUM_PARAGRAPH = (
    "It is one of the few that are still at work in the valley, and it can be visited."
)
KEYWORD_SPAM = " ".join(["cheap flights hotels deals"] * 10)
MENU_HTML = '<div><a href="/">Home</a> <a href="/a">About us</a></div>'


def lines(page: str) -> list[str]:
    return BlockRules().main_text(page.encode()).splitlines()


def build_html_page(*blocks: str) -> str:
    return "".join(
        block if block.startswith("<") else f"<div>{block}</div>" for block in blocks
    )


def test_classifies_blocks_without_hints_by_length_links_and_stop_words():
    assert lines(
        build_html_page(
            MENU_HTML,
            LONG_PARAGRAPH,
            KEYWORD_SPAM,
            f'<p><a href="/x">{LONG_PARAGRAPH}</a></p>',
        )
    ) == [LONG_PARAGRAPH]


def test_classifies_ambiguous_blocks_by_nearest_classified_neighbours():
    page = build_html_page(
        *(
            "Sign in",
            MEDIUM_PARAGRAPH,
            MENU_HTML,
            "<h1>The mill</h1>",
            LONG_PARAGRAPH,
            "Yes.",
            "Indeed.",
            LONG_PARAGRAPH,
            MEDIUM_PARAGRAPH,
        ),
        *("Print", MENU_HTML, MEDIUM_PARAGRAPH, "Imprint"),
    )
    assert lines(page) == [
        "The mill",
        LONG_PARAGRAPH,
        "Yes.",
        "Indeed.",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{{}}</{tag}>"
            for tag in "nav header footer aside form script style".split()
        ),
        '<div class="cookie-notice">{}</div>',
        '<section id="readerComments"><article><p>{}</p></article></section>',
        '<p style="display: none">{}</p>',
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_that_resembles_prose(furniture):
    boilerplate = furniture.format(LONG_PARAGRAPH.upper())
    assert lines(
        build_html_page(
            boilerplate,
            LONG_PARAGRAPH,
            boilerplate,
            "Short.",
            LONG_PARAGRAPH,
            boilerplate,
        )
    ) == [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH]


def test_keeps_article_title_and_text_without_stop_words():
    page = f"""<form><div>{MEDIUM_PARAGRAPH}</div>{MENU_HTML}<article><header><h1><a href="/t">T</a></h1>
        <p>By someone</p></header><p><b>A &amp;amp;\tB&#33;<br>C<br><br>D<p>{KEYWORD_SPAM}
        <ul><li>un<i>broken</i><li>x &lt; y</ul></article><p>Top</form>"""
    assert lines(page) == ["T", "A &amp; B! C", "D", KEYWORD_SPAM, "unbroken", "x < y"]


def test_layout_wrapper_with_sidebar_class_is_not_boilerplate():
    sidebar = f'<div class="sidebar">{LONG_PARAGRAPH.upper()}</div>'
    page = f'<h2>Site</h2><div class="sidebar-left"><article><h1>T</h1>{LONG_PARAGRAPH}</article>{sidebar}'
    assert lines(page) == ["T", LONG_PARAGRAPH]


@pytest.mark.parametrize(
    "opening",
    [
        '<p class="notice">We use cookies<article>',
        '<p class="ad"><b>Buy now<p>',
        "<p hidden>Loading<div>",
        '<ul><li class="share"><a href="/s">Share<li>',
        '<dl><dt class="promo">Offer<dd>',
        '<table><tr><td class="sidebar"><p>Archive<td>',
        '<table><tr class="menu"><td>Home<tr><td>',
    ],
)
def test_unclosed_boilerplate_ends_at_implied_end_tag(opening):
    assert lines(opening + LONG_PARAGRAPH) == [LONG_PARAGRAPH]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;!-[]\"'= x", "<p>", "</p>", "<![", "<a href", "<svg/>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != "" for line in lines("<article>" + "".join(fragments))
    )


def test_extracts_text_from_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}</p>" * 2000
    rows = [
        (None, None),
        (1, ""),
        (2, MENU_HTML),
        (3, nested_html),
        (4, LONG_PARAGRAPH),
        (4, LONG_PARAGRAPH),
    ]
    pages_df = create_literal_df(spark, "page_id bigint, html string", rows).selectExpr(
        "*", "0 AS text"
    )
    expected_texts = [
        "",
        "",
        "",
        "\n".join([LONG_PARAGRAPH] * 2000),
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ]
    assert rows_of(extract_main_text(pages_df)) == [
        (row[0], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_stored_pages(spark, medium_dir):
    pages_df = jobs.read_corpus_table(spark, medium_dir, "pages").drop("url")
    for row in (
        jobs.page_main_text(spark, medium_dir).join(pages_df, "page_id").collect()
    ):
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", " ", part)) for part in article.split("<p>")
        )
        assert row.text == "\n".join(
            " ".join(block.split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
