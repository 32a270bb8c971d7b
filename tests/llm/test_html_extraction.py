"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdover.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.corpus import prose

RNG = random.Random(0)
BLOCKS = [
    "A title",
    prose(RNG, 70),
    "Short.",
    prose(RNG, 90),
    prose(RNG, 50),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
FIRST_PART = "".join(PARAGRAPHS[:3])
SECOND_PART = "".join(PARAGRAPHS[3:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(RNG, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTE = prose(RNG, 18)
CHATTER = f"<p>{prose(RNG, 300)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}</header>{BODY}
        <footer>{NOTE}</footer></article><aside>{CHATTER}</aside></main><footer>{NOTE}</footer>""",
    "named divs": f"""<div id="cookieNotice">{NOTE}</div><div class="top-menu">{MENU}</div><div class="post">{TITLE}
        {FIRST_PART}<div class="ad">{NOTE}</div>{SECOND_PART}</div><div class="comments">{CHATTER * 3}</div>""",
    "bare divs": f"""<div>{NOTE}</div><div>{MENU}</div><div><div>{TITLE}{BODY}</div><div>{MENU}<p>{NOTE}</p></div></div>
        <div><div><b>ann</b><p>{NOTE}</p></div><div><b>bo</b><p>{NOTE}</p></div></div><div>{NOTE}</div>""",
    "bare sections": f"{MENU}<div><div>{TITLE}{PARAGRAPHS[0]}</div><div>{''.join(PARAGRAPHS[1:])}</div></div>{MENU}",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{NOTE}<tr><td colspan=3>{NOTE}</table>",
    "title apart": f'<div>{MENU}</div><div>{TITLE}<div class="x1">{BODY}</div></div><div>{NOTE}</div>',
    "split article": f"""{MENU}<div>{TITLE}<div class="x1">{FIRST_PART}</div><div class="x2">{NOTE}</div>
        <div class="x1">{SECOND_PART}</div></div>""",
    "page-wide form": f'<form><div class="with-sidebar"><nav>{MENU}</nav><div>{TITLE}{BODY}</div></div></form>',
    "comments as articles": f'<article>{TITLE}{BODY}</article><section id="comments"><article>{CHATTER}</article>',
    "links and forms inside": f"<article>{TITLE}{BODY}{MENU}<form><label>{NOTE}</label></form><p hidden>{NOTE}</p>",
    "unclosed": f"<nav>{MENU}</nav><article>{TITLE}"
    + "".join(f"<p><b>{block}<br>" for block in BLOCKS[1:]),
    "wrapper and long comments": f"""<div class="layout sidebar-left"><main>{TITLE}{BODY}</main></div>
        <section id="comments">{CHATTER * 3}</section>""",
    "open for comments": f'<article class="comments-open">{TITLE}{BODY}</article><div id="comments">{CHATTER * 3}',
    "form without h1": f'<form><div class="menu">{MENU}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div></form>',
    "wrapper without h1": f"""<div class="content-sidebar-wrap"><article><h2>{BLOCKS[0]}</h2>{BODY}</article>
        <aside>{CHATTER}</aside></div><footer>{NOTE}</footer>""",
    "comments inside": f"<article>{TITLE}{BODY}<section><h2>2 replies</h2>{f'<article>{CHATTER}</article>' * 2}",
    "header of main": f"<header>{NOTE}</header><main><header>{TITLE}</header>{BODY}</main>",
    "title before article": f"<nav>{MENU}</nav><main>{TITLE}<article>{BODY}</article></main>",
    "linked title": f'<article><h1><a href="/story">{BLOCKS[0]}</a></h1>{BODY}</article>',
    "named anchor": f'<div>{MENU}</div><div><h1><a name="top">{BLOCKS[0]}</a></h1>{BODY}</div>',
    "double breaks": f"<div>{MENU}</div><div>{'<br> <br/>'.join(BLOCKS)}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = f'<head><title>{NOTE}</title><style>p{{margin:0}}</style><script>var end="</p>{NOTE}";</script></head>'
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- {NOTE} -->{LAYOUTS[layout]}"
        ).split("\n\n")
        == BLOCKS
    )


def test_prefers_short_article_over_longer_unlabelled_comments():
    comments = f"<div><b>ann</b>{CHATTER}</div>" * 3
    page = f"<div>{NOTE}</div><div><div>{TITLE}{PARAGRAPHS[0]}</div><div>{comments}</div></div><div>{NOTE}</div>"
    assert extract_page_text(page).split("\n\n") == BLOCKS[:2]


def test_returns_empty_text_for_boilerplate_only_page_with_headings():
    comments = (
        f'<section id="comments"><h2>Replies</h2><article>{CHATTER}</article></section>'
    )
    assert (
        extract_page_text(
            f'<div class="masthead"><h1>Site</h1></div><nav>{MENU}</nav>{comments}'
        )
        == ""
    )
    assert (
        extract_page_text(
            f"<nav>{MENU}</nav>{comments}<form><h2>Write to us</h2><p>{NOTE}</p></form>"
        )
        == ""
    )


def test_normalises_entities_whitespace_and_inline_markup():
    page = "<p> caf&eacute; &amp;amp;\n\t&#x1F600;&nbsp;&lt;b&gt; un<i>bro</i>ken <a href='/'>link</a><br>on </p>"
    assert extract_page_text(page) == "café &amp; \U0001f600 <b> unbroken link on"


def test_threshold_separates_dense_and_sparse_lines():
    assert cluster_threshold(np.array([0.1, 5, 0, 4, 6, 0.5])) == 4
    assert cluster_threshold(np.array([5.0, 4, 6, 5])) == 4
    assert gaussian_smooth(np.full(2, 3.0)) == pytest.approx(3)
    assert gaussian_smooth(np.eye(9)[4])[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a> </html> <h1> <section> <![x <!-- &# < x".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_handles_malformed_html(fragments):
    assert (text := extract_page_text("".join(fragments))) == text.strip()


def test_handles_edge_case_rows(spark):
    long_page_blocks = [prose(RNG, 30) for _ in range(5000)]
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "no markup": "no markup",
        "cut off" + "<!--" * 50_000: "cut off",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A�",
        "<div>" * 20_000 + "deep": "deep",
        "".join(f"<p>{block}" for block in long_page_blocks): "\n\n".join(
            long_page_blocks
        ),
    }
    df = spark.createDataFrame(
        [(html, "clash", None) for html in expected_by_html] * 2,
        "html string, text string, url string",
    )
    extracted_df = extract_main_text(df.coalesce(2))
    assert (
        extracted_df.collect()
        == [(html, None, text) for html, text in expected_by_html.items()] * 2
    )
    assert extract_main_text(df.limit(0)).isEmpty()


SENTENCES = (
    "The river rose overnight and covered the lower road, so the market moved uphill. "
    * 3
    + "All came."
)


@pytest.mark.parametrize(
    "name",
    [
        "layout has-sidebar",
        "contentWithSidebar",
        "tag-cookies category-legal",
        "no-ads",
    ],
)
def test_ignores_incidental_boilerplate_keywords_in_class_names(name):
    page = f'<div class="{name}"><div><p>{SENTENCES}</p></div><div class="sidebar has-icons">Read on.</div></div>'
    assert extract_page_text(page) == SENTENCES


def test_heading_anchors_and_table_headers_are_not_boilerplate():
    table = '<table><tr class="header"><th>Depth</th></tr><tr><td>2 m</td></tr></table>'
    page = f'<article><p>{SENTENCES}</p><h2 id="related-work">Related work</h2>{table}</article>'
    assert extract_page_text(page).split("\n\n") == [
        SENTENCES,
        "Related work",
        "Depth",
        "2 m",
    ]


def test_keeps_post_header_and_removes_site_header():
    post = f'<div class="post"><header class="entry-header"><h1>Flood</h1></header><p>{SENTENCES}</p></div>'
    assert (
        extract_page_text(
            f'<header class="site-header"><h1>Valley News</h1></header>{post}'
        )
        == f"Flood\n\n{SENTENCES}"
    )
