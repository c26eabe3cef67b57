"""Tests for the min-cut solver and main text extraction. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersync.llm import queries
from ledgersync.llm.html_blocks import parse_page
from ledgersync.llm.main_text import (
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from ledgersync.llm.min_cut import find_min_cut_source_side
from ledgersync.llm.page_layout import PRIOR_WEIGHTS, PageLayout
from tests.llm.corpora import get_executed_plan, prose, with_conflicting_columns
from tests.support import assert_rows, make_df

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
ONE, TWO, THREE, REMARK = (" ".join(prose(seed, 45).split()) for seed in range(4))
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
STORY_HTML = (
    f"<h1>A headline</h1><p>{ONE}<p>Yes.<h2>Part two</h2><p>{TWO}</p>"
    f"<ul><li>first point<li>second point</ul><blockquote>A quote</blockquote><p>{THREE}</p>"
)
STORY_LINES = [
    "A headline",
    ONE,
    "Yes.",
    "Part two",
    TWO,
    "first point",
    "second point",
    "A quote",
]
STORY_TEXT = "\n".join([*STORY_LINES, THREE])
HTML_FRAGMENTS = [
    *"<>/![]-&#;=\"' x9",
    *"p div a svg script CDATA <![ <!-- <? </ &#".split(),
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>The site</h1>{NAV_LINKS_HTML}</header><main><article>{STORY_HTML}</article>
        <aside><p>{REMARK}</p></aside></main><div>Loose words.</div><footer>{REMARK}</footer>""",
    "class names": f"""<div id="topMenu">{NAV_LINKS_HTML}</div><div class="cookie-bar"><p>{REMARK}</div>
        <div class="post-body">{STORY_HTML}</div><div class="sidebar"><p>{REMARK}</p></div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div><div>We use cookies to improve this site.</div></div>
        <div>{STORY_HTML}</div><div><div><p>Nice post, thanks.</p></div><div><p>I do not agree at all.
        </p></div></div><div>{NAV_LINKS_HTML}<p>© 2020 Example. All rights reserved.</p></div>""",
    "long comments": f"""<article>{STORY_HTML}<section id="comments"><h3>Comments</h3>
        {f'<article class="comment-content"><p>{REMARK}</p></article>' * 20}</section></article>""",
    "intrusions": "<article>"
    + STORY_HTML.replace(
        "<h2>", f'<div class="ad">{REMARK}</div><form><p>Your mail</p></form><h2>'
    )
    + f'<p hidden>{REMARK}</p><script>document.write("<p>{REMARK}</p>")</script></article>',
    "wrapped in a form": f'<form><div class="has-sidebar"><nav>{NAV_LINKS_HTML}</nav><div>{STORY_HTML}</form>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{STORY_HTML}<td>{NAV_LINKS_HTML}<tr><td>© 2020 Example</table>",
    "unnamed comments": f"""<div class="x1"><p>{REMARK}</p></div><div class="x2">{STORY_HTML}</div>
        <div class="x3">{f'<div><a href="/u">someone</a><p>{REMARK}</p></div>' * 9}</div>
        <div class="x4"><p>{REMARK}</p></div>""",
    "tagged article": f'<article class="tag-social">{STORY_HTML}</article><p id="comments">{REMARK * 9}',
    "own header": "<article><header>" + STORY_HTML.replace("</h1>", "</h1></header>"),
    "nested header": "<article><div><header>"
    + STORY_HTML.replace("</h1>", "</h1></header>"),
    "header in main": "<main><header>" + STORY_HTML.replace("</h1>", "</h1></header>"),
    "named header": '<div class="post"><div class="entry-header">'
    + STORY_HTML.replace("</h1>", '</h1></div><div class="entry-content">'),
    "site header in main": f"<main><header><h1>The site</h1></header><div>{STORY_HTML}</div></main>",
    "named subheading": "<main>"
    + STORY_HTML.replace("<h2>", '<h2 id="related-work" class="header">'),
    "topics as classes": f"""<header><h1>The site</h1></header><div class="page has-sidebar">
        <article class="category-social tag-cookies">{STORY_HTML.replace("h1>", "h2>")}</article>
        <aside><p>{REMARK}</p></aside></div>""",
    "commentary": "<article>"
    + STORY_HTML.replace(f"<p>{TWO}", f'<p class="commentary">{TWO}'),
    "comments as articles": f"""<main><article>{STORY_HTML}</article><section><h2>2 Comments</h2>
        {f"<article><p>{REMARK}</p></article>" * 2}</section></main>""",
    "comments by title": f"""<article>{STORY_HTML}<div><h3>Kommentare</h3>
        {f"<div><p>{REMARK}</p></div>" * 2}</div></article>""",
}


@pytest.fixture(scope="module")
def learned(spark, samples):
    return fit_block_weights(queries.read(spark, f"{samples}/sf0.01", "pages"))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_and_breaks_ties_toward_content(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), -sum(labels)

    optimal_labels = min(itertools.product([False, True], repeat=7), key=compute_cost)
    assert tuple(find_min_cut_source_side(node_scores, edges)) == optimal_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learned):
    page = (
        f"<html><head><title>Title</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_page_text(page, PRIOR) == STORY_TEXT
    assert extract_page_text(page, learned) == STORY_TEXT


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Syntax</h1><p>{ONE}<section><h2>Comments</h2><p>{TWO}</section></article>"
    assert extract_page_text(page, PRIOR) == f"Syntax\n{ONE}\nComments\n{TWO}"


def test_neighbor_edges_keep_low_scoring_block(monkeypatch):
    page = f'<article><p>{ONE}</p><p><a href="/x">The full report</a></p><p>{TWO}</p></article>'
    assert extract_page_text(page, PRIOR) == f"{ONE}\nThe full report\n{TWO}"
    monkeypatch.setattr(PageLayout, "ties", lambda layout: [])
    assert extract_page_text(page, PRIOR) == f"{ONE}\n{TWO}"


def test_parses_character_references_whitespace_and_inline_markup():
    page = """<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; un<b>bro</b>ken<!-- <p>no</p> --> 1 < 2 &am
        <br>same<br> <br>next<span style="display: none">no</span><div title="a>b">last"""
    expected = ["a&b <i> é😀 unbroken 1 < 2 &am same", "next", "last"]
    assert [block.text for block in parse_page(page)[1]] == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), PRIOR)


@pytest.mark.parametrize(
    "markup",
    [
        "<![]>",
        "<![x[y]]>",
        "<![ if IE]>",
        "<![CDATA[a > b]]>",
        "<b hidden><b>no</b> no</b>",
    ],
)
def test_strips_marked_sections_and_nested_hidden_text(markup):
    assert [block.text for block in parse_page(f"<p>one {markup} two")[1]] == [
        "one two"
    ]


def test_handles_edge_case_pages_without_shuffle():
    nested_page = "<article>" + "<div>" * 20_000 + ONE + "</span>" * 20_000
    long_page = "<article>" + f"<p>{TWO}" * 20_000
    huge_char_ref_page = f"<article><p>{ONE}&#{'0' * 5000}65;&#{'9' * 5000};"
    expected_by_html = {
        None: "",
        "": "",
        NAV_LINKS_HTML: "",
        ONE: ONE,
        nested_page: ONE,
        long_page: "\n".join([TWO] * 20_000),
    }
    expected_by_html[huge_char_ref_page] = ONE + "A\N{REPLACEMENT CHARACTER}"
    pages_df = make_df(
        "page_id long, html string", [*enumerate(expected_by_html), (3, ONE)]
    )
    pages_df = with_conflicting_columns(pages_df, "text", "key", "features")
    extracted_df = extract_main_text(pages_df, fit_block_weights(pages_df))
    assert_rows(
        extracted_df, "page_id text", [*enumerate(expected_by_html.values()), (3, ONE)]
    )
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_fit_returns_prior_weights_only_for_empty_input(learned):
    pages_df = make_df("page_id long, html string", [])
    assert fit_block_weights(pages_df).tolist() == PRIOR.tolist() != learned.tolist()
    assert extract_main_text(pages_df, PRIOR).isEmpty()


def test_page_texts_query_extracts_exact_article_text(spark, samples):
    expected = []
    for page in queries.read(spark, f"{samples}/sf0.1", "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(
        queries.page_texts(spark, f"{samples}/sf0.1"),
        "page_id url text n_chars",
        expected,
    )
