"""Tests that extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import jobs
from sheafline.llm.html_extraction.classifier import (
    fit_log_odds_from_counts,
    fit_block_log_odds,
)
from sheafline.llm.html_extraction.extraction import (
    extract_main_text,
    extract_page_text,
)
from sheafline.llm.html_extraction.min_cut import solve_min_cut
from sheafline.llm.tables import read_table
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns

ONE, TWO, OTHER = (generate_text(seed, 40) + "." for seed in range(3))
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href='/b'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
EXPECTED_ARTICLE_BLOCKS = ["Title", ONE, "Short.", TWO]

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU_HTML}</header><div class=cookie-notice><p>{OTHER}</div><main>"
        f"<article>{ARTICLE_HTML}</article><section id=comments><article><p>{OTHER * 9}</article>"
        f"</section></main><aside><p>{OTHER}</aside><form><p>Sign up<input></form>"
        f"<footer>{OTHER}</footer>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<div class=adSlot>{OTHER}</div>"
        f"<p hidden>{OTHER}<p>Short.<p>{TWO}</p>{MENU_HTML}<footer>Tags</footer></article>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "nameless divisions": (
        f"<div class=x1>{MENU_HTML}</div><div class=x2>We use cookies.</div><div class=x3><div>{ARTICLE_HTML}"
        f"</div><div><h3>2 replies</h3><div><b>Ann</b><p>{OTHER}</div></div></div>"
        "<div>© Site</div>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "long nameless comments": (
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>"
        f"<div>{f'<div><span>Ann</span><p>{OTHER}</div>' * 30}</div>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a> © Site</table>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "page inside a form": (
        f"<body class=menu-open><form><div class=has-sidebar>{ARTICLE_HTML}</div><nav>Back</nav></form>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "inline wrappers and qualifying names": (
        f"<main><header><h1><a href=/>Title</a></h1></header><article class='post tag-social'>"
        f"<p><span>{ONE}</span><p><span class=ad>{OTHER}</span><p><span>{TWO}</span></article>",
        ["Title", ONE, TWO],
    ),
    "lists, tables and quotes": (
        f"<article><p>{ONE}<h2>Part</h2><ul><li>a<li>b</ul><table><tr><td>1<td>2</table>"
        f"<blockquote>Said</blockquote><p>See <a href=/>this</a> for <i>m</i>ore.</article>",
        [ONE, "Part", "a", "b", "1", "2", "Said", "See this for more."],
    ),
    "broken markup": (
        "<title>No</title><script>'<p>no</p>'</script><ARTICLE></div><p title='a>b'> 1 < 2 &amp;lt;"
        f"\n &#233;&nbsp;&#{'9' * 5_000};<br>x<!-- <p>no --><p>{ONE}<style>p {{",
        ["1 < 2 &lt; é � x", ONE],
    ),
    "bare text": ("Only this.", ["Only this."]),
    "no article": (f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>", []),
}


@pytest.fixture(scope="module")
def learned_odds(spark, small_tables):
    return fit_block_log_odds(
        read_table(spark, small_tables, "pages"), sample_pages=100
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_with_default_and_fitted_log_odds(layout, learned_odds):
    page, expected_blocks = PAGES[layout]
    assert learned_odds != fit_log_odds_from_counts()
    assert (
        extract_page_text(page, fit_log_odds_from_counts())
        == extract_page_text(page, learned_odds)
        == "\n\n".join(expected_blocks)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(terminals, edges):
    def compute_cost(labels) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(itertools.compress(terminals, labels)), sum(labels)

    all_labellings = itertools.product((0, 1), repeat=7)
    assert compute_cost(solve_min_cut(terminals, edges)) == min(
        map(compute_cost, all_labellings)
    )


def test_job_extracts_each_sample_article(spark, small_tables):
    actual = {
        row.page_id: row for row in jobs.page_texts(spark, small_tables).collect()
    }
    for page in read_sample_rows(small_tables, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))


def test_handles_edge_case_rows(spark):
    large_page = "<article>" + "<div>" * 5_000 + "<p>A line." * 30_000
    rows = [
        (None, None),
        (1, ""),
        *[(2, ARTICLE_HTML)] * 2,
        (3, large_page),
        (4, "<a " * 100_000),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id int, html string")
    )
    result_df = extract_main_text(pages_df.withColumnRenamed("hash", "text"))
    article_text = "\n\n".join(EXPECTED_ARTICLE_BLOCKS)
    expected = [
        "",
        "",
        article_text,
        article_text,
        "\n\n".join(["A line."] * 30_000),
        "",
    ]
    assert [row.text for row in result_df.collect()] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
