"""Test that the highest-scoring region of a page is its article. All pages are synthetic."""

import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import create_df, collect_tuples
from tillvoice.llm.html_tokens import LINK_TEXT, TEXT
from tillvoice.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    extract_page_text,
    train_weights,
    weights_from_counts,
)

PRIOR_WEIGHTS = weights_from_counts(Counter(), Counter())
ARTICLE_HTML = "<h1>Rain  at last</h1><p>It rained on <a href=x>Tuesday</a>,\n and all day long.<p>End</p>"
ARTICLE_TEXT = "Rain at last\nIt rained on Tuesday, and all day long.\nEnd"
FILLER_TEXT = "word " * 300
LINKS_HTML = "<div><ul>" + "<li><a href='/'>More news</a></li>" * 8 + "</ul></div>"


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_region_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{FILLER_TEXT}</header><article>{ARTICLE_HTML}</article><div>{FILLER_TEXT}</div>",
        f"<main><p>{FILLER_TEXT}</p><article>{ARTICLE_HTML}</article></main>",
        f"<form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main></div></form>",
        f"<article>{ARTICLE_HTML}</article><section id=comments><article>{FILLER_TEXT}</article></section>",
        "<article>"
        + ARTICLE_HTML.replace(
            "<p>", f"<aside>{LINKS_HTML}</aside><p class='ad'>Buy<p>", 1
        ),
        f"{LINKS_HTML}<div>{ARTICLE_HTML}</div>{LINKS_HTML}<div>Imprint</div>",
        f"<div class=cookieBanner>{FILLER_TEXT}</div><div>{ARTICLE_HTML}</div><p hidden>{FILLER_TEXT}",
        f"<title>T</title><script>a='</p><p>{FILLER_TEXT}'</script><!-- <p>{FILLER_TEXT} -->{ARTICLE_HTML}",
    ],
)
def test_removes_boilerplate(html):
    assert extract_page_text(html, PRIOR_WEIGHTS) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<form id=page><nav>{FILLER_TEXT}</nav><article>{ARTICLE_HTML}</article></form>",
        f"<form><label>Search</label><div>{ARTICLE_HTML}</div><footer>{FILLER_TEXT}</footer></form>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{FILLER_TEXT}</div>",
        f"<form><div class=sidebar-left>{ARTICLE_HTML}<aside>{FILLER_TEXT}</aside></div></form><div>Imprint",
        f"<div class=masthead><h1>Daily</h1><p>News</div><form>{ARTICLE_HTML}</form>",
        f"<div class=promo><h1>Sale</h1><p>{FILLER_TEXT}</div><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div><article><a href=x>Another story</a></article></div>",
        f"<div role='main'>{ARTICLE_HTML}</div><div>{FILLER_TEXT}</div>",
    ],
)
def test_extracts_article_despite_misleading_markup(html):
    assert extract_page_text(html, PRIOR_WEIGHTS) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<aside>{ARTICLE_HTML}</aside>",
        f"<div hidden>{ARTICLE_HTML}</div>",
        "<form><h1>Sign in</h1>Name</form>",
    ],
)
def test_removes_boilerplate_containing_headline(html):
    assert extract_page_text(html, PRIOR_WEIGHTS) == ""


@pytest.mark.parametrize(
    "listing", ["<ul><li>a<li>b</li></ul>", "<table><tr><td>a<td>b</table>"]
)
def test_lists_and_tables_do_not_truncate_untagged_article(listing):
    html = f"{LINKS_HTML}<div>{ARTICLE_HTML}{listing}<p>That was all.</p></div>{LINKS_HTML}"
    assert (
        extract_page_text(html, PRIOR_WEIGHTS) == f"{ARTICLE_TEXT}\na\nb\nThat was all."
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;lt; &eacute;&#x1F600;&nbsp; 1 < 2</p>", "a&lt; é😀 1 < 2"),
        ("<P TITLE='a>b'>un<B>bro</B>ken<br/>line</div></b>", "unbroken\nline"),
        ("<article><p>cut short <a href='", "cut short"),
        ("<article><header><h1>Head</h1></header><p>a<p>a</article>", "Head\na\na"),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
)
def test_markup_is_decoded(html, text):
    assert extract_page_text(html, PRIOR_WEIGHTS) == text


def test_pathological_markup_takes_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>",
        "</b>",
        "<",
        "<a b='",
        "<!--",
        "<p><b>",
        "<script ",
        "<a b= ",
    ):
        extract_page_text(fragment * 40_000, PRIOR_WEIGHTS)
    assert time.process_time() - start_time < 20


def test_training_on_labelled_pages_learns_table_cell_content(spark):
    prefix = "<p>Welcome to our site</p><hr>"
    cells = "<td>one two</td><td>three</td><td>four 4</td>"
    page = f"{prefix}{cells}<hr><p>Goodbye</p>"
    labelled_rows = [(page, len(prefix), len(prefix + cells))] * 50
    weights = train_weights(
        create_df(spark, "html string, a int, b int", labelled_rows), ("a", "b")
    )
    assert extract_page_text(page, PRIOR_WEIGHTS) == "Welcome to our site"
    assert extract_page_text(page, weights) == "one two\nthree\nfour 4"
    assert all(
        (weight > 0) == (kind.name in (TEXT, LINK_TEXT))
        for kind, weight in weights.items()
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    pages_df = odd_docs.withColumn("html", odd_docs["text"])
    extracted_df = pages_df.select(
        "doc_id", extract_main_text("html", train_weights(pages_df))
    )
    assert collect_tuples(extracted_df) == [
        (doc_id, " ".join((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert train_weights(no_docs.toDF("page_id", "html")) == PRIOR_WEIGHTS
