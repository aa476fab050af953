"""All pages in these tests are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.rows import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, read_table_rows
from twinsift.llm import queries
from twinsift.llm.main_text import PRIOR, Page, extract_main_text, fit_block_classifier
from twinsift.llm.min_cut import min_cut_source_side

PAGES_SCHEMA = "page_id bigint, url string, html string"

FIRST = generate_text(1, 60)
LAST = generate_text(2, 45)
OTHER = generate_text(3, 25)
BODY = f"<p>{FIRST}<p>Yes.<ul><li>one<li>two</ul><h2>More</h2><p><a href=x>A link</a><p>{LAST}</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
TEXT = f"Title {FIRST} Yes. one two More A link {LAST}"
LINKS = "<ul>" + "<li><a href=/>Some page</a>" * 5 + "</ul>"
COMMENTS = f"<article><p>{generate_text(4, 300)}</p></article>" * 2
SITE = f"<header><h1>Site</h1></header><nav>{LINKS}</nav>"
POST = f"<h2>Title</h2>{BODY}"


def make_article_variant(old: str, new: str) -> str:
    return f"<article>{ARTICLE.replace(old, new)}</article>"


LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article>{ARTICLE}"
    f"</article><section id=comments>{COMMENTS}</section></main><aside>{OTHER}</aside><footer>c",
    "names": f"<div class=siteHeader>{OTHER}</div><div class='post has-sidebar'>{ARTICLE}</div>"
    f"<div class=cookie-bar>{OTHER}</div><div class=comment-list>{COMMENTS}</div>",
    "no hints": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div><p>{OTHER}</p>{LINKS}</div></div>"
    f"<div><p>{OTHER}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{OTHER}</table>",
    "inserts": f"<article><header><h1>Title</h1></header><div class=ad>{OTHER}</div>{BODY}"
    f"<div>{LINKS}</div><form><label>Name</label></form><p hidden>{OTHER}</p><footer>x</article>",
    "in a form": f"<form><div class=sidebar-layout><div>{ARTICLE}</div></div>{LINKS}</form>",
    "teasers": f"<article><p>{OTHER}</article><article>{ARTICLE}</article><article><p>{OTHER}",
    "title before": f"<main><h1>Title</h1><article>{BODY}</article><div>{OTHER}</div></main>",
    "sections": f"<div>{LINKS}</div><section>{ARTICLE.replace('<h2>', '</section><section><h2>')}",
    "site title": f"<div><h1>Site</h1></div><article>{ARTICLE}</article>",
    "unnamed comments": f"<div>{ARTICLE}</div><div>"
    + f"<div><p>{OTHER}</p></div>" * 9
    + "</div>",
    "glued names": f"<div id=topnav>{OTHER}</div><div id=maincontent>{ARTICLE}<div class=sharebar>"
    f"{OTHER}</div></div><ol class=commentlist><li>{generate_text(4, 900)}</ol>",
    "closing heading": f"<article>{ARTICLE}<h2>3 comments</h2>{COMMENTS}<p>{OTHER}</article>",
    "headed section": f"<main><div>{ARTICLE}</div><div><h3>Comments (2)</h3><p>{OTHER}</div>",
    "advert label": f"<article>{ARTICLE}<div>Advertisement<br><a href=x>Buy</a></div></article>",
    "lesser title": f"<div>{LINKS}</div><div><h2>Title</h2><div class=entry>{BODY}</div></div>",
    "longer neighbour": f"<div><p>{generate_text(4, 220)}</div><div role=main>{ARTICLE}</div>",
    "named wrapper": f"{SITE}<div class=content-sidebar-wrap><article>{POST}</article>"
    f"<aside>{OTHER}</aside></div><section id=comments>{COMMENTS}</section>",
    "named article": f"{SITE}<article class='post comments-open'>{POST}</article><footer>{OTHER}",
    "named wrapper of no article": f"{SITE}<div class=page-sidebar><div>{POST}</div></div>",
    "subject of a section": make_article_variant(
        "<h2>", "<section id=social-impact><h2>"
    ),
    "subject of a heading": make_article_variant("<h2>", "<h2 id=related-work>"),
    "subject of a word": make_article_variant(
        "Yes.", "<span class=share-price>Yes</span>."
    ),
    "odd name of an advert": make_article_variant(
        "<h2>", "<div class=ad-leader>Buy two, pay one</div><h2>"
    ),
    "notice in a paragraph": make_article_variant(
        "Yes.", "Yes.<noscript><div>Enable scripts.</div></noscript>"
    ),
    "titled teaser": f"{SITE}<div class=related><article><h2>Other</h2><p>{OTHER}</article></div>"
    f"<article>{POST}</article>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, sample_dir):
    if request.param == "prior":
        return np.array([*PRIOR.values()])
    return fit_block_classifier(queries.read(spark, sample_dir, "pages"))


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
@settings(database=None, deadline=None, max_examples=300)
def test_min_cut_matches_brute_force(gains, edges):
    def objective(labels):
        cut = sum(
            capacity for left, right, capacity in edges if labels[left] != labels[right]
        )
        return sum(gain for gain, keep in zip(gains, labels) if keep) - cut, -sum(
            labels
        )

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert Page(LAYOUTS[layout]).main_text(weights) == TEXT


def test_neighbour_smoothing_keeps_block_rejected_by_classifier(weights):
    page = Page(LAYOUTS["no hints"])
    unsmoothed = [
        block.text
        for block, gain in zip(page.blocks, page.features @ weights)
        if gain > 0
    ]
    assert "A link" not in unsmoothed and "A link" in page.main_text(weights)


def test_neighbour_smoothing_can_override_boilerplate_class_name(weights):
    page = Page(
        make_article_variant(
            "<h2>", f"<p class=notice>{generate_text(5, 2000)}</p><h2>"
        )
    )
    assert generate_text(5, 2000) in page.main_text(weights)


def test_keeps_article_text_containing_boilerplate_keywords(weights):
    lines = ["Title", "3 comments", f"Sponsored {FIRST}.", "Comments on style", LAST]
    page = "<article><h1>{}</h1><h4>{}</h4><p>{}<h2>{}</h2><p>{}</article>".format(
        *lines
    )
    assert Page(page).main_text(weights) == " ".join(lines)


def test_strips_markup_decodes_entities_and_collapses_whitespace(weights):
    page = (
        "<title>no</title><script>'</p>no'</script><article><p> a<b>b</b><i>c<br>d\n\te&amp;lt;"
        "<!-- no --><style>no</style>&#233;&#x1F600;</span><p>f < g"
        "<pre><span class=comment>h</span>i"
    )
    assert Page(page).main_text(weights) == "abc d e&lt;é\U0001f600 f < g hi"


TAGS = [*re.findall("<[^>]+>", "".join(LAYOUTS.values())), *"<&a", "<![", "&#"]


@given(st.lists(st.sampled_from(TAGS)))
@example(["<![", "<p>", "&#", "1" * 5000, "&#", "0" * 5000])
@settings(database=None, deadline=None, max_examples=300)
def test_malformed_html_does_not_raise(fragments):
    Page("".join(fragments)).main_text(np.array([*PRIOR.values()]))


def test_extracts_text_from_edge_case_pages(spark):
    cases = [(None, ""), ("", ""), (f"<nav>{OTHER}</nav>", ""), ("plain", "plain")]
    cases += [
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>x" * 20_000, " ".join("x" * 20_000)),
    ]
    rows = [(n or None, None, *case) for n, case in enumerate(cases)] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    weights = fit_block_classifier(create_df(spark, [], PAGES_SCHEMA))
    assert weights.tolist() == [*PRIOR.values()]
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA), weights).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, sample_dir), expected)
