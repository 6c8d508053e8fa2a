"""Tests for HTML parsing, sum-product message passing and main-text extraction from unseen layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressmark.llm import dom, jobs
from pressmark.llm.layouts import generate_synthetic_pages
from pressmark.llm.main_text import Forest, fit_content_model, sum_product
from tests.llm.support import make_dataframe
from tests.support import evaluate, read_rows, collect_tuples

# All article text and reader comments below are synthetic.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers had warned for years that the old dyke was too low. Work on a new one begins in spring, they said."
STORY = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = (
    f"Flood in the valley\n\n{FIRST_PARAGRAPH}\n\nWhat next\n\n{SECOND_PARAGRAPH}"
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
COMMENT = "<div><b>Kim</b><p>I saw it myself and it was far worse than this says. Someone should resign.</p></div>"
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    f'<section id="comments">{COMMENT * 9}</section></main><aside><p>{SECOND_PARAGRAPH}!</p></aside><footer>Imprint</footer>',
    f'<div class="cookieBanner"><p>We use cookies.</p></div><div class="page has-sidebar"><div class="entry-content">'
    f'{STORY}<div class="share">Share this story.</div></div><div id="sidebar"><p>{FIRST_PARAGRAPH}?</p></div></div>',
    f"<div>{MENU}</div><div><div>{STORY}</div><div><h3>Replies</h3>{COMMENT * 3}</div></div><div>© 2024 Daily.</div>",
    f"<table><tr><td>{MENU}<td>{STORY}</table><p>© Daily. All rights reserved.</p>",
    f'<article>{STORY}<div class="ad">Buy boots now. They keep you dry.</div>'
    "<form><p>Sign up.</p><input></form></article>",
    f"<form><nav>{MENU}</nav><div>{STORY}</div></form>",
    f"<main><article>{STORY}</article><section><article>{COMMENT}</article>{COMMENT}</section></main>",
    f'<div>{STORY}</div><div><article><h3><a href="/">Next story</a></h3><p>{FIRST_PARAGRAPH}..</p></article></div>',
    f"<div>{MENU}</div>{STORY}<hr><div>© Daily</div>",
    f'<div class="content-sidebar-wrap"><article>{STORY}</article><aside>{FIRST_PARAGRAPH}!</aside></div><footer>{SECOND_PARAGRAPH}!',
    f'<nav>{MENU}</nav><main><article class="post comments-open">{STORY}</article></main><footer>{SECOND_PARAGRAPH}!</footer>',
    f'<article>{STORY}</article><div class="related"><article><h1>Next</h1><p>{FIRST_PARAGRAPH * 9}</p></article></div>',
    "<article>" + STORY.replace("<h2>", '<h2 id="social-effects">') + "</article>",
    STORY,
    f"<article>{STORY}<div><h3>Replies</h3>{COMMENT * 3}</div></article>",
    f"<article>{STORY}<section><h2>What readers say</h2>{COMMENT * 2}</section></article>",
    f'<article>{STORY}<div class="box">Buy boots now. They keep you dry. <a href="/shop">Shop</a></div></article>',
    f"<article>{STORY}<p>© 2024 Daily. All rights reserved.</p></article>",
    f"<main>{MENU}{STORY}</main>",
    "<article><header>" + STORY.replace("<h2>", "</header><h2>") + "</article>",
    "<article>"
    + STORY.replace("The river", '<span class="share-price">The river</span>')
    + "</article>",
    *(
        f"<nav>{MENU}</nav><article>"
        + STORY.replace("<h2>", f'<section id="{name}"><h2>')
        + "</section></article>"
        for name in ("side-effects", "legal-history", "legal")
    ),
    f'<article>{STORY}<div class="ad-skyscraper">Buy boots now. They keep you dry.</div></article>',
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        make_dataframe(
            spark, [(None,), ("",), ("<article",), ("<article",)], "html string"
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n\t d<br>e<br> <BR>&lt;f&gt; &amp;amp; &copy2020&nbsp;g",
            ["a bc d e", "<f> &amp; ©2020 g"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><!-->a < b',
            ["a < b"],
        ),
        (
            '<p title="a > b">x<span hidden>y<span>y</span>y</span>z</p><div style="display: none"><p>y</div>',
            ["xz"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></p>d<hr>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "a<svg><svg/><svg></svg><text>x</text></svg>b<template><template></template>x</template>c",
            ["abc"],
        ),
        (
            'a<script src=/x/>x</script>b<script src="x"/>c<video>No player.</video></br>d',
            ["abc d"],
        ),
        ('<pre><span class="comment"># first</span> x = 1</pre>', ["# first x = 1"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'7' * 5000}; &#{'0' * 5000};",
            ["A \ufffd \ufffd"],
            id="long references",
        ),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert list(filter(None, dom.parse(page).text)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&=\"' x",
                *"<p> </p> <li> <td> </div> <a <!-- <svg> </i>".split(),
                "<i hidden>",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    tree = dom.parse("".join(fragments))
    assert all(
        tree.depth[node] == tree.depth[parent] + 1
        for node, parent in enumerate(tree.parent)
        if node
    )


def test_sum_product_matches_enumeration():
    forest = Forest(["<div><p>a<p>b</div>c", None, "d"])
    rng = np.random.default_rng(0)
    evidence, coupling = rng.normal(0, 2, (2, forest.size))
    labels = np.array(list(product([0, 1], repeat=forest.size)))
    matches_parent = (labels == labels[:, forest.parent]) & (
        np.arange(forest.size) != forest.root
    )
    weight = np.exp(labels @ evidence + matches_parent @ coupling)
    marginals, agreement, log_partition = sum_product(forest, evidence, coupling)
    assert marginals == pytest.approx(weight @ labels / weight.sum())
    assert agreement == pytest.approx(weight @ matches_parent / weight.sum())
    assert log_partition == pytest.approx(np.log(weight.sum()))


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_hand_written_layouts(model, page):
    assert model.extract([page]).to_pylist() == [STORY_TEXT]


def test_extracts_main_text_from_held_out_layouts(model):
    pages, texts = zip(*generate_synthetic_pages(300, first=10_000))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(model.extract(pages).to_pylist(), texts)
            ]
        )
        > 0.9
    )


def test_handles_edge_case_pages(spark, model):
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "<div>" * 3000 + STORY,
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        FIRST_PARAGRAPH,
    ]
    assert evaluate(spark, model.main_text, pages) == [
        "",
        "",
        "",
        STORY_TEXT,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
    ]
    assert (
        not make_dataframe(spark, [], "html string")
        .select(model.main_text("html"))
        .collect()
    )


def test_custom_labels_determine_extracted_content(spark):
    rows = [
        (f"<h1>Title {n}</h1><p>{FIRST_PARAGRAPH}</p>", FIRST_PARAGRAPH)
        for n in range(30)
    ] + [("<p>unlabelled", None)]
    body_model = fit_content_model(
        make_dataframe(spark, rows, "html string, body string"),
        label="body",
        practice=0,
    )
    assert body_model.extract(
        [f"<h1>Another title</h1><p>{SECOND_PARAGRAPH}</p>"]
    ).to_pylist() == [SECOND_PARAGRAPH]


def test_job_extracts_exact_article_text(spark, small):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_rows(small, "pages")
    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in pages
    ]
    assert collect_tuples(jobs.extract_main_text(spark, small)) == sorted(expected)
