"""Test HTML extraction on handwritten pages and message passing against brute-force enumeration."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tickloom.llm.dom import parse_page
from tickloom.llm.html_extraction import (
    PRIOR_MODEL,
    PageTrees,
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from tickloom.llm.queries import page_texts, read_corpus_table
from tickloom.llm.tree_model import Forest, TreeModel

# Synthetic page content.
FIRST_PARAGRAPH = "The river rose all night, and by morning the lower town stood in water up to its windows."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the old bridge will stay closed until the spring."
BOILERPLATE_TEXT = 3 * (
    "This sentence is as long as a real paragraph, yet it is no part of the article at all. "
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/'>Another page</a>" * 5 + "</ul>"

EXTRACTION_CASES = [
    (None, ""),
    ("", ""),
    (f"<nav>{LINKS}</nav><footer>All rights reserved</footer>", ""),
    (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ("<article><p>Short.</p></article>", "Short."),
    (
        "<title>No</title><script>x='<p>no</p>'</script><article><P>A&amp;B &lt;i&gt;\n &#233;"
        "<b>c<br>d<!-- no --><p>e <a href=x>f</a> and more<style>p{}</style><p hidden>no<p>g",
        "A&B <i> éc d\n\ne f and more\n\ng",
    ),
    (
        f"<header><p>{BOILERPLATE_TEXT}</p></header><div class='cookie-notice'>{BOILERPLATE_TEXT}</div><main><article>"
        f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class=ad><p>{BOILERPLATE_TEXT}</p></div><p>{SECOND_PARAGRAPH}</p>"
        f"<form><p>Sign up</p><button>Go</button></form><section id=comments><article><p>{BOILERPLATE_TEXT}"
        f"</p></article></section></article><aside><p>{BOILERPLATE_TEXT}</p></aside></main>",
        ARTICLE_TEXT,
    ),
    (
        f"<div id=menu>{LINKS}</div><div class='layout has-sidebar'><div class=post>{ARTICLE_HTML}</div>"
        f"<div class=sideBar><p>{BOILERPLATE_TEXT}</p></div><div class=comment><p>{BOILERPLATE_TEXT}</p></div></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div>{LINKS}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>&copy; Someone</div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div>{ARTICLE_HTML}</div><div>"
        + f"<div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div>" * 4,
        ARTICLE_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<p><a href=x>{FIRST_PARAGRAPH}</a></p>{LINKS}</article>",
        f"{ARTICLE_TEXT}\n\n{FIRST_PARAGRAPH}",
    ),
    (f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}</table>", ARTICLE_TEXT),
    (f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>", ARTICLE_TEXT),
    (f"<nav>{LINKS}</nav>{ARTICLE_HTML}<footer>Imprint</footer>", ARTICLE_TEXT),
    (
        f"<article><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<main>{ARTICLE_HTML}<h2>Next</h2><ul><li>Sand<li>Bags</ul>"
        "<blockquote><p>Wet.</blockquote></main>",
        f"{ARTICLE_TEXT}\n\nNext\n\nSand\n\nBags\n\nWet.",
    ),
    ("<div>" * 3000 + f"<article>{ARTICLE_HTML}</article></span></p>", ARTICLE_TEXT),
    (
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
]

TOKENS = "<p> </p> <div> </div> <li> <td> <tr> <a> <b> <nav> <![ <!-- & < text <svg> <p/> <br>"
MARKUP = [*TOKENS.split(), "<p hidden>", "<span class=ad>", "&#" + "9" * 5000]


def create_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_marginals_are_exact():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 1, 1, 3, -1])
    depth = np.array([0, 1, 1, 2, 2, 3, 0])
    forest = Forest(
        parent, depth, rng.integers(2, size=7), rng.integers(5, size=(7, 2))
    )
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(depth)
    beliefs = np.zeros((7, 3))
    joint = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        pairs = states[parent[children]], states[children]
        score = model.node_weights[forest.features, states[:, None]].sum()
        weight = np.exp(score + model.edge_weights[forest.kind[children], *pairs].sum())
        beliefs[nodes, states] += weight
        joint[children, *pairs] += weight
    for actual, expected in zip(model.marginals(forest), (beliefs, joint), strict=True):
        assert actual == pytest.approx(expected / beliefs[0].sum())


@given(st.lists(st.sampled_from(MARKUP), max_size=30).map("".join))
@settings(deadline=None)
def test_marginals_sum_to_one_for_arbitrary_markup(markup):
    beliefs, _ = PRIOR_MODEL.marginals(PageTrees([parse_page(markup)]).forest())
    assert beliefs.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_main_text_from_unseen_layouts(spark, sample_dir, trained):
    train_df = (
        read_corpus_table(spark, sample_dir, "pages")
        if trained
        else create_pages_df(spark, [])
    )
    model = train_content_model(label_by_markup(train_df))
    pages_df = create_pages_df(
        spark,
        [(None, None, markup) for markup, _ in EXTRACTION_CASES + EXTRACTION_CASES[:5]],
    )
    actual = [row[2:] for row in extract_main_text(pages_df, model).collect()]
    assert actual == [
        (text, len(text)) for _, text in EXTRACTION_CASES + EXTRACTION_CASES[:5]
    ]
    assert extract_main_text(create_pages_df(spark, []), model).isEmpty()


def test_training_labels_change_extracted_content(spark, writer):
    rows = []
    for page_id in range(60):
        first, teaser, second = (writer.text(30) for _ in range(3))
        markup = f"<div><p>{first}</p><ul><li>{teaser}</li></ul><p>{second}</p></div>"
        rows.append((page_id, None, markup, f"{first}\n\n{second}"))
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    held_out_df = pages_df.filter("page_id >= 40")
    expected = [row[3] for row in rows[40:]]
    model = train_content_model(pages_df.filter("page_id < 40"))
    assert [
        row.text for row in extract_main_text(held_out_df, model).collect()
    ] == expected
    assert [
        row.text for row in extract_main_text(held_out_df, PRIOR_MODEL).collect()
    ] != expected


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = re.split(
            r"</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = page["url"], "\n\n".join(filter(None, blocks))
    assert {
        row[0]: row[1:3] for row in page_texts(spark, sample_dir).collect()
    } == expected
