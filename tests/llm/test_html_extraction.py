"""Test the minimum cut against brute-force labelling, and text extraction on synthetic pages."""

import html
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    read_sample_rows,
    tuples,
)
from timepoint.llm.html_extraction import Weights, extract_main_text, fit_weights
from timepoint.llm.min_cut import find_source_partition
from timepoint.llm.queries import page_texts
from timepoint.llm.tables import read_corpus_table

FIRST_PARAGRAPH = "The night tram now runs every twenty minutes, and it calls at all stops along the river."
SECOND_PARAGRAPH = "Passengers had asked for the change for years, as the last bus leaves before midnight."
BOILERPLATE_TEXT = "This sentence is just as long and well-formed as the article's, but belongs elsewhere."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4))
ARTICLE = f"Night trams\n{FIRST_PARAGRAPH}\nAt last\n{SECOND_PARAGRAPH}"
BODY = f"<h1>Night trams</h1><p>{FIRST_PARAGRAPH}<p>At last<p>{SECOND_PARAGRAPH}"

EXTRACTION_CASES = {
    f"<title>t</title><header>{BOILERPLATE_TEXT}</header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}"
    f'<div class="ad-slot">{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}<button>Go</button></form></article>'
    f'<section id="readerComments"><article><p>{BOILERPLATE_TEXT * 9}</article></section></main>'
    f'<aside><p>{BOILERPLATE_TEXT}</aside><div role="dialog">{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}</footer>': ARTICLE,
    f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul>Imprint</div>": ARTICLE,
    f'<div class="skip-to-content"><a href="#top">Skip</a></div><div>{BODY}</div>': ARTICLE,
    f"<div><p>{BOILERPLATE_TEXT[:60]}</div><div>{BODY}<p>End</div><div>{BOILERPLATE_TEXT[:60]}</div>": f"{ARTICLE}\nEnd",
    f'<main><article class="has-comments">{BODY}</article><div>{BOILERPLATE_TEXT * 3}</div></main>': ARTICLE,
    f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td><a href=/>Home</a></table>": ARTICLE,
    f'<body class="no-sidebar"><form id="page"><div class="with-sidebar">{BODY}</form>': ARTICLE,
    f"<article><header><h1>Night trams</h1></header><p>{FIRST_PARAGRAPH}</article><div>{BOILERPLATE_TEXT}</div>": (
        f"Night trams\n{FIRST_PARAGRAPH}"
    ),
    "<article><p> caf&eacute; &amp;amp;\n\t<b>t</b>ea&nbsp;&#x21; <br>next<script>'</p>'</script>"
    "<!-- note --><span hidden>unseen</span><i style='display: none'>unseen</i> line</div></p>": (
        "café &amp; tea !\nnext line"
    ),
    f"<nav><ul>{LINKS}</ul></nav><footer>{BOILERPLATE_TEXT}": "",
    f"{FIRST_PARAGRAPH} 1 < 2": f"{FIRST_PARAGRAPH} 1 < 2",
    "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    f"<main>&#{'9' * 5000}; AT&T": "\ufffd AT&T",
    "</p></div><![broken <a href=": "",
    "": "",
    None: "",
}

NODES = st.integers(0, 6)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 5)), max_size=14),
)
def test_min_cut_is_optimal_and_prefers_smallest_source_partition(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    best_labels = min(
        product((False, True), repeat=7),
        key=lambda labels: (compute_cost(labels), sum(labels)),
    )
    assert find_source_partition(scores, edges) == {
        node for node in range(7) if best_labels[node]
    }


def test_extracts_articles_from_semantic_plain_and_malformed_html(spark):
    pages_df = documents(spark, zip([*EXTRACTION_CASES] * 2), "html string").withColumn(
        "text", F.lit(0)
    )
    result = extract_main_text(pages_df).toArrow()
    assert_extra_columns_preserved(result)
    assert len(result) == 2 * len(EXTRACTION_CASES)
    for page, text, n_chars in tuples(result, "html", "text", "n_chars"):
        assert (text, n_chars) == (EXTRACTION_CASES[page], len(EXTRACTION_CASES[page]))


def test_pairwise_weights_preserve_short_lines(spark):
    pages_df = documents(spark, [(BODY,)], "html string")
    unary_only_df = extract_main_text(pages_df, Weights(adjacency=0, same_container=0))
    assert unary_only_df.first()["text"] == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert extract_main_text(pages_df).first()["text"] == ARTICLE


def test_fitted_weights_generalize_to_unlabelled_pages(spark):
    def make_verses(poem_id):
        return [f"Verse {index} of {poem_id}" for index in range(6)]

    def make_page(poem_id, tag):
        return f"<div><ul>{LINKS}</ul></div><{tag}><p>{'<p>'.join(make_verses(poem_id))}</{tag}>"

    labelled_rows = [(make_page(poem_id, "main"),) for poem_id in range(9)] + [
        (f"<main>{BODY}</main>",)
    ]
    weights = fit_weights(documents(spark, labelled_rows, "html string"))
    assert weights == fit_weights(
        documents(spark, labelled_rows + labelled_rows[-1:] * 50, "html string")
    )
    unlabelled_df = documents(spark, [(make_page("x", "div"),)], "html string")
    assert extract_main_text(unlabelled_df).first()["text"] == ""
    assert extract_main_text(unlabelled_df, weights).first()["text"] == "\n".join(
        make_verses("x")
    )


def test_weights_fitted_on_sample_generalize_to_other_layouts(spark, sample_dir):
    weights = fit_weights(read_corpus_table(spark, sample_dir, "pages"))
    assert weights != Weights()
    result = extract_main_text(
        documents(spark, zip(EXTRACTION_CASES), "html string"), weights
    ).toArrow()
    assert dict(tuples(result, "html", "text")) == EXTRACTION_CASES


def test_fit_weights_returns_prior_without_labelled_pages(spark):
    prior = Weights(bias=1)
    for rows in ([], [(None,), ("",), (BODY,)]):
        assert fit_weights(documents(spark, rows, "html string"), prior) == prior


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], "html string")).collect() == []


def test_extracts_articles_from_sample_pages(spark, large_sample_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    pages = read_sample_rows(large_sample_dir, "pages", "page_id", "html")
    actual = tuples(page_texts(spark, large_sample_dir).toArrow(), "page_id", "text")
    assert actual == sort_rows(
        (page_id, extract_article_text(page)) for page_id, page in pages
    )
