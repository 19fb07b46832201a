"""Tests for main-text extraction from HTML. All pages here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from marketloom.llm import crf, html_extraction, queries
from marketloom.llm.html_blocks import parse_leaf_blocks
from marketloom.llm.html_layouts import generate_synthetic_pages
from tests.llm.corpora import sort_rows, prose

TITLE = "Rates & the river"
FIRST = prose(1, 60)
SECOND = prose(2, 35)
OTHER = prose(3, 50)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
BODY = f"<h1>Rates &amp; the river</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}
        <section id="comments"><h2>3 comments</h2><article><p>{OTHER}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "named": f"""<div class="cookieBanner"><p>{OTHER}</p><button>OK</button></div><div id=menu>{MENU}</div>
        <div class="layout has-sidebar"><div class="post-body">{BODY}</div><div class=sidebar><p>{OTHER}</p></div></div>
        <div class="comment"><div class="comment-content"><p>{OTHER}</p></div></div><div id=footer>&copy; Site</div>""",
    "anonymous": f'<div class="x1">{MENU}</div><div class="x2">{BODY}</div><div class="x3">&copy; Site. Legal.</div>',
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>&copy; Site</table>",
    "inside a form": f"<form><nav>{MENU}</nav><div id=content>{BODY}</div><footer>{OTHER}</footer></form>",
    "interrupted": f"""<article><header><h1>Rates &#38; the river</h1><p class="byline">By A. Writer</p></header>
        <p>{FIRST}<div class="ad-slot">{OTHER}</div><p>Short.<form><p>{OTHER}</p><input></form>
        <p hidden>{OTHER}<p>{SECOND}<footer>Tags</footer></article>""",
}


def extract_block_texts(page):
    return [block.text for block in parse_leaf_blocks(page)[0]]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<b>b</b>  c&nbsp;&lt;d&gt;\n</p>e", ["ab c <d>", "e"]),
        ("<P>a<br>b<BR/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c</p> -->a',
            ["a"],
        ),
        ('<a title="1 > 0" href=x>a</a> < b <svg/> c', ["a < b c"]),
        ("</div>a</span><p>b<div class='cut", ["a", "b"]),
        ("a<script>never closed", ["a"]),
        ("&am<i></i>p; &amp;lt;", ["&amp; &lt;"]),
    ],
)
def test_parses_leaf_blocks(page, expected):
    assert extract_block_texts(page) == expected


def test_parses_pathological_markup_in_linear_time(extractor):
    assert (
        extract_block_texts("<a " * 200_000)
        == extract_block_texts("<!--" * 200_000)
        == []
    )
    nested_page = (
        "<article><h1>Title</h1>"
        + "<div>" * 20_000
        + f"<p>{FIRST}"
        + "</span></li>" * 20_000
    )
    assert extractor.extract([nested_page])[0].endswith(FIRST)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = crf.Crf(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    chains = crf.Chains(
        np.array([4, 0, 1, 3]),
        rng.integers(2, size=8),
        np.full(8, 2),
        rng.integers(5, size=16),
    )
    potentials = model.potentials(chains)
    decoded = model.decode(chains)
    marginals = model.marginals(chains)
    for positions in (range(4), range(4, 5), range(5, 8)):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            [potentials[positions, [0, *path[:-1]], path].sum() for path in paths]
        )
        assert decoded[positions].tolist() == paths[weights.argmax()].tolist()
        expected = [np.bincount(states, weights) / weights.sum() for states in paths.T]
        np.testing.assert_allclose(marginals[positions].sum(axis=1), expected)


@pytest.fixture(scope="module")
def extractor(spark):
    return html_extraction.train(
        html_extraction.bootstrap_labels(
            spark, spark.createDataFrame([], "html string")
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extractor.extract([LAYOUTS[layout]]) == [
        "\n\n".join([TITLE, FIRST, "Short.", SECOND])
    ]


def test_extraction_is_accurate_on_held_out_pages(extractor):
    pages, expected = zip(*generate_synthetic_pages(1_500)[1_200:])
    actual_blocks, expected_blocks = (
        {*"\n\n".join(texts).split("\n\n")}
        for texts in (extractor.extract(pages), expected)
    )
    assert (
        len(actual_blocks & expected_blocks) / len(actual_blocks | expected_blocks)
        > 0.98
    )


def test_manual_labels_determine_extracted_blocks(spark):
    rows = [
        (f"<aside>{prose(n, 9)}</aside><article>{prose(-n, 9)}</article>", prose(n, 9))
        for n in range(1, 30)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None, "x"), ("<p>x", None)], "html string, main_text string"
    )
    assert html_extraction.train(labelled_df).extract(
        [f"<aside>{FIRST}</aside><article>{OTHER}</article>"]
    ) == [FIRST]


def test_handles_edge_case_pages(spark, extractor):
    long_page = "<article><h1>Title</h1>" + f"<p>{FIRST}</p>" * 5_000 + "</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (long_page, "\n\n".join(["Title", *[FIRST] * 5_000])),
    ]
    pages_df = spark.createDataFrame(cases * 2, "html string, text string")
    actual_df = pages_df.select("html", html_extraction.main_text(extractor))
    assert sort_rows(actual_df.collect()) == sort_rows(cases * 2)
    assert (
        pages_df.limit(0).select(html_extraction.main_text(extractor)).collect() == []
    )
    assert html_extraction.train(pages_df.limit(0).toDF("html", "main_text")).extract(
        [long_page]
    ) == [""]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_corpus):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, sample_corpus).collect()
    }
    for page in queries.read_table(spark, sample_corpus, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert rows_by_page_id[page.page_id] == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )
