"""HTML main-text extraction tests. All sites and pages are synthetic."""

import random
import re
from html import unescape

import pytest

from starmart.llm.markup import parse_blocks
from starmart.llm.queries import html_extraction
from starmart.llm.style_tree import extract_main_text
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_leading_columns_equal,
    make_documents_df,
    read_rows,
)


def random_sentence(seed, n_words=12):
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words))


def extract_texts(spark, htmls, url="https://site.example/"):
    pages = make_documents_df(
        spark, [(page_id, url, html) for page_id, html in enumerate(htmls)], PAGE_SCHEMA
    )
    return [row.text for row in extract_main_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n &amp;lt; &#x41;<p>e", ["a bc d &lt; A", "e"]),
        (
            '<title>t</title><script>x("</p>")</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<P title="1 > 0">1 < 2</div></span> 3', ["1 < 2", "3"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("a<svg/>b<script>never closed", ["ab"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<a " * 20_000, [" ".join(["<a"] * 20_000)]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "inline",
        "unread",
        "stray",
        "unclosed",
        "endless script",
        "deep",
        "no tag",
        "reference",
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html, "site", max_depth=40)] == texts


def test_extracts_exact_article_text_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page_id, url, html in read_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        block_texts = [
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        ]
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page_id, url, text, len(text)))
    assert_leading_columns_equal(html_extraction(spark, larger_sample_dir), expected)


def test_entropy_detects_template_without_semantic_markup(spark, like_a_cluster):
    def make_page(n):
        return f"""<div><div>{random_sentence("motto", 30)}</div>
        <div>{random_sentence(("weather", n), 1)}</div></div>
        <div><h2>Summary</h2><p>{random_sentence(n)}</p><div>Read {n} times</div></div>
        <div>{random_sentence("small print", 200)}</div>"""

    seeds = [0] * 20 + list(range(1, 8))
    assert extract_texts(spark, map(make_page, seeds)) == [
        f"Summary\n\n{random_sentence(n)}" for n in seeds
    ]


@pytest.mark.parametrize("n_pages", [1, 6])
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_that_varies_per_page(spark, n_pages, wrapper):
    def make_page(n):
        return f"""<body class="has-sidebar"><header>{random_sentence((n, 1))}</header>
        <div><a href="/a">{random_sentence((n, 2))}</a> | <a href="/b">more</a></div>
        <{wrapper}><h1>Title {random_sentence(n, 1)}</h1><p>{random_sentence(n)}</p>
        <p class="adSlot">{random_sentence((n, 3))}</p>
        <ul><li>{random_sentence((n, 4))}</ul><p style="display: none">{random_sentence((n, 5))}</p></{wrapper}>
        <section id="comments"><article>{random_sentence((n, 6), 300)}</article></section>
        <aside>{random_sentence((n, 7))}</aside><form>{random_sentence((n, 8))}</form>"""

    assert extract_texts(spark, map(make_page, range(n_pages))) == [
        f"Title {random_sentence(n, 1)}\n\n{random_sentence(n)}\n\n{random_sentence((n, 4))}"
        for n in range(n_pages)
    ]


def test_removes_boilerplate_from_deeply_nested_pages(spark):
    def make_semantic_page(n):
        return f"""<nav><a href="/a">{random_sentence((n, 1), 200 * n)}</a></nav>
        <div class="ad">{random_sentence((n, 2))}</div><article><p>{random_sentence(n)}</p>
        <div hidden>{random_sentence((n, 3))}</div></article><footer>{random_sentence((n, 4))}</footer>"""

    def make_generic_page(n):
        return f"""<div><div>{random_sentence("motto", 30)}</div><div>{random_sentence((n, 1), 1)}</div></div>
        <div><p>{random_sentence(n)}</p></div><div>{random_sentence("small print", 200)}</div>"""

    htmls = [
        "<div>" * 40 + make_semantic_page(0),
        "<div>" * 60 + make_semantic_page(1),
        "<div>step" * 5000 + make_semantic_page(2),
    ]
    htmls += ["<section>" * 50 + make_generic_page(n) for n in range(3, 10)]
    assert extract_texts(spark, htmls) == [random_sentence(n) for n in range(10)]


def test_keeps_content_when_form_wraps_whole_page(spark):
    html = f"<form><div class='menu'><p>menu</div><div><p>{random_sentence(0)}</div></form>"
    assert extract_texts(spark, [html]) == [random_sentence(0)]


def test_near_duplicate_pages_keep_article_text(spark):
    htmls = [
        f"<nav>menu</nav><div><p>{random_sentence(0, 99)}<p>{suffix}</div>"
        for suffix in "ab"
    ]
    assert extract_texts(spark, htmls) == [
        f"{random_sentence(0, 99)}\n\n{suffix}" for suffix in "ab"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [random_sentence(seed) for seed in range(20_000)]
    rows = [(1, "a://b", None), (2, "a://b", ""), (3, "a://b", "<nav>menu</nav>")]
    rows += [(None, None, "plain")] * 2 + [
        (None, None, None),
        (4, "no host", "<p>".join(paragraphs)),
    ]
    assert collect_multiset(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)),
        "page_id",
        "text",
    ) == {
        **dict.fromkeys(
            [(1, ""), (2, ""), (3, ""), (None, ""), (4, "\n\n".join(paragraphs))], 1
        ),
        (None, "plain"): 2,
    }
    assert extract_texts(spark, []) == []
