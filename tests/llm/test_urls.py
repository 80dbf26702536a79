"""URL filtering tests. All hostnames are fictitious."""

import math
from itertools import product

import pytest

from starmart.llm.queries import url_filter
from starmart.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    viterbi_segment,
)
from tests.helpers import collect_multiset, make_df
from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_leading_columns_equal,
    write_data_dir,
    make_documents_df,
)

URL_RULE_CASES = {
    "http://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://casino.notexample.org/es/": (
        "casino.notexample.org",
        "/es/",
        "org/",
        ALLOW,
    ),
    "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", BLOCK),
    "http://É.com/fr/#/de/": ("É.com", "/fr/", "com/fr/", ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "http://example.org:80/es/%zz": ("example.org:80", "/es/%zz", None, ALLOW),
    f"http://example.net/{'long' * 5000}": (
        "example.net",
        f"/{'long' * 5000}",
        None,
        ALLOW,
    ),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_viterbi_finds_minimum_cost_segmentation():
    costs = {"a": 3.0, "ab": 4.1, "ba": 3.3, "bab": 7.0, "abba": 7.2}

    def compute_cost(words):
        return sum(
            costs.get(word, 5 + math.log(10) * max(len(word), 3)) for word in words
        )

    def list_segmentations(text):
        return [
            [text[:n], *rest]
            for n in range(1, len(text) + 1)
            for rest in list_segmentations(text[n:])
        ] or [[]]

    for text in map("".join, product("ab", repeat=7)):
        words = viterbi_segment(text, costs, unknown_cost=5)
        assert "".join(words) == text
        assert compute_cost(words) == pytest.approx(
            min(map(compute_cost, list_segmentations(text)))
        )


def test_unknown_word_is_not_split_on_known_substring():
    assert viterbi_segment("win", {"in": 3.0}, unknown_cost=10) == ["win"]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    rows = [(None, url, None) for url in URL_RULE_CASES] * 2
    result = url_filter(spark, write_data_dir(tmp_path, pages=(rows, PAGE_SCHEMA)))
    assert_leading_columns_equal(
        result, [(None, *expected) for expected in URL_RULE_CASES.values()] * 2
    )


def test_segments_hostnames_and_learns_cooccurring_tokens(spark, like_a_cluster):
    title = "<title>lucky spin garden tools town news roads</title>"
    hosts = [
        "luckyspincasino",
        "luckyspinpoker",
        *["gardentools", "townnews", "townroads"] * 3,
    ]
    urls = [
        f"https://{host}.example/{n}-{page}"
        for n, host in enumerate(hosts)
        for page in range(30)
    ]
    rows = [
        (n, url, title) for n, url in enumerate([*urls, "https://luckyspin.example/"])
    ]
    classified = filter_urls(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    assert {(" ".join(row.host_tokens[:-1]), row.verdict) for row in classified} == {
        *product(["lucky spin casino", "lucky spin poker", "lucky spin"], [BLOCK]),
        *product(["garden tools", "town news", "town roads"], [ALLOW]),
    }


def test_vocabulary_is_built_from_full_text_of_all_pages(spark):
    ignored_markup = (
        "<script>quiet lake</script><!-- quiet lake --><p class='quiet lake'>"
    )
    rows = [
        (
            1,
            "https://bestcasinoonline/",
            f"<title>news</title><p>{'filler ' * 500}<b>be</b>st",
        ),
        (2, "https://quietlake/", f"{ignored_markup}&#111;nline<p>town"),
        (3, "https://townnews/", None),
    ]
    classified = (
        filter_urls(make_documents_df(spark, rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host_tokens, row.verdict) for row in classified] == [
        (["best", "casino", "online"], BLOCK),
        (["quietlake"], ALLOW),
        (["town", "news"], ALLOW),
    ]


def test_weights_are_log_odds_of_token_counts(spark):
    rows = [(["a", "a"], ["b"], True), (["b"], [], False), (["a"], [], None)]
    labeled_df = make_df(
        spark,
        rows,
        "host_tokens array<string>, path_tokens array<string>, blocked boolean",
    )
    model = fit_url_model(labeled_df, smoothing=0.6)
    expected = {"a": math.log(0.6 / 0.1), "b": math.log(0.35 / 0.6)}
    assert (dict(model.weights.collect()), model.prior) == (pytest.approx(expected), 0)


def test_first_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule(BLOCK, "example"), UrlRule(ALLOW, "example")]
    pages = make_documents_df(spark, [(1, "a://example/", "")], PAGE_SCHEMA)
    assert collect_multiset(filter_urls(pages, rules), "verdict") == {BLOCK: 1}
    assert filter_urls(pages.limit(0), rules).count() == 0
