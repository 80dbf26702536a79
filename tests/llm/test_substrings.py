from unittest.mock import patch

import numpy as np
import pytest

from starmart.llm import substrings
from starmart.llm.queries import substring_dedup
from starmart.llm.substrings import compact_paths, remove_repeated_passages, walk_edges
from tests.helpers import collect_multiset, make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_leading_columns_equal,
    write_data_dir,
    make_documents_df,
    random_text,
    read_rows,
)


def test_sample_and_edge_case_rows_match_brute_force(spark, sample_dir, tmp_path):
    passage = random_text("passage", 50)
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCUMENTS
    rows += [
        (None, passage),
        *[(-9, passage), (-8, f"a {passage} b")] * 2,
        (-7, passage.split(" ", 1)[1]),
    ]
    rows += [
        (2**62 + 1, EDGE_CASE_DOCUMENTS[-1][1]),
        (-11, "a " * 60),
        (-10, "a " * 5000),
    ]
    result = substring_dedup(
        spark, write_data_dir(tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    )
    assert_leading_columns_equal(result, brute_force.repeated_passages(rows))


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 2000), (6, 4), (12, 2)])
def test_graph_with_branches_and_cycles_matches_brute_force(
    spark, like_a_cluster, window, vocabulary
):
    shared = random_text("hot", 20, vocabulary)
    rows = [
        (n, f"{random_text(n, n % 70, vocabulary)} {'' if n % 3 else shared}")
        for n in range(150)
    ]
    cleaned = (
        remove_repeated_passages(make_documents_df(spark, rows), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [brute_force.digest(row.text.split(), " ") for row in cleaned] == [
        digest for *_, digest in brute_force.repeated_passages(rows, window)
    ]


def test_distinct_texts_with_same_id_match_brute_force(spark, like_a_cluster):
    rows = [
        (n % 7 if n % 3 else 3, random_text(n % 100, 30, vocabulary=6))
        for n in range(150)
    ]
    cleaned = remove_repeated_passages(
        make_documents_df(spark, rows), window=5
    ).collect()
    expected = brute_force.repeated_passages(rows, 5)
    assert sorted(
        (row.doc_id, brute_force.digest(row.text.split(), " ")) for row in cleaned
    ) == (sorted((doc_id, digest) for doc_id, *_, digest in expected))


def test_compacted_paths_end_where_walks_merge_or_diverge(spark):
    texts = ["x a b c d e f", "a b c d e f y", "z c d e z"]
    rows = [(text_no, text, [[0, 9]]) for text_no, text in enumerate(texts)]
    candidates = make_df(
        spark, rows, "text_no bigint, text string, runs array<array<int>>"
    )
    paths = collect_multiset(
        compact_paths(walk_edges(candidates, 2)), "source_no", "source_start", "n_edges"
    )
    assert paths == {(0, 1, 2): 1, (0, 3, 2): 1, (0, 5, 1): 1}


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc y\n"),
        (3, None),
        (4, "z a b c"),
        (4, "y a b d"),
    ]
    cleaned = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert collect_multiset(cleaned, "text") == dict.fromkeys(
        ["a b c", " x\n\ny\n", None, "z ", "y a b d"], 1
    )
    assert cleaned.filter("doc_id = 2").first().spans == [(1, 4)]


def test_hash_collisions_do_not_remove_distinct_text(spark):
    def hash_by_position(words, size):
        return np.arange(len(words) - size + 1)

    with patch.object(substrings, "_gram_hashes", hash_by_position):
        cleaned = remove_repeated_passages(
            make_documents_df(spark, [(1, "a b c"), (2, "x y z"), (3, "a b c")]), 2
        )
        assert collect_multiset(cleaned, "text") == {"a b c": 1, "x y z": 1, "": 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
