import pytest

from starmart.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from starmart.llm.queries import decontamination
from tests.helpers import collect_multiset, make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_leading_columns_equal,
    write_data_dir,
    make_documents_df,
    random_text,
    read_rows,
)

BENCHMARK_WORDS = random_text("item", 30).split()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        brute_force.contamination(
            rows, read_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(contaminated for *_, contaminated in expected)
    assert_leading_columns_equal(decontamination(spark, sample_dir), expected)


def test_matches_brute_force_on_edge_cases_short_items_and_repetitive_texts(
    spark, tmp_path, like_a_cluster
):
    rows = EDGE_CASE_DOCUMENTS + [
        (n, random_text(n, 5 * n, 2).replace("w0 w0", "W0, w0")) for n in range(40)
    ]
    items = [(size, random_text(-size, size, 2)) for size in range(4, 16)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "TWICE"),
        (22, "TWICE"),
        (None, "an id"),
        (23, "İ ß"),
        (24, "k"),
    ]
    data_dir = write_data_dir(
        tmp_path, documents=(rows, DOCUMENT_SCHEMA), benchmark=(items, BENCHMARK_SCHEMA)
    )
    assert_leading_columns_equal(
        decontamination(spark, data_dir), brute_force.contamination(rows, items)
    )


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(13, 2), WinnowingConfig(2, 2)],
    ids=str,
)
def test_detects_spans_of_at_least_window_size_and_ignores_shorter_ones(
    spark, winnowing
):
    size = winnowing.window
    spans = [
        (start, length)
        for start in range(len(BENCHMARK_WORDS) - size)
        for length in (size - 1, size, size + 1)
    ]
    rows = [
        (n, " ".join(["x", *BENCHMARK_WORDS[start : start + length], "y"]))
        for n, (start, length) in enumerate(spans)
    ]
    result = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(7, " ".join(BENCHMARK_WORDS))], BENCHMARK_SCHEMA),
        winnowing,
    )
    assert {row.doc_id: (row.spans, row.item_ids) for row in result.collect()} == {
        n: ([(1, 1 + length)], [7]) if length >= size else ([], [])
        for n, (_, length) in enumerate(spans)
    }


def test_matches_brute_force_when_many_items_and_documents_share_a_prompt(
    spark, tmp_path, like_a_cluster
):
    prompt = random_text("prompt", 11)
    unused_prompt = random_text("unused", 10)
    items = [
        (n, f"{prompt if n % 2 else unused_prompt} {random_text(n, 2)}")
        for n in range(600)
    ]
    rows = [
        (n, random_text(-n, 12) if n % 3 else f"x {items[n % 600][1]}")
        for n in range(1, 3000)
    ]
    data_dir = write_data_dir(
        tmp_path, documents=(rows, DOCUMENT_SCHEMA), benchmark=(items, BENCHMARK_SCHEMA)
    )
    assert_leading_columns_equal(
        decontamination(spark, data_dir), brute_force.contamination(rows, items)
    )


def test_winnowing_selects_expected_fraction_of_ngrams(spark):
    df = make_df(spark, [(random_text(0, 3000).split(),)], "words array<string>")
    fingerprints = df.select(WinnowingConfig().fingerprints(df.words, 10)).first()[0]
    assert len(fingerprints) == pytest.approx(3000 * 2 / 7, rel=0.1)


@pytest.mark.parametrize(
    ("items", "kept"), [([], {1: 2, 2: 2}), ([(1, "leaked")], {1: 1, 2: 2})]
)
def test_drop_contaminated_preserves_clean_rows_and_columns(spark, items, kept):
    documents = make_documents_df(
        spark, [(1, "leaked"), (1, "clean"), (2, None), (2, None)]
    )
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(documents, benchmark)
    assert (clean_df.columns, collect_multiset(clean_df, "doc_id")) == (
        documents.columns,
        kept,
    )
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0
