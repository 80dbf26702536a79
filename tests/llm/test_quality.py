import random

import pytest

from starmart.llm.quality import QualityRule, evaluate_quality
from starmart.llm.queries import quality_rules, read_table
from tests.helpers import collect_multiset, get_executed_plan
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

LINES = [
    f"the {random_text(seed, 3)} of {random_text(-seed, 3)}" for seed in range(1, 9)
]
CLEAN_TEXT = "\n".join(LINES)
FAILING_TEXT_BY_RULE = {
    "n_words": "the text is short",
    "repeat_word_ratio": f"{CLEAN_TEXT} {LINES[0]} {LINES[1]}",
    "mean_word_length": CLEAN_TEXT.replace("w", "w" * 20),
    "symbol_ratio": CLEAN_TEXT.replace("w", "#w"),
    "stop_word_ratio": random_text(0, 60),
    "letter_word_ratio": CLEAN_TEXT.replace("w", "1"),
    "shouted_word_ratio": CLEAN_TEXT.replace("w", "WORD"),
    "dup_line_ratio": CLEAN_TEXT.replace("\n", "\nshare\nlike\n"),
    "bullet_line_ratio": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_line_ratio": CLEAN_TEXT.replace("\n", "...\n"),
}


def test_counts_match_brute_force(spark, sample_dir, tmp_path):
    rng, fragments = random.Random(0), [
        "a",
        "a",
        "b",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    fuzz_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(200)
    ]
    rows = (
        read_rows(sample_dir, "documents", "doc_id", "text")
        + EDGE_CASE_DOCUMENTS
        + fuzz_rows
    )
    result = quality_rules(
        spark, write_data_dir(tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Exchange", "Python", "Generate")
    )
    assert_leading_columns_equal(result, brute_force.quality_counts(rows))
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    evaluated = evaluate_quality(
        make_documents_df(
            spark, list(enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()]))
        )
    )
    actual = [
        (row.kept, row.failed_rules) for row in evaluated.orderBy("doc_id").collect()
    ]
    assert actual == [
        (True, []),
        *[(False, [rule_name]) for rule_name in FAILING_TEXT_BY_RULE],
    ]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        ([], {0, 1, 2, 3}),
        ([QualityRule("n_words", 1, 2)], {1, 2}),
        ([QualityRule("n_lines", low=2, from_words=3)], {0, 1, 2}),
    ],
)
def test_custom_rules_apply_with_inclusive_bounds(spark, rules, kept):
    docs = make_documents_df(spark, [(0, None), (1, "a"), (2, "a b"), (3, "a b c")])
    assert (
        set(collect_multiset(evaluate_quality(docs, rules).filter("kept"), "doc_id"))
        == kept
    )
    assert evaluate_quality(docs.limit(0), rules).count() == 0


def test_prose_rules_separate_high_and_low_quality_documents(spark, larger_sample_dir):
    evaluated = quality_rules(spark, larger_sample_dir).filter("NOT base_failed")
    labels = read_table(spark, larger_sample_dir, "labels")
    confusion_matrix = collect_multiset(
        evaluated.join(labels, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
