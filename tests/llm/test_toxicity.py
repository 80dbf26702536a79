"""Toxicity scoring tests. The insults are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from starmart.llm.learning import sample_texts
from starmart.llm.queries import read_table, toxicity
from starmart.llm.toxicity import (
    SeverityModel,
    fit_cumulative_link,
    fit_severity_model,
    score_toxicity,
)
from tests.conftest import spark_settings
from tests.helpers import collect_multiset, make_df, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    read_rows,
)

GRADE_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) < 0.3
    ranks = np.searchsorted(
        [0.5, 1.5, 3.0], features @ [2.0, -1.0, 0.0] + rng.logistic(size=20_000)
    )
    weights, thresholds = fit_cumulative_link(
        *features.nonzero(), ranks, np.ones(20_000), np.ones(3)
    )
    np.testing.assert_allclose(
        [*weights, *thresholds], [2, -1, 0, 0.5, 1.5, 3], atol=0.1
    )


def test_expected_severity_increases_with_grade(spark):
    insults = {0: "", 1: "dullard", 3: "dullard wretch"}
    grades = list(enumerate(random.Random(0).choices(list(insults), k=300)))
    train_rows = [
        (doc_id, f"{random_text(doc_id, 20, 50)} {insults[grade]}")
        for doc_id, grade in grades
    ]
    model = fit_severity_model(
        make_documents_df(spark, train_rows), make_df(spark, grades, GRADE_SCHEMA)
    )
    assert model.grades == (0, 1, 3) and model.thresholds[0] < model.thresholds[1]

    test_rows = [
        (grade, f"{random_text(-1, 5000, 50)} {words.upper()}!")
        for grade, words in insults.items()
    ]
    for row in score_toxicity(make_documents_df(spark, test_rows), model).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.3)
        assert sum(row.probabilities) == pytest.approx(1)


def test_classifies_held_out_documents_accurately(spark, largest_sample_dir):
    docs, labels = (
        read_table(spark, largest_sample_dir, name) for name in ("documents", "labels")
    )
    grades = labels.select("doc_id", col("toxic").alias("grade"))
    is_held_out = expr("doc_id % 4 = 0")
    scored = score_toxicity(docs, fit_severity_model(docs, grades.filter(~is_held_out)))
    assert "Exchange" not in get_executed_plan(scored)
    confusion_matrix = collect_multiset(
        scored.join(grades.filter(is_held_out), "doc_id"), grades.grade, "toxic"
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 200 * confusion_matrix[0, True]


def test_detects_toxicity_in_each_language_despite_many_near_duplicates(
    spark, largest_sample_dir
):
    grade_by_doc_id = dict(read_rows(largest_sample_dir, "labels", "doc_id", "toxic"))
    labeled_rows = [
        (doc_id, text, lang, grade_by_doc_id[doc_id])
        for doc_id, text, lang in read_rows(
            largest_sample_dir, "documents", "doc_id", "text", "lang"
        )
        if doc_id in grade_by_doc_id
    ]
    toxic_texts = [
        text
        for doc_id, text, lang, grade in labeled_rows
        if doc_id % 4 and grade and lang == "en"
    ]
    original = min((text for text in toxic_texts if len(text.split()) >= 1000), key=len)
    # Add synthetic near-duplicates of one toxic document.
    near_duplicates = [(-4 * n - 1, f"{original} copy{n}", "en", 1) for n in range(300)]
    docs = make_df(
        spark,
        labeled_rows + near_duplicates,
        "doc_id bigint, text string, lang string, grade int",
    )
    is_held_out = expr("doc_id % 4 = 0")

    model = fit_severity_model(docs, docs.filter(~is_held_out))
    scored = score_toxicity(docs.filter(is_held_out), model).select("doc_id", "toxic")
    confusion_matrix = collect_multiset(
        scored.join(docs, "doc_id"), "lang", "grade", "toxic"
    )
    for lang in ("en", "de", "fr", "es"):
        assert (
            confusion_matrix[lang, 1, True] > 1.5 * confusion_matrix[lang, 1, False]
        ), lang
        assert (
            confusion_matrix[lang, 0, False] > 50 * confusion_matrix[lang, 0, True]
        ), lang


def test_every_informative_feature_gets_a_weight(spark):
    insults = [f"insult{n}" for n in range(3000)]
    rows = [(n, f"text{n} {' '.join(insults) * (n % 2)}", n % 2) for n in range(40)]
    rows = make_df(spark, rows, "doc_id bigint, text string, grade int")
    weights = fit_severity_model(rows, rows).weights
    assert all(weights.get(insult, 0) > 0 for insult in insults)


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    insults = {0: "", 1: "dullard", 3: "dullard wretch"}
    grades = random.Random(0).choices(list(insults), [4, 2, 1], k=300)
    rows = [
        (n, f"{random_text(n, 20, 50)} {insults[grade]}", grade)
        for n, grade in enumerate(grades)
    ]
    rows = make_df(spark, rows, "doc_id bigint, text string, grade int")
    monkeypatch.setattr("starmart.llm.toxicity._FITTING_STEPS", 8)
    in_memory_model = fit_severity_model(rows, rows, max_rows_per_grade=80)

    monkeypatch.setattr("starmart.llm.toxicity._ENTRIES_IN_MEMORY", 0)
    monkeypatch.delattr("starmart.llm.toxicity._fit_in_memory")
    # With batches this small, many will not contain every grade.
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        distributed_model = fit_severity_model(rows, rows, max_rows_per_grade=80)
    assert distributed_model.weights == pytest.approx(in_memory_model.weights)
    assert distributed_model.thresholds == pytest.approx(in_memory_model.thresholds)


def test_every_document_is_scored(spark, sample_dir):
    assert (
        toxicity(spark, sample_dir).count()
        == read_table(spark, sample_dir, "documents").count()
    )


@pytest.mark.parametrize(
    ("grades", "possible"),
    [
        ([], {0}),
        ([(-5, 2)], {2}),
        ([(-1, 0), (-5, 1), (-5, 1), (-6, 0), (None, 1), (-2, None)], {0, 1}),
    ],
)
def test_predicts_valid_grades_for_edge_case_rows_with_few_labels(
    spark, grades, possible
):
    edge_case_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_severity_model(edge_case_df, make_df(spark, grades, GRADE_SCHEMA))
    predicted = collect_multiset(score_toxicity(edge_case_df, model), "grade")
    assert set(predicted) <= possible and predicted.total() == len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(edge_case_df.limit(0), model).count() == 0


def test_tied_probabilities_are_classified_as_non_toxic(spark):
    neutral_model = SeverityModel((0, 1), (0.0,), {})
    scored = score_toxicity(make_documents_df(spark, [(1, None)]), neutral_model)
    assert collect_multiset(scored, "toxic", "expected_severity") == {(False, 0.5): 1}


def test_sample_is_bounded_and_keeps_rare_labels_regardless_of_partitioning(spark):
    columns = (
        "if(id < 1000, NULL, id) AS doc_id",
        "id >= 2990 AS label",
        "string(id) AS text",
    )
    docs = spark.range(3000).selectExpr(*columns)
    sample = sample_texts(docs, docs, 50, max_labels=10)
    assert collect_multiset(sample) == collect_multiset(
        sample_texts(docs, docs.repartition(5), 50, max_labels=10)
    )
    label_counts = collect_multiset(sample, "label")
    assert 30 < label_counts[False] < 70 and label_counts[True] == 10
