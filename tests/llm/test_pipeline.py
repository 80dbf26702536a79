"""Corpus pipeline tests. The corpus and the password it contains are synthetic."""

import pytest
from pyspark.sql.functions import explode, expr

import corpus_pipeline
from starmart.lake.markers import Marker
from starmart.llm.rows import checkpoint_rows
from tests.helpers import collect_multiset, get_file_mtimes, crash_at_call
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    make_documents_df,
    random_text,
)

SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = random_text("item", 12)
TEXTS = {
    1: random_text(1, 3000),
    2: f"{random_text(1, 3000)} w1",
    3: "1234 5678",
    4: f"{random_text(4, 50)} {BENCHMARK_TEXT}",
    5: f"{random_text(5, 50)} password = made-up-value",
    6: random_text(6, 50),
}


def make_document_rows(rows):
    return [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]


@pytest.fixture
def folder(tmp_path):
    corpus = make_document_rows(TEXTS.items()), SCHEMA
    return write_data_dir(
        tmp_path, documents=corpus, benchmark=([(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    )


def test_each_stage_filters_or_redacts_expected_documents(spark, folder):
    docs = make_documents_df(spark, make_document_rows(TEXTS.items()), SCHEMA)
    ids_by_stage = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_rows(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(collect_multiset(docs, "doc_id").elements()))
    assert ids_by_stage == [[1, 2, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 5, 6]]
    expected_texts = [
        TEXTS[1],
        TEXTS[5].replace("made-up-value", "[REDACTED]"),
        TEXTS[6],
    ]
    assert collect_multiset(docs, "text", "n_chars") == {
        (text, len(text)): 1 for text in expected_texts
    }
    assert collect_multiset(corpus_pipeline.run(spark, folder)) == collect_multiset(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 7),
        ("simhash_dedup", 7),
        ("decontamination", 12),
        ("secret_scan", 12),
        ("sequence_packing", 12),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, n_rows):
    edge_case_df = make_documents_df(
        spark, [*make_document_rows(EDGE_CASE_DOCUMENTS), (None,) * 5], SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, edge_case_df, folder)
    per_document_df = (
        result.filter("piece = 0") if "piece" in result.columns else result
    )
    assert len(per_document_df.collect()) == n_rows


def test_each_stage_handles_skew_and_invalid_utf8(spark, folder, like_a_cluster):
    rows = [(n, random_text(n, 3)) for n in range(10, 1010)] + [(5, TEXTS[5])] * 500
    docs = make_documents_df(spark, make_document_rows(rows), SCHEMA)
    # Deliberately inject an invalid UTF-8 byte.
    docs = checkpoint_rows(
        docs.withColumn("text", expr("if(doc_id = 10, string(X'61FF62'), text)"))
    )
    row_counts = [
        checkpoint_rows(stage(spark, docs, folder)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [1500, 1001, 1500, 1500, 1500]


def test_interrupted_job_resumes_after_last_completed_stage(spark, folder, tmp_path):
    output = tmp_path / "output"

    def run_job():
        corpus_pipeline.main([folder, str(output)], spark)

    assert crash_at_call(2, Marker, "record", run_job)
    first_stage_mtimes = get_file_mtimes(output / "language_id")
    run_job()
    assert get_file_mtimes(output / "language_id") == first_stage_mtimes
    deduplicated = spark.read.parquet(str(output / "simhash_dedup/attempt-2"))
    assert collect_multiset(deduplicated, "doc_id") == {1: 1, 4: 1, 5: 1, 6: 1}
    sequences = spark.read.parquet(str(output / "sequences/attempt-1"))
    assert set(collect_multiset(sequences, explode("doc_ids"))) == {1, 5, 6}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, documents=([], SCHEMA), benchmark=([], BENCHMARK_SCHEMA)
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
