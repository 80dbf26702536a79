"""Language identification tests using synthetic languages, each with its own alphabet."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from starmart.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    build_output_code,
)
from starmart.llm.queries import language_id
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    make_documents_df,
    read_rows,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
ALPHABETS = {"aa": "abcde", "bb": "defgh", "cc": "hijkl", "dd": "äöüßé", "ee": "αβγδε"}
ALPHABETS |= {"ff": "mnopq", "gg": "qrstu", "hh": "абвгд"}


def random_text_in_language(language, seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text_in_language(language, n), language)
        for n, language in enumerate([*ALPHABETS] * 10)
    ]
    rows += [
        (100, None, "aa"),
        (101, "123", "zz"),
        (None, "abcde", "aa"),
        (102, "abcde", None),
    ]
    return fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 8, 40])
def test_min_hamming_distance_exceeds_half_the_codeword_length(n_languages):
    code = build_output_code(n_languages)
    assert min(np.sum(a != b) for a, b in combinations(code, 2)) > code.shape[1] / 2


def test_decode_corrects_single_bit_errors_and_flags_ties():
    code = build_output_code(4)
    model = LanguageModel(
        ("a", "b", "c", "d"), code, None, np.full(code.shape, 1 / 7), 0.05
    )
    for flip_mask in 1 - 2 * np.eye(7):
        assert model.decode(code[2] * flip_mask)[::2] == ("c", False)
    assert model.decode((code[1] + code[3]) / 2)[::2] == ("b", True)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (doc_id, random_text_in_language(language, -1))
        for doc_id, language in enumerate(ALPHABETS)
    ]
    rows.append(
        (
            8,
            f"{random_text_in_language('aa', 0, 5000)} {random_text_in_language('ff', 0, 50_000)}",
        )
    )
    predictions = identify_languages(make_documents_df(spark, rows), model)
    assert set(collect_multiset(predictions, "doc_id", "lang_pred", "ambiguous")) == {
        (doc_id, language, False) for doc_id, language in enumerate([*ALPHABETS, "ff"])
    }


def test_drops_evenly_mixed_and_non_alphabetic_texts(spark, model):
    mixed_text = f"{random_text_in_language('aa', 1, 2000)} {random_text_in_language('ff', 1, 2000)}"
    documents = make_documents_df(
        spark,
        [
            (1, mixed_text),
            (2, "12 + 3"),
            (3, None),
            *[(4, random_text_in_language("cc", 1))] * 2,
        ],
    )
    result = drop_unidentified(documents, model)
    assert (result.columns, collect_multiset(result, "doc_id")) == (
        documents.columns,
        {4: 2},
    )


def test_edge_cases_are_classified_as_known_language_or_undetermined(spark, model):
    rows = identify_languages(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [-1, -2, -3, None]
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and model.languages == tuple(ALPHABETS)
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), ([(1, "abc", "aa")], "aa")])
def test_prediction_is_constant_with_zero_or_one_training_language(spark, rows, answer):
    model = fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert collect_multiset(
        identify_languages(make_documents_df(spark, [(1, "x")]), model), "lang_pred"
    ) == {answer: 1}
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    rows = read_rows(larger_sample_dir, "documents", "doc_id", "text", "lang")
    held_out = {row[0]: row[2] for row in rows if crc32(str(row[0]).encode()) % 5 == 0}
    predictions = collect_multiset(language_id(spark, larger_sample_dir))
    held_out_preds = {
        doc_id: language
        for doc_id, is_held_out, language, *_ in predictions
        if is_held_out
    }
    assert held_out_preds.keys() == held_out.keys()
    assert len(held_out_preds.items() & held_out.items()) >= 0.98 * len(held_out)

    relabelled = [
        (n, text, "xx" if n in held_out else language) for n, text, language in rows
    ]
    data_dir = write_data_dir(tmp_path, documents=(relabelled, LABELLED_SCHEMA))
    assert collect_multiset(language_id(spark, data_dir)) == predictions
