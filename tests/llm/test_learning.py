import pytest

from starmart.llm.learning import sample_texts


@pytest.fixture
def labelled(spark):
    return spark.range(300).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 3 AS label"
    )


def test_sample_is_bounded_by_rows_times_labels(labelled):
    sample = sample_texts(
        labelled, labelled, max_rows_per_label=20, max_labels=3
    ).collect()
    assert len(sample) <= 60
    assert {(row.label, row.weight) for row in sample} == {(0, 5.0), (1, 5.0), (2, 5.0)}


def test_rejects_too_many_labels(labelled):
    with pytest.raises(ValueError, match="3 different labels"):
        sample_texts(labelled, labelled, max_rows_per_label=20, max_labels=2)
