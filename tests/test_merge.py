from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.operators.merge import merge_latest, replace_by_key, require_unique
from tests.helpers import collect_multiset, make_df

SCHEMA = "key int, version int, value int"
nullable_ints = st.sampled_from([None, -(2**31), 0, 1])
table_rows = st.lists(
    st.tuples(st.none() | st.integers(0, 9), nullable_ints, nullable_ints),
    min_size=15,
    max_size=40,
)


@given(stored=table_rows, incoming=table_rows)
def test_replace_by_key_replaces_matching_rows_and_is_idempotent(
    spark, stored, incoming
):
    incoming_keys = {key for key, _, _ in incoming}
    expected = Counter(
        incoming + [row for row in stored if row[0] not in incoming_keys]
    )
    incoming_df = make_df(spark, incoming, SCHEMA).select("value", "version", "key")
    merged_df = replace_by_key(make_df(spark, stored, SCHEMA), incoming_df, ["key"])
    assert collect_multiset(merged_df) == expected
    assert collect_multiset(replace_by_key(merged_df, incoming_df, ["key"])) == expected


@pytest.mark.parametrize("partial_versions", [False, True])
@given(stored=table_rows, incoming=table_rows)
def test_merge_keeps_latest_version_of_each_incoming_key(
    spark, partial_versions, stored, incoming
):
    def is_latest(key, version):
        versions = [v for k, v, _ in stored + incoming if k == key and v is not None]
        return version == max(versions, default=None)

    def is_retained(key, version):
        incoming_versions = [v for k, v, _ in incoming if k == key]
        return not incoming_versions or (
            is_latest(key, version)
            and (partial_versions or version not in incoming_versions)
        )

    expected = [row for row in stored if is_retained(*row[:2])]
    expected += [row for row in incoming if is_latest(*row[:2])]
    input_dfs = make_df(spark, stored, SCHEMA), make_df(spark, incoming, SCHEMA)
    merged_df = merge_latest(
        *input_dfs, ["key"], "version", partial_versions=partial_versions
    )
    assert collect_multiset(merged_df) == Counter(expected)


def test_null_keys_count_as_duplicates(spark):
    df = make_df(spark, [(None, 1, 1), (None, 2, 2)], SCHEMA)
    require_unique(df, ["key", "version"])
    with pytest.raises(ValueError, match="share a key"):
        require_unique(df, ["key"])
