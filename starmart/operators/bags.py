"""Multiset (bag) equality: compare groups of rows, counting duplicates and ignoring order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from starmart.lake.scratch import materialize
from starmart.operators.joins import lookup_join
from starmart.operators.merge import union_all


def find_duplicate_multisets(
    df: DataFrame,
    group_col: str,
    item_col: str,
    item_hash: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Return each multiset's id, `item_count` and `first_bag`, the smallest id of an equal one.

    `group_col` holds the id; neither it nor `item_col` may contain nulls. Multisets are matched
    by the sum of their item hashes, and only those candidates are compared item by item. Any that
    fail the comparison because of a hash collision are rematched among themselves, so the result
    is exact.
    """
    fingerprint = F.sum(item_hash(item_col).cast("decimal(20, 0)")).alias("fingerprint")
    unresolved = materialize(
        df.groupBy(group_col).agg(count("*").alias("item_count"), fingerprint)
    )
    resolved = []
    while True:
        join_keys = ["item_count", "fingerprint"]
        representatives = unresolved.groupBy(*join_keys).agg(
            F.min(group_col).alias("first_bag"), (count("*") > 1).alias("is_matched")
        )
        candidates = materialize(lookup_join(unresolved, representatives, join_keys))
        mismatched = materialize(
            _find_mismatched_multisets(
                df, candidates.filter("is_matched"), group_col, item_col
            )
        )
        resolved.append(candidates.join(mismatched, group_col, "left_anti"))
        if mismatched.isEmpty():
            return union_all(resolved).select(group_col, "item_count", "first_bag")
        unresolved = materialize(unresolved.join(mismatched, group_col, "left_semi"))


def _find_mismatched_multisets(
    df: DataFrame, candidates: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return the multisets whose per-item counts differ from their equal-sized `first_bag`."""
    counts = (
        lookup_join(
            df.select(group_col, item_col),
            candidates.select(group_col, "first_bag"),
            [group_col],
            "inner",
        )
        .groupBy("first_bag", group_col, item_col)
        .count()
    )
    counts = materialize(counts)
    is_representative = col(group_col) == col("first_bag")
    expected = counts.filter(is_representative).drop(group_col)
    mismatched = lookup_join(
        counts.filter(~is_representative), expected, expected.columns, "left_anti"
    )
    return mismatched.select(group_col).distinct()
