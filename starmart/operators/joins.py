"""Skew-aware joins between large DataFrames and lookup tables of any size."""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from starmart.sizing import estimate_size_bytes, fits_broadcast, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# A key is hot if it fills over a quarter of a partition, so there are at most four per partition.
_HOT_KEYS_PER_PARTITION = 4
_MAX_PUSHDOWN_RANGES = 64
_MAX_BLOOM_BLOCKS = 2**20
# Allow a lookup to exceed the broadcast threshold if that avoids shuffling a much larger table.
_BROADCAST_THRESHOLD_FACTOR = 4
_MIN_SIZE_RATIO = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with unique keys, using a left, inner, semi or anti join.

    A lookup known to be small is broadcast. For a larger one, only its hot-key rows are broadcast,
    and the remaining keys use a shuffle join. Hot keys are detected by sampling `df`, or
    `keys_from` if given, which should have the same keys and be cheaper to scan. Sampling only
    affects the join strategy, never the result.

    Both sides may be evaluated more than once. With `null_safe`, null keys match each other.
    """
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), on, how, null_safe)
    (hot_hashes,) = _find_hot_key_hashes(df if keys_from is None else keys_from, [on])
    return _skew_join(df, lookup, on, how, null_safe, hot_hashes)


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `df` to several lookup tables, given as a mapping from join key to table.

    A single pass over `df` detects the hot keys for all lookups that are too large to broadcast.
    Those lookups use a shuffle hash join if they are small per partition, to avoid sorting `df`.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not should_broadcast(lookup, df)
    ]
    hot_hashes = dict(
        zip(shuffle_keys, _find_hot_key_hashes(df, [[key] for key in shuffle_keys]))
    )
    for key, lookup in lookups.items():
        if key in shuffle_keys:
            use_shuffle_hash = fits_broadcast(
                lookup, times=get_shuffle_partitions(df.sparkSession)
            )
            df = _skew_join(
                df, lookup, [key], how, False, hot_hashes[key], use_shuffle_hash
            )
        else:
            df = _join(df, broadcast(lookup), [key], how, False)
    return df


def should_broadcast(lookup: DataFrame, df: DataFrame) -> bool:
    """Return whether `lookup` fits the broadcast threshold, or a relaxed one if `df` is much larger."""
    return fits_broadcast(lookup) or (
        fits_broadcast(lookup, times=_BROADCAST_THRESHOLD_FACTOR)
        and estimate_size_bytes(df) >= _MIN_SIZE_RATIO * estimate_size_bytes(lookup)
    )


def filter_by_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Filter `df` to rows matching `values`, a single column of distinct values (null-safe).

    The values are covered by a bounded number of range predicates, which can be pushed down to
    skip files and row groups or to run in a source database. A semi join then filters exactly.
    """
    (column_name,) = values.columns
    column = col(column_name)
    ranges = (
        values.repartitionByRange(_MAX_PUSHDOWN_RANGES, column)
        .groupBy(spark_partition_id(), column.isNull())
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .select("low", "high")
        .collect()
    )
    non_null_ranges = sorted((low, high) for low, high in ranges if low is not None)
    conditions = [column.isin([low for low, high in non_null_ranges if low == high])]
    conditions += [
        column.between(low, high) for low, high in non_null_ranges if low != high
    ]
    if len(non_null_ranges) < len(ranges):
        conditions.append(column.isNull())
    prefiltered = df.filter(reduce(or_, conditions))
    return lookup_join(prefiltered, values, [column_name], "left_semi", null_safe=True)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key_hash` may be in `keys_df` and the rest.

    Uses a blocked Bloom filter of at most `_MAX_BLOOM_BLOCKS` 64-bit rows, so it can always be
    broadcast. There are no false negatives. The false positive rate is about 1% at three million
    hashes and about one in three at thirty million.
    """
    block_col = unique_column_name("block")
    bits_col = unique_column_name("bits")
    block_index = pmod(key_hash, _MAX_BLOOM_BLOCKS)
    one = lit(1).cast("bigint")
    bit_a, bit_b = (
        call_function("shiftleft", one, F.hash(key_hash, lit(n))) for n in (1, 2)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom = broadcast(
        keys_df.groupBy(block_index.alias(block_col)).agg(bit_or(mask).alias(bits_col))
    )
    might_contain = (block_index == col(block_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting to their types in `df`, so equal keys hash equally."""
    schema = df.schema.toNullable()
    return xxhash64(*[col(key).try_cast(schema[key].dataType) for key in keys])


def unique_column_name(prefix: str) -> str:
    """Return a column name with a random suffix to avoid collisions."""
    return f"{prefix}_{uuid.uuid4().hex}"


def _skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    hot_hashes: list[int],
    use_shuffle_hash: bool = False,
) -> DataFrame:
    shuffle_lookup = lookup.hint("shuffle_hash") if use_shuffle_hash else lookup
    if not hot_hashes:
        return _join(df, shuffle_lookup, keys, how, null_safe)
    is_hot = hash_keys(df, keys).isin(hot_hashes)
    cold_df = _join(df.filter(~is_hot), shuffle_lookup, keys, how, null_safe)
    hot_df = _join(
        df.filter(is_hot), broadcast(lookup.filter(is_hot)), keys, how, null_safe
    )
    return cold_df.union(hot_df)


def _join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Sample `df` and return the hashes of the hot values of each join key."""
    if not keys:
        return []
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hashes = array(*[xxhash64(*columns) for columns in keys]).alias("hashes")
    sample = df.select(hashes).sample(_SAMPLE_FRACTION, seed=0)
    exploded = sample.select(posexplode("hashes").alias("key_no", "key_hash"))
    counts_df = exploded.groupingSets(
        [["key_no", "key_hash"], []], "key_no", "key_hash"
    ).count()
    top_counts = counts_df.orderBy(desc("count")).take(max_hot_keys * len(keys) + 1)

    counts = {(key_index, key_hash): count for key_index, key_hash, count in top_counts}
    threshold = max(1, counts.pop((None, None), 0) / len(keys) / max_hot_keys)
    hot_keys = [
        indexed_hash for indexed_hash, count in counts.items() if count > threshold
    ]
    return [
        [key_hash for key_index, key_hash in hot_keys if key_index == i]
        for i in range(len(keys))
    ]
