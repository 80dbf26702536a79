"""Join-based upserts for tables with nullable or non-unique keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.lake.scratch import materialize
from starmart.operators.joins import hash_keys, lookup_join, split_by_bloom_filter
from starmart.sizing import estimate_size_bytes, fits_broadcast

# Minimum ratio of stored to incoming size at which stored rows are prefiltered.
_PREFILTER_MIN_RATIO = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def semi_join_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in `incoming` (null-safe)."""
    return _prefiltered_join(stored, incoming, keys, "left_semi")


def anti_join_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key does not appear in `incoming` (null-safe)."""
    return _prefiltered_join(stored, incoming, keys, "left_anti")


def replace_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the incoming rows, replacing all stored rows with the same key (null-safe).

    For unique keys this is a MERGE that updates matches and inserts the rest. Unlike MERGE, it
    accepts duplicate keys. The operation is idempotent.
    """
    return anti_join_by_key(stored, incoming, keys).unionByName(incoming)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise on duplicate keys, as a one-to-one MERGE would."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"Several rows share a key: {duplicate.asDict()}")


def get_latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return all rows with the highest `version` for each key. Nulls rank lowest."""
    candidates = materialize(df)
    max_versions = candidates.groupBy(*keys).agg(F.max(version).alias(version))
    return lookup_join(
        candidates, max_versions, [*keys, version], "left_semi", null_safe=True
    )


def merge_latest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str,
    *,
    partial_versions: bool = False,
) -> DataFrame:
    """Upsert `incoming`, keeping the rows with the highest `version` for each incoming key.

    `version` must be a 32-bit integer column; nulls rank lowest. Incoming rows replace stored rows
    of the same version. Set `partial_versions` to append them instead, for versions that may be
    split across several loads.
    """
    # Doubling the version leaves room for incoming rows to rank just above stored ones.
    rank = coalesce(col(version).cast("bigint"), lit(-(2**32))) * 2
    ranked_stored = semi_join_by_key(stored, incoming, keys).withColumn("_rank", rank)
    ranked_incoming = incoming.withColumn(
        "_rank", rank if partial_versions else rank + 1
    )
    latest = get_latest_versions(
        ranked_stored.unionByName(ranked_incoming), keys, "_rank"
    )
    return anti_join_by_key(stored, incoming, keys).unionByName(latest.drop("_rank"))


def _prefiltered_join(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join, Bloom-filtering a much larger `stored` to reduce the shuffle."""
    incoming_keys = incoming.select(*keys)
    is_much_larger = estimate_size_bytes(
        stored
    ) >= _PREFILTER_MIN_RATIO * estimate_size_bytes(incoming)
    if fits_broadcast(incoming_keys) or not is_much_larger:
        return lookup_join(stored, incoming_keys.distinct(), keys, how, null_safe=True)
    candidates, unmatched = split_by_bloom_filter(
        stored, incoming_keys, hash_keys(stored, keys)
    )
    joined = lookup_join(
        candidates,
        incoming_keys.distinct(),
        keys,
        how,
        null_safe=True,
        keys_from=stored,
    )
    return joined.union(unmatched) if how == "left_anti" else joined
