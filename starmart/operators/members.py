"""SCD Type 1 dimension maintenance: attributes are overwritten and surrogate keys never change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
    substring,
    unhex,
)

from starmart.lake.scratch import materialize
from starmart.model import LABEL, Dimension
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import get_max_value, with_row_number
from starmart.sizing import fits_broadcast

LAST_LABEL = "last_date_id"

# Number of bytes that fit in a bigint after a sentinel 1, which preserves their leading zeros.
_TAIL_BYTES = 7


def get_latest_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null id in `sales`, with its latest reported attributes.

    The latest record has the greatest label, with ties broken by the greatest attributes; nulls
    rank lowest. If the dimension has reported attributes, that label is returned as `last_date_id`.
    """
    sales_with_id = sales.filter(col(dimension.id).isNotNull())
    if not dimension.reported:
        return sales_with_id.select(dimension.id).distinct()
    record = struct(col(LABEL).alias(LAST_LABEL), *dimension.reported)
    candidates = _get_max_label_candidates(
        sales_with_id, [dimension.id, *dimension.reported]
    )
    latest = candidates.groupBy(dimension.id).agg(F.max(record).alias("report"))
    return latest.select(dimension.id, "report.*")


def with_derived_attributes(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the attributes derived from the natural id."""
    return members.withColumns(
        {name: derive(dimension.id) for name, derive in dimension.derived.items()}
    )


def build_key_lookup(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each non-null stored id to its surrogate key. Duplicate ids use their smallest key."""
    return (
        stored.filter(col(dimension.id).isNotNull())
        .groupBy(dimension.id)
        .agg(F.min(dimension.key).alias(dimension.key))
    )


def build_filtered_key_lookup(
    df: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build a lookup like `build_key_lookup` that only needs to cover the ids in `df`.

    For a small load, a large dimension is filtered during the scan to avoid shuffling it.
    """
    full_lookup = build_key_lookup(stored, dimension)
    ids = df.select(dimension.id).distinct()
    if fits_broadcast(full_lookup) or not fits_broadcast(ids):
        return full_lookup
    matched = lookup_join(stored, ids, [dimension.id], "left_semi")
    return materialize(build_key_lookup(matched, dimension))


def get_next_key(
    stored: DataFrame, dimension: Dimension, max_reserved: int | None = None
) -> int:
    """Return the first key above all stored keys and `max_reserved`, or 1. Gaps are not reused."""
    max_keys = {get_max_value(stored, dimension.key), max_reserved} - {None}
    return max(max_keys, default=0) + 1


def with_new_keys(
    new_members: DataFrame, dimension: Dimension, first_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys to new members, ordered by id.

    The ordering makes keys deterministic across retries and clusters, regardless of partitioning.
    """
    if fits_broadcast(new_members):
        row_number = F.row_number().over(
            Window.partitionBy(lit(0)).orderBy(dimension.id)
        )
        numbered = new_members.coalesce(1).withColumn(
            dimension.key, row_number.cast("bigint")
        )
    else:
        numbered = with_row_number(new_members, [dimension.id], dimension.key)
    return numbered.withColumn(dimension.key, col(dimension.key) + (first_key - 1))


def assign_keys(
    incoming: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    max_reserved: int | None = None,
) -> DataFrame:
    """Look up or generate each incoming member's surrogate key, flagging new ones in `is_new`."""
    joined = incoming.join(
        build_filtered_key_lookup(incoming, stored, dimension), dimension.id, "left"
    )
    flagged = materialize(joined.withColumn("is_new", col(dimension.key).isNull()))
    new_members = with_new_keys(
        flagged.filter("is_new"),
        dimension,
        get_next_key(stored, dimension, max_reserved),
    )
    return flagged.filter(~col("is_new")).unionByName(new_members)


def get_changed_members(
    stored: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    sequence_by: Sequence[str] = (),
) -> DataFrame:
    """Return the dimension rows to insert or update, given one incoming member per id.

    Every stored row with a matching id takes the incoming attributes and keeps its key; new ids
    get a null key. To handle out-of-order data, `sequence_by` names columns on both sides that
    order the records. A stored record is then only replaced by one that sorts after it.
    """
    record = struct(dimension.id, *sequence_by, *dimension.reported)
    existing = stored.select(dimension.id, dimension.key, record.alias("_stored"))
    if fits_broadcast(incoming) and not fits_broadcast(existing):
        # For a small load, filter the large dimension during the scan to avoid shuffling it.
        existing = lookup_join(
            existing, incoming.select(dimension.id), [dimension.id], "left_semi"
        )
    is_update = record > col("_stored") if sequence_by else record != col("_stored")
    changes = incoming.join(existing, dimension.id, "left").filter(
        isnull("_stored") | is_update
    )
    return with_derived_attributes(changes, dimension).select(*stored.columns)


def _get_max_label_candidates(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate the labels per `keys` to a subset that always includes the maximum.

    Spark uses sort aggregation for a string maximum but hash aggregation for a numeric one, so
    labels with the same length and prefix are compared by their suffix, encoded as a bigint.
    """
    label_bytes = col(LABEL).cast("binary")
    length = octet_length(LABEL)
    prefix_len = greatest(length - _TAIL_BYTES, lit(0))
    prefix = substring(label_bytes, 1, prefix_len)
    suffix = substring(label_bytes, prefix_len + 1, _TAIL_BYTES)
    encoded_suffix = conv(concat(lit("1"), F.hex(suffix)), 16, 10).cast("bigint")
    grouped = sales.groupBy(*keys, prefix.alias("_head"), length.alias("_length"))
    max_label = concat("_head", unhex(substring(F.hex("_tail"), 2, 2 * _TAIL_BYTES)))
    max_suffixes = grouped.agg(F.max(encoded_suffix).alias("_tail"))
    return max_suffixes.select(*keys, max_label.cast("string").alias(LABEL))
