"""Upsert rows into a partitioned table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from starmart.lake.scratch import discarding_steps, materialize
from starmart.lake.tables import PartitionedTable
from starmart.operators.merge import replace_by_key, union_all, anti_join_by_key


@discarding_steps()
def merge_into(
    table: PartitionedTable,
    incoming: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `incoming` with `merge(existing_df, incoming)`.

    The table must be partitioned by columns that `merge` joins on. No other partition is read
    or written, and a failed merge leaves the table unchanged.
    """
    incoming = materialize(incoming.select(*table.schema.names))
    partitions = table.partitions_of(incoming)
    if partitions:
        table.replace_partitions(
            partitions, merge(table.read(partitions), incoming), incoming
        )


def upsert(
    table: PartitionedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    spared: Column | None = None,
) -> None:
    """Replace each incoming key's existing rows with all its new rows; create the table if needed.

    Keys with an existing row that satisfies `spared` are left unchanged.
    """

    def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        # Most rows in a load go to new partitions, so they can skip the join.
        may_match = table.partition_of().isin(table.partitions())
        merged_df = _replace_unprotected_keys(
            spared, existing_df, new_df.filter(may_match), keys
        )
        return union_all([merged_df, new_df.filter(~may_match)])

    if table.version:
        merge_into(table, incoming, merge_rows)
    else:
        table.replace(incoming)


@discarding_steps()
def upsert_in_bulk(
    table: PartitionedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    partitions: Sequence[int],
    source: DataFrame,
    spared: Column | None = None,
) -> None:
    """Upsert a large batch with known target `partitions` into an existing table.

    Rows for new partitions are written once, directly to the table. `incoming` is evaluated
    twice, and its size is estimated from `source`, the scan it is derived from.
    """
    if partitions:
        df = incoming.select(*table.schema.names)
        may_match = table.partition_of().isin(
            sorted(set(partitions) & set(table.partitions()))
        )
        candidates_df = materialize(df.filter(may_match))
        merged_df = _replace_unprotected_keys(
            spared, table.read(partitions), candidates_df, keys
        )
        table.replace_partitions(
            partitions, union_all([merged_df, df.filter(~may_match)]), source
        )


def _replace_unprotected_keys(
    spared: Column | None,
    existing_df: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    if spared is not None:
        incoming = anti_join_by_key(
            incoming, materialize(existing_df.filter(spared)), keys
        )
    return replace_by_key(existing_df, incoming, keys)
