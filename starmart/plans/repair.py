"""Deduplicate dimension members written by earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import BooleanType

from starmart.concurrency import map_concurrently
from starmart.lake.scratch import discarding_steps, materialize
from starmart.model import FACT_SCHEMA, Dimension, build_schema
from starmart.operators.joins import join_lookups, lookup_join
from starmart.operators.members import build_key_lookup
from starmart.operators.ordering import get_max_value
from starmart.operators.star import Dimensions
from starmart.plans.gold import Star

# Fact schema with a flag for the rows changed by the most recent repair.
REPAIRED_FACT_SCHEMA = build_schema(FACT_SCHEMA, rekeyed=BooleanType())


def build_key_remapping(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate row's surrogate key to its `successor`, the smallest key for that ID.

    Rows with a null ID are also included for removal, with a null successor.
    """
    lookup_df = build_key_lookup(members_df, dimension).withColumnRenamed(
        dimension.key, "successor"
    )
    return (
        lookup_join(
            members_df.select(dimension.id, dimension.key), lookup_df, [dimension.id]
        )
        .filter(~col(dimension.key).eqNullSafe(col("successor")))
        .select(dimension.key, "successor")
    )


def rekey_facts(facts_df: DataFrame, remappings: Dimensions) -> DataFrame:
    """Replace dropped surrogate keys with their successors and flag affected facts in `rekeyed`."""
    lookups = {
        dimension.key: df.select(
            dimension.key, struct("successor").alias(f"_{dimension.key}")
        )
        for dimension, df in remappings.items()
    }
    remap_cols = {key: col(f"_{key}") for key in lookups}
    key_updates = {
        key: when(remap_col.isNotNull(), remap_col.successor).otherwise(col(key))
        for key, remap_col in remap_cols.items()
    }
    is_rekeyed = coalesce(*remap_cols.values()).isNotNull()
    joined_df = join_lookups(facts_df, lookups)
    return joined_df.withColumns({**key_updates, "rekeyed": is_rekeyed}).drop(
        *remap_cols.values()
    )


@discarding_steps()
def repair_duplicate_members(star: Star) -> None:
    """Deduplicate each dimension by natural key and remap the facts to the retained rows.

    Facts are written first, so an interrupted run never leaves them referencing a dropped row.
    Dropped keys are never reused, and nothing is written if no repair is needed.
    """
    members = star.read_dimensions()
    remappings = {}

    def find_duplicates(dimension: Dimension) -> None:
        remapping_df = materialize(build_key_remapping(members[dimension], dimension))
        max_key = get_max_value(remapping_df, dimension.key)
        if max_key is not None:
            star.reserved_keys(dimension).record(max_key)
            remappings[dimension] = remapping_df

    def drop_duplicates(dimension: Dimension) -> None:
        deduplicated_df = members[dimension].join(
            remappings[dimension], dimension.key, "left_anti"
        )
        star.dimensions[dimension].replace(deduplicated_df)

    map_concurrently(star.spark, find_duplicates, members)
    if remappings:
        star.facts.replace(rekey_facts(star.facts.read(), remappings))
        map_concurrently(star.spark, drop_duplicates, remappings)
