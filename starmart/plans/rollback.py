"""Merge deliveries with version history so a faulty one can be rolled back after later merges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from starmart.lake.scratch import discarding_steps, materialize
from starmart.model import FACT_KEYS, FACT_SCHEMA, build_schema
from starmart.operators.merge import (
    get_latest_versions,
    replace_by_key,
    semi_join_by_key,
)
from starmart.plans.corrections import merge_by_delivery
from starmart.plans.gold import Star, refresh_dimensions
from starmart.plans.upsert import upsert

# Fact schema with a flag for the rows restored by a rollback.
RESTORED_FACT_SCHEMA = build_schema(FACT_SCHEMA, restored=BooleanType())

_VERSION_KEYS = (*FACT_KEYS, "batch_no")


@discarding_steps()
def merge_revocably(star: Star, deliveries: DataFrame) -> None:
    """Merge complete deliveries into dimensions and facts; the highest `batch_no` takes precedence.

    The incoming rows and the existing facts they match are first saved to `star.fact_history`.
    Unmatched facts are not copied.
    """
    refresh_dimensions(star, deliveries)
    new_df = materialize(star.as_facts(deliveries))
    old_df = semi_join_by_key(
        star.facts.read(star.facts.partitions_of(new_df)), new_df, FACT_KEYS
    )
    upsert(
        star.fact_history, replace_by_key(old_df, new_df, _VERSION_KEYS), _VERSION_KEYS
    )
    merge_by_delivery(star, new_df)


@discarding_steps()
def withdraw_delivery(star: Star, batch_no: int) -> None:
    """Roll back the fact changes of a delivery merged by `merge_revocably`.

    Facts last written by this delivery revert to the highest remaining batch, or else to their
    state before any delivery. Dimensions are unchanged. The delivery is removed from the history
    last, so an interrupted rollback can be completed by rerunning it. An unknown batch is a no-op.
    """
    in_batch = col("batch_no").eqNullSafe(batch_no)
    history = star.fact_history
    partitions = history.partitions_of(history.read().filter(in_batch))
    if partitions:
        facts_df = star.facts.read(partitions)
        remaining_df = history.read(partitions).filter(~in_batch)
        prior_df = semi_join_by_key(
            remaining_df, materialize(facts_df.filter(in_batch)), FACT_KEYS
        )
        latest_df = get_latest_versions(prior_df, FACT_KEYS, "batch_no")
        restored_df = star.complete(latest_df.withColumn("restored", lit(True)))
        star.facts.replace_partitions(
            partitions, facts_df.filter(~in_batch).unionByName(restored_df)
        )
        history.replace_partitions(partitions, remaining_df)
