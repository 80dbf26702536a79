"""Replay silver rows into the star schema, preserving facts corrected by a delivery."""

from functools import partial

from pyspark.sql import DataFrame

from starmart.concurrency import map_concurrently
from starmart.lake.scratch import discarding_steps, materialize
from starmart.model import DIMENSIONS, LABEL, Dimension
from starmart.operators.joins import lookup_join, filter_by_values
from starmart.plans.gold import Star, refresh_dimension, refresh_facts, refresh_star
from starmart.plans.warehouse import Warehouse


def replay(warehouse: Warehouse, dimension: Dimension | None = None) -> None:
    """Refresh the gold layer, or a single dimension, from all of silver.

    Existing surrogate keys are preserved, and the replay is idempotent.
    """
    warehouse.create_schemas()
    if dimension is None:
        refresh_star(warehouse.star, warehouse.silver.read())
    else:
        refresh_dimension(warehouse.star, dimension, warehouse.silver.read())


@discarding_steps()
def replay_labels(star: Star, silver: DataFrame, labels: DataFrame) -> None:
    """Merge all silver rows for the distinct `labels` to pick up late-arriving data."""
    replayed = materialize(filter_by_values(silver, labels))
    map_concurrently(
        star.spark, partial(_refresh_members, star, replayed, silver), DIMENSIONS
    )
    refresh_facts(star, replayed)


def _refresh_members(
    star: Star, replayed: DataFrame, silver: DataFrame, dimension: Dimension
) -> None:
    """Refresh replayed members from their full history so old labels cannot restore stale names."""
    if dimension.reported:
        member_ids_df = materialize(replayed.select(dimension.id).distinct())
        history_df = silver.select(dimension.id, LABEL, *dimension.reported)
        replayed = lookup_join(history_df, member_ids_df, [dimension.id], "left_semi")
    refresh_dimension(star, dimension, replayed)
