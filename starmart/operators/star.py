"""Dimension lookups between the natural ids in sales and the surrogate keys in facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.model import DIMENSIONS, MEASURES, Dimension
from starmart.operators.joins import should_broadcast, join_lookups
from starmart.operators.members import (
    build_filtered_key_lookup,
    with_derived_attributes,
)

Dimensions = Mapping[Dimension, DataFrame]

# Columns of the denormalised star schema, with ids and attributes in place of surrogate keys.
FLAT_COLUMNS = (
    *(
        name
        for dimension in DIMENSIONS
        for name in (dimension.id, *dimension.attributes)
    ),
    *MEASURES,
    "revenue_per_unit",
)


def with_dimension_keys(
    sales: DataFrame, dimensions: Dimensions, how: str = "left"
) -> DataFrame:
    """Add each dimension's surrogate key to the sales, without join fan-out.

    A null or unmatched id gets a null key, or its row is dropped if `how` is "inner".
    """
    lookups = {
        dimension.id: build_filtered_key_lookup(sales, members, dimension)
        for dimension, members in dimensions.items()
    }
    # Run broadcast joins first, so filters on their keys apply before any shuffle.
    join_order = sorted(
        lookups, key=lambda id_col: not should_broadcast(lookups[id_col], sales)
    )
    joined = join_lookups(
        sales, {id_col: lookups[id_col] for id_col in join_order}, how
    )
    return joined.select(*sales.columns, *[dimension.key for dimension in dimensions])


def with_dimension_attributes(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's id and attributes to the facts, with nulls for unmatched keys."""
    lookups = {
        dimension.key: with_derived_attributes(members, dimension).select(
            *dimension.schema.names
        )
        for dimension, members in dimensions.items()
    }
    # Run shuffle joins first, before broadcast joins widen the fact rows.
    join_order = sorted(lookups, key=lambda key: should_broadcast(lookups[key], facts))
    joined = join_lookups(facts, {key: lookups[key] for key in join_order})
    dim_cols = [
        name
        for key, members in lookups.items()
        for name in members.columns
        if name != key
    ]
    return joined.select(*facts.columns, *dim_cols)
