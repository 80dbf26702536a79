"""Upsert late and corrected sales into the fact table, with the latest delivery taking precedence."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit
from pyspark.sql.types import BooleanType

from starmart.lake.scratch import discarding_steps, materialize
from starmart.model import (
    DATE,
    FACT_KEYS,
    FACT_SCHEMA,
    MODEL,
    DIMENSIONS_WITH_NAMES,
    build_schema,
)
from starmart.operators.merge import merge_latest
from starmart.operators.star import with_dimension_keys
from starmart.plans.gold import Star
from starmart.plans.upsert import merge_into
from starmart.sizing import fits_broadcast

# Fact schema that also flags corrections that were deferred until their dimension members arrived.
RETRIED_FACT_SCHEMA = build_schema(FACT_SCHEMA, retried=BooleanType())


@discarding_steps()
def apply_corrections(star: Star, deliveries: DataFrame) -> None:
    """Merge complete deliveries, identified by `batch_no`, into the fact table.

    A row is applied if all four of its dimension members exist; dimensions are not modified. For
    each composite key, the rows with the highest `batch_no` replace the facts. This is equivalent
    to merging the deliveries sequentially, but the table is rewritten only once, and replaying an
    old delivery never overwrites newer data.

    Unresolved rows are deferred to `star.waiting_corrections`. They are partitioned by delivery,
    so other deliveries do not affect them and replaying a delivery does not duplicate them.
    """
    _apply_or_defer_corrections(star, _resolve_keys(star, deliveries), retried=False)


@discarding_steps()
def retry_corrections(star: Star) -> None:
    """Apply any deferred corrections whose dimension members now exist."""
    keyed_corrections = _resolve_keys(star, star.waiting_corrections.read())
    if not keyed_corrections.filter(_has_all_keys()).isEmpty():
        _apply_or_defer_corrections(star, keyed_corrections, retried=True)


def merge_by_delivery(star: Star, facts: DataFrame) -> None:
    """Upsert facts by key, keeping stored rows that come from a later delivery."""
    merge_into(
        star.facts, facts, partial(merge_latest, keys=FACT_KEYS, version="batch_no")
    )


def _resolve_keys(star: Star, corrections: DataFrame) -> DataFrame:
    """Add surrogate keys to the corrections. Rows to be deferred have at least one null key.

    The model and date dimensions are small, so rows missing either key are filtered out before
    the shuffle joins to the larger dimensions.
    """
    dimensions = star.read_dimensions()
    large_dimensions = {
        dimension: dimensions[dimension] for dimension in DIMENSIONS_WITH_NAMES
    }
    if all(map(fits_broadcast, large_dimensions.values())):
        return materialize(with_dimension_keys(corrections, dimensions))
    partially_keyed = materialize(
        with_dimension_keys(
            corrections, {MODEL: dimensions[MODEL], DATE: dimensions[DATE]}
        )
    )
    has_model_and_date = col(MODEL.key).isNotNull() & col(DATE.key).isNotNull()
    keyed = materialize(
        with_dimension_keys(
            partially_keyed.filter(has_model_and_date), large_dimensions
        )
    )
    return keyed.unionByName(
        partially_keyed.filter(~has_model_and_date), allowMissingColumns=True
    )


def _has_all_keys() -> Column:
    return least(*[col(key).isNotNull() for key in FACT_KEYS])


def _apply_or_defer_corrections(
    star: Star, keyed_corrections: DataFrame, retried: bool
) -> None:
    """Merge fully resolved corrections and defer the rest.

    Facts are written first, so a deferred row is only removed after its merge succeeds.
    """
    resolved = keyed_corrections.filter(_has_all_keys()).withColumn(
        "retried", lit(retried)
    )
    merge_by_delivery(star, star.complete(resolved))
    deferred = star.waiting_corrections
    deferred.replace_partitions(
        deferred.partitions_of(keyed_corrections),
        keyed_corrections.filter(~_has_all_keys()),
    )
