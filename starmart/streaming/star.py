"""Streaming updates to dimension and fact tables from out-of-order data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from starmart.lake.paths import Location
from starmart.lake.scratch import materialize
from starmart.model import (
    DELIVERY_SCHEMA,
    FACT_KEYS,
    FACT_SCHEMA,
    SALES_SCHEMA,
    Dimension,
    build_schema,
)
from starmart.operators.members import LAST_LABEL
from starmart.operators.merge import merge_latest
from starmart.plans.gold import (
    PartitionLayout,
    Star,
    refresh_dimension,
    refresh_dimensions,
)
from starmart.plans.silver import enrich
from starmart.plans.upsert import merge_into
from starmart.streaming.feed import FileStream

_MICRO_BATCH_COLUMN = "micro_batch"


class StreamingStar(Star):
    """A star schema with the metadata needed to merge late-arriving or replayed rows.

    Dimension members store the label of the record that supplied their name, and facts store the
    micro-batch that wrote them. These extra columns mean it needs its own directory, which
    `import_star` can populate from another star schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str = "gold",
        layout: PartitionLayout = PartitionLayout(),
    ):
        fact_schema = build_schema(FACT_SCHEMA, **{_MICRO_BATCH_COLUMN: StringType()})
        super().__init__(spark, path, schema, fact_schema, layout)

    def reports_dated_by(self, dimension: Dimension) -> list[str]:
        return [LAST_LABEL] if dimension.reported else []


def start_dimension_stream(
    stream: FileStream, star: StreamingStar, dimension: Dimension
) -> StreamingQuery:
    """Stream updates into one dimension. Late rows with older labels never revert a name."""
    return stream.start(
        stream.rows(SALES_SCHEMA),
        lambda sales, _: refresh_dimension(star, dimension, sales),
    )


def start_delivery_stream(stream: FileStream, star: StreamingStar) -> StreamingQuery:
    """Merge incoming deliveries into the star schema, updating dimensions before facts.

    Each combination of the four fact keys retains exactly the rows with its highest `batch_no`,
    even if a delivery spans several micro-batches or arrives out of order.
    """
    return stream.start(stream.rows(DELIVERY_SCHEMA), partial(merge_deliveries, star))


def merge_deliveries(star: StreamingStar, arrived: DataFrame, batch_name: str) -> None:
    """Merge one micro-batch. A replay first removes the facts written by the previous attempt."""
    silver = materialize(
        enrich(arrived).withColumn(_MICRO_BATCH_COLUMN, lit(batch_name))
    )
    refresh_dimensions(star, silver)

    def merge_facts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        other_batches = existing.filter(
            ~col(_MICRO_BATCH_COLUMN).eqNullSafe(batch_name)
        )
        return merge_latest(
            other_batches, incoming, FACT_KEYS, "batch_no", partial_versions=True
        )

    merge_into(star.facts, star.as_facts(silver), merge_facts)
