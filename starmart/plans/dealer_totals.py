"""A per-dealer aggregate table that is updated incrementally with each delivery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType, StringType

from starmart.concurrency import run_concurrently
from starmart.functions.dates import label_block
from starmart.functions.sales import total
from starmart.lake.layers import BLOCK
from starmart.lake.markers import LoadProgress
from starmart.lake.scratch import discarding_steps
from starmart.model import MEASURES, SALE_IDS, build_schema
from starmart.operators.merge import replace_by_key, union_all, semi_join_by_key
from starmart.operators.ordering import get_max_value
from starmart.plans.gold import Star

_METRICS = ("fact_count", "total_revenue", "total_units")
_SALE_SCHEMA = build_schema(
    **dict.fromkeys(SALE_IDS, StringType()), **dict.fromkeys(MEASURES, LongType())
)
_SUMMARY_SCHEMA = build_schema(
    dealer_id=StringType(),
    **dict.fromkeys(_METRICS, LongType()),
    last_batch=IntegerType(),
)


class DealerTotals:
    """Maintains the gold table `dealer_totals` and its underlying facts in `dealer_sales`.

    The facts are retained so that a correction can subtract the values it replaces.
    """

    def __init__(self, star: Star):
        self.summary = star.table("dealer_totals", _SUMMARY_SCHEMA)
        self.facts = star.partitioned_table(
            "dealer_sales", _SALE_SCHEMA, BLOCK, label_block
        )

    def start_from(self, sales: DataFrame) -> None:
        """Run the initial load of the facts and their summary."""
        jobs = [
            partial(self.facts.replace, sales),
            partial(self.summary.replace, _sum_deltas(_compute_deltas(sales, sign=1))),
        ]
        run_concurrently(sales.sparkSession, jobs)

    @discarding_steps()
    def apply(self, batch_no: int, delivery: DataFrame) -> None:
        """Upsert a delivery into the facts on the four natural ids, and update the summary.

        Only the fact partitions for the delivery's labels are read. The summary is written first
        and records the batch number, so a retry after that write skips it and only replaces the
        facts. Batches must be applied in order, and an interrupted batch must be completed first.
        """
        summary = self.summary.read()
        progress = LoadProgress(self.facts.folder)
        last_batch = get_max_value(summary, "last_batch")
        if last_batch is not None and batch_no != last_batch:
            if batch_no < last_batch:
                raise ValueError(f"Batch {batch_no} cannot follow batch {last_batch}")
            if progress.pending([last_batch]):
                raise ValueError(
                    f"Batch {last_batch} stopped halfway and must be applied again"
                )
        if not progress.pending([batch_no]):
            return

        incoming = delivery.select(*_SALE_SCHEMA.names)
        partitions = self.facts.partitions_of(incoming)
        stored = self.facts.read(partitions)
        if batch_no != last_batch:
            replaced = semi_join_by_key(stored, incoming, SALE_IDS)
            additions = _compute_deltas(incoming, 1, batch_no)
            retractions = _compute_deltas(replaced, -1)
            self.summary.replace(
                _sum_deltas(union_all([summary, additions, retractions]))
            )
        self.facts.replace_partitions(
            partitions, replace_by_key(stored, incoming, SALE_IDS)
        )
        progress.record(batch_no)


def _compute_deltas(
    facts: DataFrame, sign: int, batch_no: int | None = None
) -> DataFrame:
    """Return each fact's signed contribution to its dealer's totals."""
    amounts = [lit(1).cast("bigint"), col("revenue"), col("units_sold")]
    return facts.select(
        "dealer_id",
        *[
            (amount * sign).alias(metric)
            for amount, metric in zip(amounts, _METRICS, strict=True)
        ],
        lit(batch_no).cast("int").alias("last_batch"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("dealer_id").agg(
        *[total(metric).alias(metric) for metric in _METRICS],
        F.max("last_batch").alias("last_batch"),
    )
