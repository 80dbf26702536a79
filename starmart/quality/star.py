"""Referential integrity and source reconciliation checks for the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from starmart.functions.sales import total
from starmart.model import DATE, LABEL, Dimension


def check_referential_integrity(
    facts: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a one-row referential integrity summary for a dimension.

    Counts null and duplicate IDs, unused members, and facts with a null, orphaned or matched key.
    Facts are aggregated by key before the join, so both sides have one row per key.
    """
    fact_counts = facts.groupBy(dimension.key).agg(count("*").alias("facts"))
    member_keys = members.select(
        dimension.key, dimension.id, lit(True).alias("is_member")
    )
    is_member = col("is_member").isNotNull()
    has_key = col(dimension.key).isNotNull()
    counts_by_id = (
        member_keys.join(fact_counts, dimension.key, "full")
        .groupBy(dimension.id)
        .agg(
            count_if(is_member).alias("member_rows"),
            count_if(col("facts").isNull()).alias("unused_rows"),
            F.sum(when(~has_key, col("facts"))).alias("null_key_facts"),
            F.sum(when(has_key & ~is_member, col("facts"))).alias("orphan_facts"),
            F.sum(when(is_member, col("facts"))).alias("matched_facts"),
        )
    )
    has_id = col(dimension.id).isNotNull()
    member_rows = col("member_rows")
    count_cols = ("unused_rows", "null_key_facts", "orphan_facts", "matched_facts")
    return counts_by_id.agg(
        lit(dimension.name).alias("dimension"),
        total(member_rows).alias("member_rows"),
        total(when(~has_id, member_rows)).alias("null_id_rows"),
        count_if(has_id & (member_rows > 1)).alias("repeated_ids"),
        *[total(name).alias(name) for name in count_cols],
    )


def reconcile(sales: DataFrame, facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare row counts, revenue and units between the source and the fact table by date ID."""

    def build_aggregates(side: str) -> list[Column]:
        return [
            count("*").alias(f"{side}_rows"),
            F.sum("revenue").alias(f"{side}_revenue"),
            F.sum("units_sold").alias(f"{side}_units"),
        ]

    source_totals = sales.groupBy(LABEL).agg(*build_aggregates("source"))
    fact_totals = (
        facts.groupBy(DATE.key)
        .agg(*build_aggregates("fact"))
        .join(dim_date, DATE.key, "left")
    )
    column_pairs = [
        (f"source_{name}", f"fact_{name}") for name in ("rows", "revenue", "units")
    ]
    status = (
        when(col("fact_rows") == 0, "source_only")
        .when(col("source_rows") == 0, "fact_only")
        .when(
            least(*[col(source) == col(fact) for source, fact in column_pairs]), "equal"
        )
        .otherwise("different")
    )
    return (
        source_totals.unionByName(fact_totals, allowMissingColumns=True)
        .groupBy(LABEL)
        .agg(*[total(name).alias(name) for pair in column_pairs for name in pair])
        .withColumn("status", status)
    )
