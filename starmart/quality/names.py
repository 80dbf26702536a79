"""Branch and dealer name checks: variants, misspellings, history and entity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from starmart.functions.text import normalize_name
from starmart.lake.scratch import materialize
from starmart.model import LABEL, Dimension
from starmart.operators.components import group_by_shared_links
from starmart.operators.joins import join_lookups, lookup_join
from starmart.operators.spelling import find_one_edit_pairs


def name_variants(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each (ID, name) pair with its row count, date ID range and the ID's variant count."""
    (name_col,) = dimension.reported
    variants = materialize(
        sales.groupBy(
            col(dimension.id).alias("member_id"), col(name_col).alias("member_name")
        ).agg(
            count("*").alias("row_count"),
            F.min(LABEL).alias("first_date_id"),
            F.max(LABEL).alias("last_date_id"),
        )
    )
    variant_counts = variants.groupBy("member_id").agg(
        count("*").alias("variant_count")
    )
    variants_with_counts = lookup_join(
        variants, variant_counts, ["member_id"], null_safe=True
    )
    return variants_with_counts.select(lit(dimension.name).alias("dimension"), "*")


def find_misspellings(
    sales: DataFrame, dimension: Dimension, members_per_lane: int = 100_000
) -> DataFrame:
    """Return name pairs at edit distance 1, with row counts and whether any member used both.

    To avoid skew, members sharing a common name are salted into buckets of about
    `members_per_lane` each. The bucket size does not affect the result.
    """
    (name_col,) = dimension.reported
    member_names = materialize(
        sales.filter(col(name_col).isNotNull())
        .groupBy(col(name_col).alias("name"), col(dimension.id).alias("member"))
        .count()
    )
    name_counts = member_names.groupBy("name").agg(
        F.sum("count"), count("member").alias("members")
    )
    lookups = {
        f"name_{side}": name_counts.toDF(
            f"name_{side}", f"rows_{side}", f"members_{side}"
        )
        for side in "ab"
    }
    pair_cols = list(lookups)
    pairs = materialize(
        join_lookups(find_one_edit_pairs(name_counts, "name").toDF(*pair_cols), lookups)
    )

    def max_salt(member_count: Column) -> Column:
        return floor(member_count / members_per_lane)

    salt = pmod(xxhash64("member"), max_salt(col("members")) + 1).alias("lane")
    salted = lookup_join(member_names, name_counts, ["name"]).select(
        "name", "member", salt
    )

    # Join on the name with fewer members first, so the more common name only needs a semi join.
    a_is_rarer = col("members_a") <= col("members_b")
    probes = pairs.select(
        *pair_cols,
        when(a_is_rarer, col("name_a")).otherwise(col("name_b")).alias("name"),
        when(a_is_rarer, col("name_b")).otherwise(col("name_a")).alias("other"),
        explode(sequence(lit(0), max_salt(least("members_a", "members_b")))).alias(
            "lane"
        ),
    )
    same_member_pairs = (
        probes.join(salted, ["name", "lane"])
        .join(
            member_names.withColumnRenamed("name", "other"),
            ["other", "member"],
            "left_semi",
        )
        .select(*pair_cols, lit(True).alias("is_shared"))
        .distinct()
    )
    return pairs.join(same_member_pairs, pair_cols, "left").select(
        *pair_cols,
        "rows_a",
        "rows_b",
        col("is_shared").isNotNull().alias(f"same_{dimension.name}"),
    )


def build_name_history(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 2 history of each member's name, with date ID validity ranges.

    Rows are first aggregated to one per member and date ID, so no window partition is larger
    than the date dimension.
    """
    (name_col,) = dimension.reported
    member_window = Window.partitionBy(dimension.id).orderBy(LABEL)
    return (
        sales.filter(col(dimension.id).isNotNull())
        .filter(col(LABEL).isNotNull() & col(name_col).isNotNull())
        .groupBy(dimension.id, LABEL)
        .agg(F.max(name_col).alias(name_col))
        .withColumn("name_before", lag(name_col).over(member_window))
        .filter(~col(name_col).eqNullSafe(col("name_before")))
        .select(
            dimension.id,
            row_number().over(member_window).alias("version_no"),
            name_col,
            col(LABEL).alias("valid_from"),
            lead(LABEL).over(member_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def find_identity_groups(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Group IDs into connected components by shared name, ignoring ASCII case and extra spaces."""
    (name_col,) = dimension.reported
    member_names = (
        sales.filter(col(dimension.id).isNotNull())
        .select(dimension.id, name_col)
        .distinct()
    )
    normalized = materialize(
        member_names.withColumn(name_col, normalize_name(name_col))
    )
    groups = materialize(
        group_by_shared_links(normalized, member=dimension.id, link=name_col)
    )
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(groups, group_sizes, ["group_id"])
