"""Data quality queries over the tables in a data directory. Each takes `(spark, data_dir)`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.concurrency import map_concurrently
from starmart.lake.tables import VersionedTable
from starmart.model import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    DIMENSIONS_WITH_NAMES,
    Dimension,
)
from starmart.operators.merge import union_all
from starmart.plans.extract import TableSource, get_watermark
from starmart.plans.warehouse import create_scratch_warehouse
from starmart.quality import change_sets, extracts, files, names, profile, rows, star
from starmart.sources.datasets import Dataset


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their rejection reasons, so senders can fix them."""
    quarantine_table = create_scratch_warehouse(spark).rejected_lines
    quarantine_table.append(
        files.find_invalid_lines(Dataset(spark, data_dir).csv_lines)
    )
    return quarantine_table.read()


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files that duplicate another file's records, before they are loaded twice."""
    return files.find_duplicate_files(Dataset(spark, data_dir).csv_lines)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, range and maximum length of each source column."""
    return profile.profile_columns(Dataset(spark, data_dir).sales)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into valid and quarantine tables, and return their union with flags."""
    warehouse = create_scratch_warehouse(spark)
    sales = Dataset(spark, data_dir).sales
    valid_table = warehouse.table(VersionedTable, "silver", "valid_sales", sales.schema)
    quarantine_table = warehouse.table(
        VersionedTable, "silver", "unfit_sales", rows.QUARANTINE_SCHEMA
    )
    rows.validate_and_quarantine(sales, valid_table, quarantine_table)
    valid_sales = valid_table.read().withColumns(
        dict.fromkeys(rows.VALIDATION_FLAGS, lit(False))
    )
    return valid_sales.withColumn("is_valid", lit(True)).unionByName(
        quarantine_table.read().withColumn("is_valid", lit(False))
    )


def repeated_rows_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the sales from the source (batch 0) and the incremental batches."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.table(
        VersionedTable, "silver", "distinct_sales", rows.DISTINCT_SALES_SCHEMA
    )
    all_sales = dataset.sales.withColumn("batch_no", lit(0)).unionByName(
        dataset.deliveries
    )
    table.replace(rows.deduplicate_sales(all_sales))
    return table.read()


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate composite keys, which a one-to-one fact merge would reject."""
    return rows.key_conflicts(Dataset(spark, data_dir).sales)


def extract_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watermark, the maximum source date ID and the size of the next extract."""
    dataset = Dataset(spark, data_dir)
    return extracts.summarize_backlog(dataset.sales, get_watermark(dataset.marks))


def skipped_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the incremental batches that the extract would silently skip."""
    dataset = Dataset(spark, data_dir)
    stored_watermark = get_watermark(dataset.marks)
    new_watermark = TableSource(dataset.sales).highest_label(above=stored_watermark)
    initial_watermark = stored_watermark if new_watermark is None else new_watermark
    return extracts.find_skipped_rows(dataset.deliveries, initial_watermark)


def member_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct branch and dealer (ID, name) pairs to identify IDs with multiple names."""
    get_variants = partial(names.name_variants, Dataset(spark, data_dir).sales)
    return union_all(map_concurrently(spark, get_variants, DIMENSIONS_WITH_NAMES))


def misspelt_branch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch names at edit distance 1, which can split a branch in reports grouped by name."""
    return names.find_misspellings(Dataset(spark, data_dir).sales, BRANCH)


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the dealer names that the dimension overwrites."""
    return names.build_name_history(Dataset(spark, data_dir).sales, DEALER)


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer IDs linked by shared names to identify likely duplicate registrations."""
    return names.find_identity_groups(Dataset(spark, data_dir).sales, DEALER)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts, null foreign keys, and invalid or unused members per dimension."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        star.check_referential_integrity(dataset.facts, dataset.members(dim), dim)
        for dim in DIMENSIONS
    )


def source_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and totals between the source and the stored facts by date ID."""
    dataset = Dataset(spark, data_dir)
    return star.reconcile(dataset.sales, dataset.facts, dataset.members(DATE))


def dimension_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches and dealers that a refresh would insert, update or leave unchanged."""
    dataset = Dataset(spark, data_dir)

    def diff_dimension(dimension: Dimension) -> DataFrame:
        return change_sets.diff_members(
            dataset.sales, dataset.members(dimension), dimension
        )

    return union_all(map_concurrently(spark, diff_dimension, DIMENSIONS_WITH_NAMES))


def fact_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how replaying the source would change the facts of existing dimension members."""
    dataset = Dataset(spark, data_dir)
    return change_sets.diff_facts(dataset.sales, dataset.facts, dataset.dimensions)
