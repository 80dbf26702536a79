"""Entry points that run the warehouse jobs on the tables in a data directory.

Each function takes `(spark, data_dir)`, runs one job and returns its result. The data directory
is read-only; all output is written to shared scratch space.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from starmart.concurrency import map_concurrently
from starmart.functions.sales import revenue_per_unit, total
from starmart.lake.catalog import describe_table
from starmart.lake.scratch import ScratchFolder
from starmart.lake.tables import read_folders
from starmart.model import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_KEYS,
    LABEL,
    MEASURES,
    MODEL,
    SALE_IDS,
    SILVER_SCHEMA,
    Dimension,
)
from starmart.operators.members import assign_keys
from starmart.operators.merge import union_all
from starmart.operators.star import FLAT_COLUMNS, with_dimension_keys
from starmart.plans.backfill import backfill, backfill_bronze
from starmart.plans.corrections import (
    RETRIED_FACT_SCHEMA,
    apply_corrections,
    retry_corrections,
)
from starmart.plans.dealer_totals import DealerTotals
from starmart.plans.extract import TableSource, extract, get_watermark
from starmart.plans.gold import (
    import_dimension,
    import_star,
    refresh_dimension,
    refresh_dimensions,
    refresh_star,
)
from starmart.plans.refresh import refresh, refresh_silver, replace_silver
from starmart.plans.repair import REPAIRED_FACT_SCHEMA, repair_duplicate_members
from starmart.plans.replay import replay
from starmart.plans.rollback import (
    RESTORED_FACT_SCHEMA,
    merge_revocably,
    withdraw_delivery,
)
from starmart.plans.silver import enrich, query_silver, read_silver, rebuild_silver
from starmart.plans.warehouse import create_scratch_warehouse
from starmart.sources.datasets import Dataset


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, populate its source tables, rerun setup, and describe their columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.set_up()
    warehouse.source.append(dataset.sales)
    warehouse.mark.replace(dataset.marks)
    warehouse.set_up()
    tables = (warehouse.source, warehouse.mark)
    return union_all(describe_table(spark, table.name) for table in tables)


def initial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial extract with no watermark and return bronze with the new watermark."""
    warehouse = create_scratch_warehouse(spark)
    extract(
        TableSource(Dataset(spark, data_dir).sales), warehouse.mark, warehouse.bronze
    )
    return with_watermark(warehouse.bronze.read(), "new_mark", warehouse.mark.read())


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after an extract from the stored watermark and a rerun with no new rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.mark.replace(dataset.marks)
    for _ in range(2):
        extract(TableSource(dataset.sales), warehouse.mark, warehouse.bronze)
    bronze_df = with_watermark(warehouse.bronze.read(), "old_mark", dataset.marks)
    return with_watermark(bronze_df, "new_mark", warehouse.mark.read())


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the next extract would copy, without writing bronze or the watermark."""
    dataset = Dataset(spark, data_dir)
    source = TableSource(dataset.sales)
    watermark = get_watermark(dataset.marks)
    high = source.highest_label(above=watermark)
    return (
        dataset.sales.limit(0) if high is None else source.rows_between(watermark, high)
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from a bronze directory containing all sales and return it."""
    silver_path = ScratchFolder(spark, "silver") / "sales"
    rebuild_silver(spark, Dataset(spark, data_dir).path("sales_data"), silver_path)
    return read_folders(spark, SILVER_SCHEMA, silver_path)


def silver_path_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SELECT DISTINCT model_id, model_category FROM {silver}",
) -> DataFrame:
    """Build silver and query it by path. The default query lists models and their categories."""
    silver_path = ScratchFolder(spark, "silver") / "sales"
    rebuild_silver(spark, Dataset(spark, data_dir).path("sales_data"), silver_path)
    return query_silver(spark, silver_path, statement)


def extract_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled extract on the initial sales and after each delivery; return silver."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.mark.replace(dataset.marks)
    for source in iter_source_snapshots(dataset):
        refresh_silver(warehouse, source)
    return warehouse.silver.read()


def late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract after each delivery, backfill late rows, and compare row counts per date label."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    for source in iter_source_snapshots(dataset):
        extract(source, warehouse.mark, warehouse.bronze)
    before_df = backfill_bronze(warehouse, dataset.all_sales)
    by_label = warehouse.bronze.read().groupBy(LABEL)
    return (
        by_label.agg(
            count("*").alias("rows_after"), total("revenue").alias("revenue_after")
        )
        .join(before_df.select(LABEL, col("stored_rows").alias("rows_before")), LABEL)
        .select(LABEL, "rows_before", "rows_after", "revenue_after")
        .withColumn("recopied", col("rows_before") != col("rows_after"))
    )


def late_rows_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales, backfill all delivered rows, and return the denormalized star schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    refresh(warehouse, TableSource(dataset.sales))
    backfill(warehouse, dataset.all_sales)
    return warehouse.star.read_joined().select(*FLAT_COLUMNS)


def dimensions_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the members of all four dimensions after their initial load."""
    star = create_scratch_warehouse(spark).star
    refresh_dimensions(star, read_sales_as_silver(Dataset(spark, data_dir)))
    return union_all(
        members_df.select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id).alias("member_id"),
            coalesce(*dimension.attributes, lit(None).cast("string")).alias(
                "attribute"
            ),
            col(dimension.key).alias("dim_key"),
        )
        for dimension, members_df in star.read_dimensions().items()
    )


def dim_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the model dimension, inserting new models with their category."""
    return _run_dimension_refresh(Dataset(spark, data_dir), MODEL)


def dim_branch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the branch dimension, inserting new branches and overwriting names."""
    return _run_dimension_refresh(Dataset(spark, data_dir), BRANCH)


def dim_dealer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the dealer dimension, inserting new dealers and overwriting names."""
    return _run_dimension_refresh(Dataset(spark, data_dir), DEALER)


def dim_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the date dimension, inserting new date labels."""
    return _run_dimension_refresh(Dataset(spark, data_dir), DATE)


def member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key a refresh would use for each ID in the sales, flagging new keys."""
    dataset = Dataset(spark, data_dir)

    def resolve_keys(dim: Dimension) -> DataFrame:
        ids_df = dataset.sales.select(dim.id).filter(col(dim.id).isNotNull()).distinct()
        return (
            assign_keys(ids_df, dataset.members(dim), dim)
            .select(lit(dim.name), dim.id, dim.key, "is_new")
            .toDF("dimension", "member_id", "dim_key", "is_new")
        )

    return union_all(map_concurrently(spark, resolve_keys, DIMENSIONS))


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive surrogate keys a refresh would assign to new members."""
    return member_keys(spark, data_dir).filter("is_new").drop("is_new")


def star_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sale's surrogate keys in the existing dimensions; unmatched keys are null."""
    dataset = Dataset(spark, data_dir)
    df = with_dimension_keys(
        dataset.sales.select(*SALE_IDS, *MEASURES), dataset.dimensions
    )
    return df.withColumn("revenue_per_unit", revenue_per_unit()).select(
        *SALE_IDS, *FACT_COLUMNS
    )


def fact_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from scratch and return the facts with their natural keys."""
    star = create_scratch_warehouse(spark).star
    refresh_star(star, read_sales_as_silver(Dataset(spark, data_dir)))
    return star.read_joined().select(*FACT_COLUMNS, *SALE_IDS)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries in a single load and return the facts with their natural keys."""
    dataset = Dataset(spark, data_dir)
    star = create_scratch_warehouse(spark).star
    import_star(star, dataset.dimensions, dataset.facts)
    refresh_star(star, enrich(dataset.deliveries.drop("batch_no")))
    return star.read_joined().select(*FACT_COLUMNS, *SALE_IDS)


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries as corrections and return the facts with their source batch numbers."""
    dataset = Dataset(spark, data_dir)
    star = create_scratch_warehouse(spark).star
    import_star(star, dataset.dimensions, dataset.facts)
    apply_corrections(star, dataset.deliveries)
    return star.facts.read()


def set_aside_corrections_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts and pending corrections after the deliveries, a refresh and a retry.

    `status` indicates whether a row was `applied` on delivery, `retried` after the refresh added
    its dimension members, is still `waiting`, or is an `uncorrected` fact.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, RETRIED_FACT_SCHEMA)
    star = warehouse.star
    warehouse.mark.replace(dataset.marks)
    import_star(star, dataset.dimensions, dataset.facts)
    for batch_no in dataset.batch_numbers():
        apply_corrections(star, dataset.delivery(batch_no))
    refresh(warehouse, TableSource(dataset.sales))
    retry_corrections(warehouse.reopened().star)

    columns = (*SALE_IDS, *MEASURES, "batch_no")
    retried = col("retried")
    status = when(retried, "retried").when(~retried, "applied").otherwise("uncorrected")
    pending_df = star.waiting_corrections.read().select(*columns, lit("waiting"))
    return star.read_joined().select(*columns, status.alias("status")).union(pending_df)


def gold_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema after corrections and a full replay, which preserves them."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    import_star(warehouse.star, dataset.dimensions, dataset.facts)
    apply_corrections(warehouse.star, dataset.deliveries)
    warehouse.bronze.write_extract(0, dataset.sales)
    replace_silver(warehouse)
    replay(warehouse.reopened())
    name_columns = (*BRANCH.reported, *DEALER.reported)
    return warehouse.star.read_joined().select(
        *SALE_IDS, *name_columns, *MEASURES, "batch_no"
    )


def delivery_rollback(
    spark: SparkSession, data_dir: str, faulty_batch: int = 2
) -> DataFrame:
    """Merge all deliveries, roll back `faulty_batch`, and return the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, RESTORED_FACT_SCHEMA)
    import_star(warehouse.star, dataset.dimensions, dataset.facts)
    for batch_no in dataset.batch_numbers():
        merge_revocably(warehouse.star, dataset.delivery(batch_no))
    withdraw_delivery(warehouse.reopened().star, faulty_batch)
    is_restored = col("restored").eqNullSafe(True).alias("restored")
    return warehouse.star.read_joined().select(
        *SALE_IDS, *MEASURES, "batch_no", is_restored
    )


def duplicate_member_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimension members and return the resulting facts."""
    dataset = Dataset(spark, data_dir)
    star = create_scratch_warehouse(spark, REPAIRED_FACT_SCHEMA).star
    import_star(
        star, dataset.dimensions, dataset.facts.withColumn("rekeyed", lit(False))
    )
    repair_duplicate_members(star)
    return star.facts.read().select(*MEASURES, *FACT_KEYS, "rekeyed")


def dealer_totals_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-dealer totals, initialized from the sales and updated with each delivery."""
    dataset = Dataset(spark, data_dir)
    totals = DealerTotals(create_scratch_warehouse(spark).star)
    totals.start_from(dataset.sales)
    for batch_no in dataset.batch_numbers():
        totals.apply(batch_no, dataset.delivery(batch_no))
    return totals.summary.read()


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized star schema after a refresh and a rerun with no new rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.mark.replace(dataset.marks)
    import_star(warehouse.star, dataset.dimensions, dataset.facts)
    for _ in range(2):
        refresh(warehouse, TableSource(dataset.sales))
    return warehouse.star.read_joined().select(*FLAT_COLUMNS)


def end_to_end_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema, refresh it after each delivery, and return it denormalized."""
    warehouse = create_scratch_warehouse(spark)
    for source in iter_source_snapshots(Dataset(spark, data_dir)):
        refresh(warehouse.reopened(), source)
    return warehouse.star.read_joined().select(*FLAT_COLUMNS)


def read_sales_as_silver(dataset: Dataset) -> DataFrame:
    """Read the dataset's sales directory with the derived silver columns."""
    return read_silver(dataset.spark, dataset.path("sales_data"))


def iter_source_snapshots(dataset: Dataset) -> Iterator[TableSource]:
    """Yield the initial source, then a cumulative snapshot after each delivery."""
    yield TableSource(dataset.sales)
    for batch_no in dataset.batch_numbers():
        delivered_df = dataset.deliveries.filter(col("batch_no") <= batch_no).drop(
            "batch_no"
        )
        yield TableSource(dataset.sales.unionByName(delivered_df))


def with_watermark(
    df: DataFrame, column_name: str, watermark_df: DataFrame
) -> DataFrame:
    """Add the watermark from a control table as a literal column."""
    return df.withColumn(column_name, lit(get_watermark(watermark_df)).cast("string"))


def _run_dimension_refresh(dataset: Dataset, dimension: Dimension) -> DataFrame:
    """Refresh and return a dimension, with each row's pre-refresh key in `stored_key`."""
    star = create_scratch_warehouse(dataset.spark).star
    before_df = dataset.members(dimension)
    import_dimension(star, dimension, before_df)
    refresh_dimension(star, dimension, read_sales_as_silver(dataset))
    stored_keys_df = before_df.select(col(dimension.key).alias("stored_key"))
    after_df = star.dimensions[dimension].read()
    return after_df.join(
        stored_keys_df, col(dimension.key) == col("stored_key"), "left"
    )
