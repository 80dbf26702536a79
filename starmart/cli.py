"""Command-line interface. Run as `python -m starmart WAREHOUSE COMMAND` or via `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starmart.estimates.price_index import like_for_like_index
from starmart.estimates.segments import segment_dealers
from starmart.lake.compaction import TARGET_FILE_BYTES
from starmart.model import DATE, DIMENSIONS, LABEL, WATERMARK_FIELDS, SALES_FIELDS
from starmart.operators.merge import union_all
from starmart.plans.backfill import backfill
from starmart.plans.corrections import apply_corrections, retry_corrections
from starmart.plans.extract import DatabaseWatermarkStore, DatabaseSource, get_watermark
from starmart.plans.gold import PartitionLayout, import_star
from starmart.plans.load import summarize_file_loads, load_files, load_new_files
from starmart.plans.refresh import (
    compact_bronze,
    refresh,
    refresh_silver,
    replace_silver,
)
from starmart.plans.repair import repair_duplicate_members
from starmart.plans.replay import replay
from starmart.plans.rollback import merge_revocably, withdraw_delivery
from starmart.plans.silver import query_silver
from starmart.plans.warehouse import Warehouse
from starmart.quality.extracts import summarize_backlog
from starmart.quality.profile import profile_columns
from starmart.quality.rows import key_conflicts
from starmart.quality.star import check_referential_integrity, reconcile
from starmart.reports import dealers, prices, sales
from starmart.session import start_session
from starmart.sources.csv_files import HeaderRule
from starmart.sources.database import SETTINGS_PREFIX, Database, get_configured_database
from starmart.sources.datasets import Dataset

_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}
_MEGABYTE = 2**20

SILVER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "branch-units": sales.units_by_year_and_branch,
    "top-branches": sales.top_branches,
    "monthly-trend": sales.monthly_trend,
    "rollup": sales.rollup,
    "market-share": sales.market_share,
    "label-calendar": sales.label_calendar,
    "rolling-revenue": dealers.rolling_revenue,
    "retention": dealers.cohort_retention,
    "networks": dealers.distribution_networks,
    "price-outliers": prices.outlying_prices,
    "price-index": like_for_like_index,
    "segments": segment_dealers,
    "profile": profile_columns,
    "key-conflicts": key_conflicts,
}


def _setup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the schemas and source tables, and register tables from earlier runs."""
    print(f"The warehouse in {warehouse.folder} is ready")


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load new CSV files from a directory into the source table."""
    rule = HeaderRule(dict(options.rename), options.allow_byte_order_mark)
    rejected = warehouse.rejected_lines
    loaded_files = warehouse.loaded_files
    if options.untracked:
        target = _database_source(warehouse, options) or warehouse.source
        load_files(options.path, target, rejected, rule)
    elif options.database_table:
        raise SystemExit(
            "Files that go into a database are not tracked; add --untracked"
        )
    else:
        load_new_files(
            options.path, warehouse.source, rejected, loaded_files, rule=rule
        )


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load source rows above the watermark through bronze and silver into the star schema."""
    job = refresh_silver if options.silver_only else refresh
    job(warehouse, _database_source(warehouse, options))


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh, and backfill late-arriving rows that the watermark filter skipped."""
    backfill(warehouse, _read_source_rows(warehouse, options))


def _correct(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply numbered correction batches to the fact table. The latest batch takes precedence."""
    apply_corrections(warehouse.star, warehouse.spark.read.parquet(options.path))


def _retry_corrections(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply pending corrections whose dimension members now exist."""
    retry_corrections(warehouse.star)


def _deliver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge numbered batches and their new dimension members, allowing rollback of each batch."""
    merge_revocably(warehouse.star, warehouse.spark.read.parquet(options.path))


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Roll back one batch merged by `deliver`, restoring the fact rows it replaced."""
    withdraw_delivery(warehouse.star, options.batch_no)


def _import_star(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Import an external star schema as the gold layer, preserving its rows and keys."""
    snapshot = Dataset(warehouse.spark, options.path)
    import_star(warehouse.star, snapshot.dimensions, snapshot.facts)


def _replay(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replay all of silver into gold, or into one dimension, preserving corrections."""
    replay(warehouse, _DIMENSIONS_BY_NAME.get(options.dimension))


def _compact_bronze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small bronze files into fewer, larger ones."""
    print(f"Replaced {compact_bronze(warehouse, options.target_mb * _MEGABYTE)} files")


def _rebuild_silver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild silver from all of bronze."""
    replace_silver(warehouse)


def _repair_members(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Deduplicate dimension members."""
    repair_duplicate_members(warehouse.star)


def _files(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Summarize the loaded and rejected lines for each tracked file."""
    return summarize_file_loads(
        warehouse.source, warehouse.rejected_lines, warehouse.loaded_files
    )


def _backlog(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show the watermark and how much data the next refresh would extract."""
    return summarize_backlog(
        _read_source_rows(warehouse, options), get_watermark(warehouse.mark.read())
    )


def _integrity(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Check the star schema for orphaned facts and duplicate or unused dimension members."""
    facts = warehouse.star.facts.read()
    dimensions = warehouse.star.read_dimensions()
    return union_all(
        check_referential_integrity(facts, dim_df, dim)
        for dim, dim_df in dimensions.items()
    )


def _reconcile(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show the date labels where silver and the fact table differ."""
    star = warehouse.star
    compared = reconcile(
        warehouse.silver.read(), star.facts.read(), star.dimensions[DATE].read()
    )
    return compared.filter("status != 'equal'")


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a report on silver."""
    return SILVER_REPORTS[options.name](warehouse.silver.read())


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run SQL on the catalog tables, with {silver} as a placeholder for the silver directory."""
    return query_silver(warehouse.spark, warehouse.silver.folder, options.statement)


def _database(warehouse: Warehouse) -> Database:
    database = get_configured_database(warehouse.spark)
    if database is None:
        raise SystemExit(
            f"A table in a database needs the Spark setting {SETTINGS_PREFIX}url"
        )
    return database


def _database_source(
    warehouse: Warehouse, options: argparse.Namespace
) -> DatabaseSource | None:
    table = options.database_table
    return DatabaseSource(_database(warehouse), table) if table else None


def _use_database_watermark(warehouse: Warehouse, table: str) -> None:
    database = _database(warehouse)
    database.create_table(table, WATERMARK_FIELDS)
    warehouse.mark = DatabaseWatermarkStore(database, table, warehouse.bronze)


def _parse_column_rename(argument: str) -> tuple[str, str]:
    header_name, separator, column = argument.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected HEADER=COLUMN")
    return header_name, column


def _read_source_rows(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    source = _database_source(warehouse, options)
    if source is None:
        return warehouse.source.read()
    return source.database.read(source.table, SALES_FIELDS, split_by=LABEL)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Run a vehicle sales warehouse."
    )
    parser.add_argument("warehouse", help="folder that holds all layers")
    parser.add_argument(
        "--prefix", default="", help="put this before the catalog schema names"
    )
    for setting, default in asdict(PartitionLayout()).items():
        flag = f"--{setting.replace('_', '-')}"
        help_text = "layout of gold tables that are new"
        parser.add_argument(
            flag, type=int, default=default, metavar="N", help=help_text
        )
    parser.set_defaults(database_mark=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_cmd("setup", _setup)
    load_cmd = add_cmd("load", _load)
    load_cmd.add_argument(
        "path", help="a folder of CSV files, or with --untracked also one file"
    )
    load_cmd.add_argument(
        "--untracked", action="store_true", help="load even if loaded before"
    )
    load_cmd.add_argument(
        "--rename",
        action="append",
        type=_parse_column_rename,
        default=[],
        metavar="HEADER=COLUMN",
    )
    load_cmd.add_argument("--allow-byte-order-mark", action="store_true")
    refresh_cmd = add_cmd("refresh", _refresh)
    refresh_cmd.add_argument(
        "--silver-only", action="store_true", help="stop before the star"
    )
    backfill_cmd = add_cmd("backfill", _backfill)
    backlog_cmd = add_cmd("backlog", _backlog)
    for batch_cmd in (add_cmd("correct", _correct), add_cmd("deliver", _deliver)):
        batch_cmd.add_argument("path", help="Parquet: batch_no and a sale's columns")
    add_cmd("retry-corrections", _retry_corrections)
    add_cmd("withdraw", _withdraw).add_argument("batch_no", type=int)
    star_path_help = "folder of stored_dim_<name>.parquet and stored_fact_sales.parquet"
    add_cmd("import-star", _import_star).add_argument("path", help=star_path_help)
    add_cmd("replay", _replay).add_argument("--dimension", choices=_DIMENSIONS_BY_NAME)
    rebuild_cmd = add_cmd("rebuild-silver", _rebuild_silver)
    compact_cmd = add_cmd("compact-bronze", _compact_bronze)
    compact_cmd.add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE
    )
    add_cmd("repair-members", _repair_members)
    files_cmd = add_cmd("files", _files)
    report_cmd = add_cmd("report", _report)
    sql_cmd = add_cmd("sql", _sql)
    report_cmd.add_argument("name", choices=SILVER_REPORTS)
    sql_cmd.add_argument("statement")
    audit_cmds = add_cmd("integrity", _integrity), add_cmd("reconcile", _reconcile)

    for source_cmd in (load_cmd, refresh_cmd, backfill_cmd, backlog_cmd):
        source_cmd.add_argument(
            "--database-table", help="this table, over JDBC, is the source"
        )
    for watermark_cmd in (
        refresh_cmd,
        backfill_cmd,
        backlog_cmd,
        rebuild_cmd,
        compact_cmd,
    ):
        watermark_cmd.add_argument(
            "--database-mark", help="this table, over JDBC, holds the mark"
        )
    for output_cmd in (backlog_cmd, files_cmd, report_cmd, sql_cmd, *audit_cmds):
        output_cmd.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        output_cmd.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, using the given Spark session or starting a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)

    layout = PartitionLayout(options.labels_per_partition, options.member_partitions)
    warehouse = Warehouse(
        spark or start_session(), options.warehouse, options.prefix, layout=layout
    )
    warehouse.set_up()
    if options.database_mark:
        _use_database_watermark(warehouse, options.database_mark)
    result = options.run(warehouse, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
