"""Load delivered CSV files into the source table."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when, zeroifnull
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from starmart.concurrency import run_concurrently
from starmart.lake.paths import Location
from starmart.lake.scratch import discarding_steps, materialize
from starmart.lake.tables import AppendTable
from starmart.model import SALES_FIELDS, SALES_SCHEMA, build_schema
from starmart.plans.extract import DatabaseSource
from starmart.sources import csv_files
from starmart.sources.csv_files import HeaderRule

log = logging.getLogger(__name__)

FILE_SCHEMA = build_schema(file_name=StringType())
LOADED_SCHEMA = StructType([*FILE_SCHEMA, *SALES_SCHEMA])
LEDGER_SCHEMA = build_schema(FILE_SCHEMA, header_ok=BooleanType())
REJECTED_SCHEMA = build_schema(
    FILE_SCHEMA, line_no=LongType(), line_text=StringType(), reason=StringType()
)


def load_lines(
    lines: DataFrame,
    write_valid: Callable[[DataFrame], None],
    write_rejected: Callable[[DataFrame], None],
    rule: HeaderRule,
) -> DataFrame:
    """Parse whole files, routing valid records to `write_valid` and rejects to `write_rejected`.

    Both outputs keep `file_name`. The lines are parsed once per output, which is cheaper than
    caching them. Returns the header validation results.
    """
    header_candidates = csv_files.get_header_candidates(lines, SALES_FIELDS, rule)
    headers = csv_files.check_headers(header_candidates, SALES_FIELDS, rule)
    parsed = csv_files.parse_lines(lines, headers, SALES_FIELDS)
    jobs = [
        lambda: write_valid(csv_files.get_valid_records(parsed, SALES_FIELDS)),
        lambda: write_rejected(
            csv_files.rejected_lines(csv_files.number_invalid_lines(parsed))
        ),
    ]
    run_concurrently(lines.sparkSession, jobs)
    return headers


def load_part(
    lines: DataFrame,
    target: AppendTable,
    rejected: AppendTable,
    part: str,
    rule: HeaderRule,
) -> DataFrame:
    """Load lines as a named part of both tables, so that a retry overwrites them."""
    write_valid, write_rejected = (
        partial(table.append, part=part) for table in (target, rejected)
    )
    return load_lines(lines, write_valid, write_rejected, rule)


@discarding_steps()
def load_files(
    path: Location,
    target: AppendTable | DatabaseSource,
    rejected: AppendTable,
    rule: HeaderRule = HeaderRule(),
) -> None:
    """Load one CSV file, or all files under a folder. Reloading a file appends its rows again.

    There is no ledger, so a file that yields no lines is recorded in `rejected` as a single row
    with null line fields and the reason "hidden file" or "empty file".
    """
    # List before reading, so that a file arriving in between is not reported as empty.
    files = csv_files.list_files(rejected.spark, path)
    lines = csv_files.read_lines(rejected.spark, path)
    headers = load_lines(lines, target.append, rejected.append, rule)
    unread_files = files.join(
        headers.withColumnRenamed("file_name", "path"), "path", "left_anti"
    )
    if not unread_files.isEmpty():
        reason = when(col("hidden"), "hidden file").otherwise("empty file")
        rejected_files = unread_files.select("file_name", lit(None), lit(None), reason)
        rejected.append(rejected_files.toDF(*REJECTED_SCHEMA.names))


def load_new_files(
    landing_path: Location,
    target: AppendTable,
    rejected: AppendTable,
    ledger: AppendTable,
    files_per_load: int = 10_000,
    rule: HeaderRule = HeaderRule(),
) -> int:
    """Load each file under `landing_path` that is not yet in the ledger, exactly once.

    Part names are derived from the number of loads in the ledger. If a load fails before its files
    are recorded, the next one overwrites its rows instead of duplicating them. Empty and hidden
    files yield no rows and are recorded as having no valid header.

    Returns the number of files loaded.
    """
    files = csv_files.list_files(target.spark, landing_path)

    @discarding_steps()
    def load_next_batch() -> int:
        pending_files = files.join(ledger.read_files(), "file_name", "left_anti")
        file_names = (
            pending_files.select("file_name")
            .distinct()
            .orderBy("file_name")
            .limit(files_per_load)
        )
        batch_files = materialize(files.join(file_names, "file_name", "left_semi"))
        file_rows = batch_files.collect()
        if file_rows:
            part = f"files-{len(ledger.parts()) + 1:06d}"
            paths = [file.path for file in file_rows if not file.hidden]
            lines = csv_files.read_lines(target.spark, landing_path, paths)
            headers = load_part(lines, target, rejected, part, rule)
            header_checks = batch_files.join(
                headers.withColumnRenamed("file_name", "path"), "path", "left"
            )
            by_file = header_checks.fillna(False).groupBy("file_name")
            ledger.append(by_file.agg(bool_and("header_ok").alias("header_ok")), part)
            log.info("Loaded %s", part)
        return len({file.file_name for file in file_rows})

    file_counts = [load_next_batch()]
    while file_counts[-1] == files_per_load:
        file_counts.append(load_next_batch())
    return sum(file_counts)


def summarize_file_loads(
    target: AppendTable, rejected: AppendTable, ledger: AppendTable
) -> DataFrame:
    """Return the loaded and rejected row counts for each file in the ledger."""
    summary = ledger.read_files()
    for count_column, table in (("loaded_rows", target), ("rejected_rows", rejected)):
        counts = table.read_files(schema=FILE_SCHEMA).groupBy("file_name").count()
        joined = summary.join(counts, "file_name", "left")
        summary = joined.withColumn(count_column, zeroifnull("count")).drop("count")
    return summary
