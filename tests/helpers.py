"""Helpers for building test inputs, collecting results and simulating crashes."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.model import DEALER, DIMENSIONS, FACT_KEYS, SALES_COLUMNS, SALES_SCHEMA
from starmart.plans.gold import import_star
from starmart.sources.datasets import STORED_FACT_SCHEMA

HEADER = ",".join(SALES_COLUMNS)

# Treat small tables as large ones: disable auto-broadcast joins and shuffle partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_sale(**overrides):
    """Build a sale record from default values and optional overrides."""
    defaults = (
        "B1",
        "D1",
        "Cat-M1",
        100,
        1,
        "DT001",
        1,
        1,
        2024,
        "North",
        "Acme",
        "Make",
    )
    return dict(zip(SALES_COLUMNS, defaults, strict=True)) | overrides


def make_csv_line(columns=SALES_COLUMNS, **overrides):
    """Format a sale as a CSV line. Overrides are inserted verbatim, without quoting."""
    return ",".join(str(make_sale(**overrides)[name]) for name in columns)


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=SALES_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema=SALES_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def import_small_star(star, dealers, dealer_keys):
    """Seed a star with `dealers`, other `make_sale()` members at key 1, and a fact per dealer key."""
    base_row = make_sale() | dict.fromkeys(FACT_KEYS, 1)
    dimensions = {
        dim: make_df(star.spark, [base_row], dim.schema) for dim in DIMENSIONS
    }
    dimensions[DEALER] = make_df(star.spark, dealers, DEALER.schema)
    facts = [base_row | {DEALER.key: key} for key in dealer_keys]
    import_star(star, dimensions, make_df(star.spark, facts, STORED_FACT_SCHEMA))


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def get_file_mtimes(directory):
    """Return the modification time of every file under a local `StoragePath`."""
    paths = Path(str(directory).removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_restart(warehouse):
    """Reopen the warehouse as if after a restart, with its files intact and an empty catalog."""
    for layer in ("source", "silver", "gold"):
        schema = f"{warehouse.prefix}{layer}"
        for object_type in ("VIEW", "TABLE"):
            for _, name, _ in warehouse.spark.sql(
                f"SHOW {object_type}S IN {schema}"
            ).collect():
                warehouse.spark.sql(f"DROP {object_type} {schema}.{name}")
    return warehouse.reopened()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at(target, method):
    """Inject a crash at `target.method` and assert that the block triggers it."""
    with patch.object(target, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def crash_at_call(call_number, target_class, method, job):
    """Run `job` with a crash injected at the nth call to `method`; return whether it crashed."""
    original = getattr(target_class, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(target_class, method, call_or_crash):
        try:
            job()
        except SimulatedCrash:
            return True
    return False
