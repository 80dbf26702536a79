"""Exactly-once streaming ingestion into the source table and the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.lake.layers import Layer
from starmart.lake.paths import StoragePath
from starmart.lake.tables import AppendTable
from starmart.model import SALES_SCHEMA
from starmart.plans.load import load_part
from starmart.plans.silver import enrich
from starmart.sources import csv_files
from starmart.sources.csv_files import HeaderRule
from starmart.streaming.feed import FileStream


def load_arriving_files(
    stream: FileStream,
    target: AppendTable,
    rejected: AppendTable,
    rule: HeaderRule = HeaderRule(),
) -> StreamingQuery:
    """Stream CSV files into the typed source table, routing invalid lines to `rejected`.

    Files whose names start with `_` or `.` are treated as still being written and are skipped.
    """
    reader = stream.reader(csv_files.LINE_SCHEMA).options(**csv_files.READ_OPTIONS)
    lines = csv_files.with_file_metadata(
        reader.text(str(stream.path)), StoragePath(stream.spark, stream.path)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        load_part(csv_files.with_position(batch_df), target, rejected, batch_name, rule)

    return stream.start(lines, write_batch)


def append_to_silver(stream: FileStream, silver: Layer) -> StreamingQuery:
    """Incrementally enrich incoming bronze files instead of rebuilding the silver layer.

    Each micro-batch is written to its own directory alongside the extracts, and the next refresh
    loads it into the star schema.
    """
    enriched = enrich(stream.rows(SALES_SCHEMA))
    return stream.start(
        enriched, lambda df, batch_name: silver.write_micro_batch(batch_name, df)
    )
