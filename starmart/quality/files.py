"""Quality checks for incoming CSV files stored as a table of numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.delimited import strip_carriage_return
from starmart.model import SALES_FIELDS
from starmart.operators.bags import find_duplicate_multisets
from starmart.sources.csv_files import (
    HeaderRule,
    check_headers,
    parse_lines,
    rejected_lines,
)


def find_invalid_lines(
    lines: DataFrame, header_rule: HeaderRule = HeaderRule()
) -> DataFrame:
    """Return the lines that a load would reject, each with its first rejection reason."""
    headers = check_headers(
        lines.filter(col("line_no") == 1), SALES_FIELDS, header_rule
    )
    return rejected_lines(parse_lines(lines, headers, SALES_FIELDS))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file that has records to the first file with the same multiset of records.

    Headers, empty lines, line endings and line order are ignored.
    """
    records = (
        lines.filter(col("line_no") != 1)
        .select("file_name", strip_carriage_return(col("line_text")).alias("record"))
        .filter(col("record") != "")
    )
    return (
        find_duplicate_multisets(records, "file_name", "record")
        .toDF("file_name", "record_count", "first_file")
        .withColumn("is_resent", col("first_file") != col("file_name"))
    )
