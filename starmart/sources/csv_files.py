"""Read incoming CSV files and validate them line by line. Column order may vary between files.

Files are read as splittable text, so a very large file is processed by many tasks. Each line is
then joined to a small header lookup table that holds the column indexes for its file.

A file may also arrive in chunks, in a Hive-style partition layout: `file=NAME/first_line=N/...`.
Each chunk repeats the header, and N is the line number of its first record. Rows, rejected lines
and the ledger then report the name and line numbers of the original file.
"""

import dataclasses
import re
from collections.abc import Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
    zeroifnull,
)

from starmart.fields import Field, IntegerField
from starmart.functions.delimited import is_number, split_record, strip_carriage_return
from starmart.lake.paths import Location, StoragePath
from starmart.lake.scratch import materialize
from starmart.operators.joins import lookup_join

LINE_SCHEMA = "line_text STRING"
# Only LF terminates a line; a CR is data unless it directly precedes the LF.
READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_BYTE_ORDER_MARK = "\ufeff"
_CHUNK_PATH_PATTERN = r"(?s)^(.*/|)file=([^/]*)/first_line=(\d{1,18})/[^/]*$"
# A partitioned write's placeholder for an empty partition value, and its completion marker file.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_PATTERN = re.compile(r"(^|/)_SUCCESS$")
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_HIDDEN_FILE_PATTERN = r"(^|/)[_.]|\._COPYING_$"


@dataclasses.dataclass(frozen=True)
class HeaderRule:
    """Header validation rule. The default is exactly the declared fields, unquoted, in any order.

    `renames` maps source column names to field names. With `allow_byte_order_mark`, a leading
    U+FEFF is ignored; it is always ignored in compressed files.
    """

    renames: Mapping[str, str] = dataclasses.field(default_factory=dict)
    allow_byte_order_mark: bool = False

    def names(self) -> Column:
        """Return the column names in `line_text`, with `renames` applied."""
        line = strip_carriage_return(col("line_text"))
        if self.allow_byte_order_mark:
            line = regexp_replace(line, f"^{_BYTE_ORDER_MARK}", "")
        if not self.renames:
            return split(line, ",")
        rename_map = create_map(*map(lit, chain.from_iterable(self.renames.items())))
        return transform(
            split(line, ","), lambda name: coalesce(rename_map[name], name)
        )

    def accepts(self, fields: Sequence[Field]) -> Column:
        """Check whether `line_text` is a valid header for `fields`."""
        expected = sorted(field.name for field in fields)
        aliases = [
            expected[0],
            *(old for old, new in self.renames.items() if new == expected[0]),
        ]
        is_candidate = greatest(lit(False), *map(col("line_text").contains, aliases))
        matches = sort_array(self.names()) == lit(expected)
        return when(is_candidate, matches).otherwise(False)


def list_files(spark: SparkSession, landing_dir: Location) -> DataFrame:
    """Recursively list the files in a directory, with their `path`, `file_name` and `hidden` flag.

    Spark skips files and directories whose names start with `_` or `.`.
    """
    paths = [
        name
        for name in StoragePath(spark, landing_dir).file_names()
        if not _SUCCESS_MARKER_PATTERN.search(name)
    ]
    files_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return files_df.select(
        "path",
        original_file_name("path"),
        col("path").rlike(_HIDDEN_FILE_PATTERN).alias("hidden"),
    )


def original_file_name(path_col: str = "file_name") -> Column:
    """Derive the original `file_name` from the path of a file or one of its chunks."""
    directory, name = (
        regexp_extract(path_col, _CHUNK_PATH_PATTERN, group) for group in (1, 2)
    )
    original_name = concat(
        directory,
        when(name != _HIVE_DEFAULT_PARTITION, _percent_decode(name)).otherwise(""),
    )
    is_chunk = col(path_col).contains("/first_line=") & col(path_col).rlike(
        _CHUNK_PATH_PATTERN
    )
    return when(is_chunk, original_name).otherwise(col(path_col)).alias("file_name")


def read_lines(
    spark: SparkSession, path: Location, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from a single file, all files under a directory, or the named files in it."""
    location = StoragePath(spark, path)
    input_paths = (
        [location] if file_names is None else [location / name for name in file_names]
    )
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(input_path))
        for input_path in input_paths
    ]
    text_df = spark.read.schema(LINE_SCHEMA).options(**READ_OPTIONS).text(escaped_paths)
    base_dir = location.parent if location.is_file() else location
    return with_position(with_file_metadata(text_df, base_dir))


def read_records(
    spark: SparkSession,
    path: Location,
    fields: Sequence[Field],
    rule: HeaderRule = HeaderRule(),
) -> DataFrame:
    """Read the well-formed records from a file or directory, keeping all fields as strings.

    Header lines are dropped, even when they appear later in a file.
    """
    lines_df = read_lines(spark, path)
    headers_df = check_headers(
        get_header_candidates(lines_df, fields, rule), fields, rule
    )
    return get_valid_records(
        split_lines(lines_df.filter(~rule.accepts(fields)), headers_df, fields), fields
    )


def with_file_metadata(text_df: DataFrame, base_dir: StoragePath) -> DataFrame:
    """Add the source file name, file size and split offset to each line of a batch or stream."""
    split_start = col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        _file_name(base_dir), "_metadata.file_size", split_start, "line_text"
    )


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a `position` column that captures the read order within a split, before any shuffle."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def get_header_candidates(
    lines_df: DataFrame, fields: Sequence[Field], rule: HeaderRule
) -> DataFrame:
    """Return each `file_name`, with the `line_text` of its first line if that could be a header.

    Non-header lines collapse into one empty candidate per file, which avoids sorting them. The
    text reader strips a byte order mark (BOM). It is detected as a three-byte gap between the file
    size and the total line length (two bytes if there is no trailing LF) and restored.
    """
    is_first_split = col("split_start") == 0
    line = col("line_text")
    candidate = (
        when(is_first_split & rule.accepts(fields), line)
        .otherwise("")
        .alias("line_text")
    )
    missing_bytes = col("file_size") - F.sum("bytes")
    bom = when(
        missing_bytes.isin(2, 3) & ~col("file_name").rlike(_COMPRESSED_FILE_PATTERN),
        _BYTE_ORDER_MARK,
    )
    return (
        lines_df.groupBy("file_name", "file_size", candidate)
        .agg(
            F.min(when(is_first_split, col("position"))).alias("position"),
            F.sum(octet_length(line) + 1).alias("bytes"),
        )
        .groupBy("file_name", "file_size")
        .agg(concat_ws("", bom, min_by("line_text", "position")).alias("line_text"))
    )


def check_headers(
    headers_df: DataFrame, fields: Sequence[Field], rule: HeaderRule
) -> DataFrame:
    """Validate each file's header, returning `header_ok` and the column indexes in `places`."""
    column_indexes = [
        array_position(rule.names(), field.name).cast("int") - 1 for field in fields
    ]
    header_cols = [
        rule.accepts(fields).alias("header_ok"),
        array(*column_indexes).alias("places"),
    ]
    return materialize(headers_df.select("file_name", *header_cols))


def split_lines(
    lines_df: DataFrame, headers_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Add one string column per field, matched by name using the validated `headers_df`.

    `outcome` is "empty" for an empty line, "header" if its file has no valid header, "fields"
    for invalid quoting or a wrong field count, and "valid" otherwise. Empty fields become null.
    """
    outcome = (
        when(col("line_text").isin("", "\r"), "empty")
        .when(~coalesce("header_ok", lit(False)), "header")
        .when(~array_size("values").eqNullSafe(len(fields)), "fields")
        .otherwise("valid")
    )
    field_cols = [
        nullif(get("values", col("places")[index]), lit("")).alias(field.name)
        for index, field in enumerate(fields)
    ]
    return (
        lookup_join(lines_df, headers_df, ["file_name"])
        .withColumn("record", strip_carriage_return(col("line_text")))
        .withColumn("values", split_record(col("record")))
        .select(*lines_df.columns, outcome.alias("outcome"), *field_cols)
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Apply `split_lines` and cast the fields to their declared types.

    Adds two error outcomes: "number" if a numeric field is malformed, and otherwise "range" if
    one is out of range for its column. Overlong strings are truncated rather than rejected.
    """
    integer_cols = [field.name for field in fields if isinstance(field, IntegerField)]
    is_malformed = lit(False)
    cast_failed = lit(False)
    for name in integer_cols:
        is_malformed |= ~is_number(col(name))
        cast_failed |= col(name).isNotNull() & col(f"typed_{name}").isNull()
    reject_reason = when(is_malformed, "number").otherwise("range")
    outcome = when((col("outcome") == "valid") & cast_failed, reject_reason).otherwise(
        col("outcome")
    )
    return (
        split_lines(lines_df, headers_df, fields)
        .withColumns(
            {f"typed_{field.name}": field.convert(col(field.name)) for field in fields}
        )
        .select(
            *lines_df.columns,
            # The explode blocks predicate pushdown. A filter pushed any lower would split the
            # line again for every field that the outcome depends on.
            explode(array(outcome)).alias("outcome"),
            *[col(f"typed_{field.name}").alias(field.name) for field in fields],
        )
    )


def get_valid_records(parsed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the `file_name` and the fields of every valid record."""
    field_names = [field.name for field in fields]
    return parsed_df.filter(col("outcome") == "valid").select(
        original_file_name(), *field_names
    )


def number_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the non-empty invalid lines, with their 1-based `line_no` within the file.

    A single scan reduces each split to its invalid lines and a count of the rest. Each split's
    starting line is then derived from the line counts of the file's preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    invalid_line = when(
        _is_invalid(), struct("position", "line_text", "outcome")
    ).alias("fault")
    counts_df = materialize(
        parsed_df.groupBy(*split_keys, invalid_line).agg(
            count("*").alias("lines"), F.max("position").alias("last_position")
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    chunk_start_line = regexp_extract("file_name", _CHUNK_PATH_PATTERN, 3).try_cast(
        "bigint"
    )
    chunk_offset = zeroifnull(chunk_start_line - 2)
    position_offset = F.sum(F.sum("lines")).over(cumulative_window) - F.max(
        "last_position"
    )
    chunk_line_no = col("fault.position") + col("shift")
    line_no = when(chunk_line_no == 1, chunk_line_no).otherwise(
        chunk_line_no + chunk_offset
    )
    return (
        counts_df.filter(col("fault").isNotNull())
        .join(
            counts_df.groupBy(*split_keys).agg(position_offset.alias("shift")),
            split_keys,
        )
        .select(original_file_name(), "fault.*", line_no.alias("line_no"))
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the non-empty invalid lines after the header, with their `line_no` and `reason`."""
    return parsed_df.filter(_is_invalid() & (col("line_no") != 1)).select(
        "file_name", "line_no", "line_text", col("outcome").alias("reason")
    )


def _is_invalid() -> Column:
    return ~col("outcome").isin("valid", "empty")


def _file_name(base_dir: StoragePath) -> Column:
    """Return the percent-decoded path of a row's source file, relative to `base_dir`."""
    encoded = substr(col("_metadata.file_path"), lit(len(base_dir.uri.rstrip("/")) + 2))
    return _percent_decode(encoded).alias("file_name")


def _percent_decode(encoded: Column) -> Column:
    decoded = try_url_decode(replace(encoded, lit("+"), lit("%2B")))
    return coalesce(when(encoded.contains("%"), decoded), encoded)
