"""Helpers for text DataFrames: row-wise UDFs, checkpointing, and joining findings to documents."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.lake.scratch import materialize
from starmart.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    unique_column_name,
)
from starmart.sizing import fits_broadcast

_ROW_BATCH_SIZE = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to the Python values of each row using an Arrow UDF.

    Rows are transferred in Arrow batches and converted a few hundred at a time, so memory use does
    not scale with the partition or batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                arrays = batch.slice(start, _ROW_BATCH_SIZE).flatten()
                results = map(func, *(array.to_pylist() for array in arrays))
                yield pa.array(list(results), arrow_type)

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(struct(*columns))


def encode_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes to avoid decoding it in Python. Null becomes empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its upstream shuffle files.

    Intermediate results are as large as the corpus, so cleanup cannot wait for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def join_findings(
    documents_df: DataFrame, findings_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join findings, at most one per document `key`, onto the documents.

    Returns the joined DataFrame and a struct column with each row's finding, or null. The added
    columns have random names to avoid collisions with existing ones. If the findings are too large
    to broadcast, a Bloom filter limits the shuffle to documents that may have a match.
    """
    key_col = unique_column_name("key")
    finding_col = unique_column_name("finding")
    lookup_df = findings_df.select(
        col("key").alias(key_col), struct("*").alias(finding_col)
    )
    keyed_df = documents_df.withColumn(key_col, document_key())
    if fits_broadcast(lookup_df):
        return lookup_join(keyed_df, lookup_df, [key_col]), col(finding_col)
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, lookup_df, xxhash64(key_col)
    )
    null_padded_df = unmatched_df.withColumn(finding_col, lit(None))
    return lookup_join(candidates_df, lookup_df, [key_col]).union(null_padded_df), col(
        finding_col
    )


def quote_column_names(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks so that `select` treats them literally."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]
