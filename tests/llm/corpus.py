"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import collect_multiset, make_df, write_parquet

DOCUMENT_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"key row label weight grade words spans hits phrase fingerprint kept score".split(),
    *("layout", "host", "length", "offset", "a.b", "c`d"),
)

# Null, empty and blank texts, a duplicate row, duplicate and null IDs, and a long text.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "\x00 \u00a0 İ ß 𝒳 \u2028 K"),
    (-5, "one row twice"),
    (-5, "one row twice"),
    (-6, "one id"),
    (-6, "with two texts"),
    (None, "a row without an id"),
    (None, None),
    (2**62, " ".join(f"long{i % 9973}" for i in range(60_000))),
]


def random_text(seed, n_words, vocabulary=5000):
    """Generate random text that is deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from `rows`, with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, rows, schema))


def write_data_dir(data_dir, **tables):
    """Write each `(rows, schema)` pair as a Parquet table and return the directory path."""
    for name, (rows, schema) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, StructType.fromDDL(schema))
    return str(data_dir)


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_leading_columns_equal(result, expected):
    """Assert that the leading columns of `result` match the expected rows, ignoring row order."""
    expected = Counter(expected)
    assert (
        collect_multiset(result, *result.columns[: len(next(iter(expected)))])
        == expected
    )
