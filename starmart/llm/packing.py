"""Pack document pieces into fixed-capacity training sequences.

Only the length histogram is collected to the driver. The packing plan that `patterns` builds from it
becomes a slot table, and the n-th piece of each length is assigned to the n-th slot of that length.
"""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from starmart.llm.patterns import Pattern, plan_sequences
from starmart.llm.rows import checkpoint_rows
from starmart.operators.ordering import with_preceding_aggregates

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "together",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, both zero-based and without gaps.

    Each row needs a `length` from 1 to `capacity`. Rows of equal length are ordered by `doc_id`
    and `piece`, nulls first, and duplicate rows each get their own slot. Existing `sequence_id`
    and `offset` columns are replaced; all others are preserved. Empty input produces no sequences.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    indexed_rows = checkpoint_rows(
        pieces.drop("sequence_id", "offset").select(row_no, struct("*").alias("row"))
    )
    # Compute placements on a narrow projection so the other columns are shuffled only once.
    lengths = indexed_rows.select("row_no", "row.doc_id", "row.piece", "row.length")
    return indexed_rows.join(_compute_placements(lengths, capacity), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `offsets`.

    The offsets mark where attention masks and position ids must reset. No padding is added.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_placements(lengths: DataFrame, capacity: int) -> DataFrame:
    """Return the `sequence_id` and `offset` for each `row_no`."""
    # A valid histogram has at most `capacity` rows; one more is enough to detect an invalid length.
    histogram = dict(lengths.groupBy(zeroifnull("length")).count().take(capacity + 1))
    slots = lengths.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    order_by = ["doc_id", "piece", "row_no"]
    ranked = with_preceding_aggregates(
        lengths, order_by, group_by=["length"], sums={"rank": lit(1)}
    )
    # The plan has only a few patterns per length, so the capacity bounds the broadcast size.
    return (
        ranked.join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row_no",
            "first_sequence + (rank - first_rank) DIV together AS sequence_id",
            "first_offset + (rank - first_rank) % together * length AS offset",
        )
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and length; `together` counts its adjacent pieces of that length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            n_pieces = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    offset,
                    n_pieces,
                )
            )
            offset += n_pieces * length
        first_sequence += n_sequences
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
