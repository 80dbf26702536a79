"""An exact similarity join for strings at edit distance 1.

Two strings differ by one substitution if deleting the same position from both makes them equal,
and by one insertion if deleting a character from one yields the other. Joining on hashes of these
deletion variants therefore produces only true matches and hash collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    substr,
    xxhash64,
)

from starmart.lake.scratch import materialize
from starmart.operators.joins import join_lookups
from starmart.sizing import get_shuffle_partitions

# The text outside a block is hashed once per block, not per position, to keep long strings cheap.
_BLOCK_SIZE = 64


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all pairs of strings that differ by one inserted, deleted or substituted code point.

    Values in `column` must be distinct. Each pair is returned with the smaller string in `text_a`
    and the greater in `text_b`.
    """
    texts = materialize(
        df.select(col(column).alias("text"))
        .filter(col("text").isNotNull())
        .withColumn("text_no", monotonically_increasing_id())
    )
    # Repartition first, since each string explodes into many rows.
    repartitioned = texts.repartition(
        get_shuffle_partitions(df.sparkSession), "text_no"
    )
    signatures = _deletion_signatures(repartitioned)
    # Force a sort-merge join: the planner underestimates the exploded rows and would broadcast them.
    left = signatures.withColumnRenamed("text_no", "left_no").hint("merge")

    substitutions = left.join(
        signatures.withColumnRenamed("text_no", "right_no"), ["signature", "position"]
    ).filter(col("left_no") < col("right_no"))
    deletions = left.join(
        _full_text_signatures(repartitioned).withColumnRenamed("text_no", "right_no"),
        "signature",
    )
    candidates = materialize(
        substitutions.unionByName(deletions).select("left_no", "right_no").distinct()
    )

    lookups = {
        f"{side}_no": texts.toDF(side, f"{side}_no") for side in ("left", "right")
    }
    return (
        join_lookups(candidates, lookups)
        .filter(levenshtein("left", "right", threshold=1) == 1)
        .select(
            least("left", "right").alias("text_a"),
            greatest("left", "right").alias("text_b"),
        )
    )


def _split_into_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Extract a `piece` of up to `width` characters at each block start, and hash the rest."""
    text, start = col("text"), col("start")
    block_starts = explode(sequence(lit(0), length(text), lit(_BLOCK_SIZE)))
    return texts.withColumn("start", block_starts).select(
        "text_no",
        xxhash64(F.left(text, start), substr(text, start + width + 1)).alias("context"),
        substr(text, start + 1, lit(width)).alias("piece"),
    )


def _signature(piece: Column) -> Column:
    return xxhash64("context", piece).alias("signature")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Compute a signature for every single-character deletion of each string."""
    piece = col("piece")
    position = col("position")
    deletion_variant = concat(F.left(piece, position - 1), substr(piece, position + 1))
    return (
        _split_into_blocks(texts, _BLOCK_SIZE)
        .filter(piece != "")
        .withColumn("position", explode(sequence(lit(1), length(piece))))
        .select("text_no", "position", _signature(deletion_variant))
    )


def _full_text_signatures(texts: DataFrame) -> DataFrame:
    """Compute one signature per block, treating each string as a deletion variant of a longer one."""
    return _split_into_blocks(texts, _BLOCK_SIZE - 1).select(
        "text_no", _signature(col("piece"))
    )
