"""Near-duplicate detection with SimHash (Charikar 2002) and exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by population count (popcount). The popcounts of two
fingerprints within the Hamming radius differ by at most that radius, so all other tile pairs are
skipped. The remaining pairs are compared exhaustively with NumPy's XOR and bit count.

That alone is quadratic, so tiles are built per shard. With the bits split into radius + 1 bands,
two matching fingerprints agree on at least one band, whose hash assigns them to the same shard.
The shard count scales with the input, which keeps the cost linear without missing any matches.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.lake.scratch import keeping_last_step
from starmart.llm.rows import (
    quote_column_names,
    document_key,
    apply_row_udf,
    checkpoint_rows,
    encode_utf8,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_SHARD_KEY = ("band", "shard")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: `shingle` size in words, and the maximum Hamming distance, `radius`.

    `shard_size` and `tile_size`, in fingerprints, partition the work and never affect the result.
    """

    shingle: int = 3
    radius: int = 2
    shard_size: int = 8192
    tile_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 <= self.radius < _BITS:
            raise ValueError(
                f"A shingle needs a word, and the radius must be below {_BITS}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash as a bigint: the bits set in over half of the shingle hashes.

        Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
        the shingle size forms a single shingle, and a text with no words has fingerprint 0.
        """
        return apply_row_udf(
            partial(_compute_fingerprint, size=self.shingle),
            "bigint",
            encode_utf8(text),
        )


def group_near_duplicates(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id.

    Null and empty texts have fingerprint 0 and match like any other; long texts are not truncated.
    Returns one row per input row, including duplicates and rows with a null id. `component_id` is
    null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints_df, representatives_df = _compute_fingerprints_and_representatives(
        documents_df, config
    )
    joined_df = lookup_join(fingerprints_df, representatives_df, ["fingerprint"])
    return joined_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Ties on id are broken by the text hash. If both are equal, an arbitrary row is kept.
    """
    _, representatives_df = _compute_fingerprints_and_representatives(
        documents_df, config
    )
    # Cast the key to a string so the join and the deduplication share one shuffle of the corpus.
    retained_keys_df = representatives_df.select(
        col("leader").cast("string").alias("key")
    ).distinct()
    row = struct(quote_column_names(documents_df)).alias("row")
    keyed_df = documents_df.select(document_key().cast("string").alias("key"), row)
    return (
        lookup_join(keyed_df, retained_keys_df, ["key"], "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges `a`, `b` over distinct `fingerprint`s that preserve the connected components.

    Each tile pair emits only a spanning forest, so a dense cluster's output is linear in its size.
    """
    tiles_df = checkpoint_rows(_build_tiles(fingerprints_df, config))
    tile_keys_df = tiles_df.select(*_SHARD_KEY, "tile")
    popcount_range = sequence(col("tile.ones"), col("tile.ones") + config.radius)
    left_df = tile_keys_df.select(
        *_SHARD_KEY, col("tile").alias("left"), explode(popcount_range).alias("ones")
    )
    right_df = tile_keys_df.select(*_SHARD_KEY, col("tile").alias("right"), "tile.ones")
    tile_pairs_df = (
        left_df.join(right_df, [*_SHARD_KEY, "ones"])
        .filter(col("left") <= col("right"))
        .join(tiles_df.toDF(*_SHARD_KEY, "left", "left_members"), [*_SHARD_KEY, "left"])
        .join(
            tiles_df.toDF(*_SHARD_KEY, "right", "right_members"), [*_SHARD_KEY, "right"]
        )
    )
    compare_tiles = partial(_find_spanning_links, radius=config.radius)
    edges = apply_row_udf(
        compare_tiles,
        "array<struct<a bigint, b bigint>>",
        "left_members",
        "right_members",
    )
    return tile_pairs_df.select(inline(edges))


def _compute_fingerprints_and_representatives(
    documents_df: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Map each document `key` to its `fingerprint`, and that to a representative key (`leader`)."""
    fingerprint = config.fingerprint("text").alias("fingerprint")
    fingerprints_df = checkpoint_rows(documents_df.select(document_key(), fingerprint))
    with keeping_last_step():
        # Partial aggregation reduces a large group of duplicates to one row before any shuffle.
        rank = struct(isnull("key.doc_id").alias("lacks_id"), "key")
        distinct_df = checkpoint_rows(
            fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
        )
        components_df = connected_components(link_fingerprints(distinct_df, config))
        linked_df = checkpoint_rows(
            distinct_df.join(
                components_df.toDF("fingerprint", "component"), "fingerprint"
            )
        )
        min_ranks_df = linked_df.groupBy("component").agg(F.min("rank").alias("best"))
        assignments_df = lookup_join(linked_df, min_ranks_df, ["component"]).select(
            "fingerprint", "best"
        )
        representative = coalesce("best", "rank").key.alias("leader")
        representatives_df = checkpoint_rows(
            distinct_df.join(assignments_df, "fingerprint", "left").select(
                "fingerprint", representative
            )
        )
    return fingerprints_df, representatives_df


def _build_tiles(fingerprints_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return `band`, `shard`, `tile` and `members`. Large popcount groups span multiple tiles."""
    n_bands = config.radius + 1
    masks = [
        _to_signed(sum(1 << bit for bit in range(band, _BITS, n_bands)))
        for band in range(n_bands)
    ]
    n_shards = max(1, math.ceil(fingerprints_df.count() / config.shard_size))
    fingerprint = col("fingerprint")
    sharded_df = fingerprints_df.select(
        fingerprint, posexplode(lit(masks)).alias("band", "mask")
    ).withColumns(
        {
            "shard": pmod(xxhash64(fingerprint.bitwiseAND(col("mask"))), n_shards),
            "ones": bit_count(fingerprint),
        }
    )
    n_tiles = ceil(count("*") / config.tile_size).alias("n_tiles")
    with_tile_counts_df = lookup_join(
        sharded_df,
        checkpoint_rows(sharded_df.groupBy(*_SHARD_KEY, "ones").agg(n_tiles)),
        [*_SHARD_KEY, "ones"],
    )
    tile = struct("ones", pmod(xxhash64(fingerprint), "n_tiles").alias("number"))
    members = collect_list(fingerprint).alias("members")
    return (
        with_tile_counts_df.withColumn("tile", tile)
        .groupBy(*_SHARD_KEY, "tile")
        .agg(members)
    )


def _compute_fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def _find_spanning_links(
    left: list[int], right: list[int], radius: int
) -> list[tuple[int, int]]:
    """Compare two tiles and link each fingerprint to the smallest in its connected component."""
    members = np.array(left + right, np.int64)
    bits = members.view(np.uint64)
    distances = np.bitwise_count(bits[: len(left), None] ^ bits[len(left) :])
    left_indices, right_indices = np.divmod(
        np.flatnonzero(distances <= radius), len(right)
    )
    right_indices += len(left)

    labels = members.copy()
    while np.any(labels[left_indices] != labels[right_indices]):
        np.minimum.at(labels, left_indices, labels[right_indices])
        np.minimum.at(labels, right_indices, labels[left_indices])
    is_linked = labels != members
    return list(zip(labels[is_linked].tolist(), members[is_linked].tolist()))


def _to_signed(bits: int) -> int:
    return bits - 2**_BITS if bits >> (_BITS - 1) else bits
