"""Substring deduplication across documents, using a compacted De Bruijn graph.

1. Every window of k words is an edge of the graph, from its first k - 1 words to its last k - 1.
   A window can only be a duplicate if its minimizer is, so all other windows are filtered out
   without being shuffled. An exact duplicate of a whole text is handled as a single walk.
2. Edges found in two or more texts are duplicates. A self-join merges an edge with its successor
   if every walk through one goes through the other, which yields the nonbranching paths.
3. Each path has a source location: the first document that contains it, and its offset there. The
   source words are hashed, and a later walk is removed only if its words have the same SHA-256.

The 64-bit hashes only generate candidate spans, so a collision never removes a word. Compaction
and minimizers follow Chikhi, Limasset and Medvedev, "Compacting de Bruijn graphs" (2016).
"""

import re
from functools import partial
from hashlib import sha256

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starmart.lake.scratch import keeping_last_step
from starmart.llm.rows import apply_row_udf, checkpoint_rows, encode_utf8
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_row_number

_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")
_MINIMIZER_RATIO = 0.4
# Distinguishes different texts that share an id. Duplicate rows have the same key.
_KEY_COLUMNS = ["doc_id", "text_hash"]

_SIGNATURE_SCHEMA = (
    "struct<digest binary, n_words int,"
    " runs struct<minimizer array<bigint>, start array<int>, end array<int>>>"
)
_WALK_SCHEMA = (
    "struct<position array<int>, edge array<bigint>, successor array<bigint>,"
    " is_first array<boolean>>"
)
_CLEANED_SCHEMA = (
    "struct<n_words bigint, spans array<struct<start int, end int>>, text binary>"
)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words` before removal, the removed `spans` as word offsets (`start` and an
    exclusive `end`), and the remaining `text`. Words are split on ASCII whitespace and compared
    exactly, always against the original input. A word is removed with its trailing whitespace.

    Texts that are null or shorter than a window are unchanged, and long texts are not truncated.
    Duplicates within a document, or between rows with the same id, are not removed. Rows with a
    null id are excluded from matching. Different texts with the same id are processed
    independently. Returns one row per input row. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    documents = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    joined = lookup_join(
        documents, _find_duplicate_walks(documents, window), _KEY_COLUMNS
    )
    cleaned = apply_row_udf(
        _remove_verified_spans, _CLEANED_SCHEMA, encode_utf8("text"), "walks"
    ).alias("cleaned")
    return joined.select("doc_id", "text", cleaned).select(
        "doc_id",
        "cleaned.n_words",
        "cleaned.spans",
        coalesce(col("cleaned.text").cast("string"), "text").alias("text"),
    )


def compact_paths(edge_occurrences: DataFrame) -> DataFrame:
    """Return duplicated nonbranching paths: first `edge`, `source_no`, `source_start`, `n_edges`.

    `edge_occurrences` has one row per `text_no` and `position`, with the `edge`, its `successor`
    at the next position, and `is_first`, which marks the edge's first occurrence in that text.
    A path's source is the text with the smallest `text_no`.
    """
    unique_successor = when(
        F.min("successor") == F.max("successor"), F.min("successor")
    )
    edges = edge_occurrences.groupBy("edge").agg(
        count("*").alias("walks"),
        # Give each branching edge a unique sentinel successor that matches no real edge.
        coalesce(unique_successor, bitwise_not("edge")).alias("successor"),
        F.min("text_no").alias("source_no"),
        min_by("position", when(col("is_first"), col("text_no"))).alias("position"),
        F.max("text_no").alias("last_no"),
    )
    duplicate_edges = checkpoint_rows(
        edges.filter(col("last_no") > col("source_no")).drop("last_no")
    )

    before = duplicate_edges.alias("before")
    after = duplicate_edges.alias("after")
    join_condition = [
        col("before.successor") == col("after.edge"),
        expr("before.walks = after.walks"),
    ]
    is_path_start = isnull("before.edge")
    is_path_end = isnull("after.edge")
    endpoints = (
        before.join(after, join_condition, "full")
        .filter(is_path_start | is_path_end)
        .select(
            "after.edge",
            is_path_start.alias("opens"),
            coalesce("after.source_no", "before.source_no").alias("source_no"),
            coalesce("after.position", "before.position").alias("source_start"),
        )
    )
    # Merged edges are adjacent in their source, so a path ends at the next endpoint in that text.
    source_window = Window.partitionBy("source_no").orderBy(
        "source_start", desc("opens")
    )
    n_edges = lead("source_start").over(source_window) - col("source_start") + 1
    paths = endpoints.withColumn("n_edges", coalesce(n_edges, lit(1)))
    return paths.filter("opens").drop("opens")


def walk_edges(candidates: DataFrame, window: int) -> DataFrame:
    """Build the input to `compact_paths`: one row per window that starts in a text's `runs`."""
    walk = apply_row_udf(
        partial(_walk, window=window), _WALK_SCHEMA, encode_utf8("text"), "runs"
    )
    return _explode_arrays(candidates, ["text_no"], walk)


@keeping_last_step()
def _find_duplicate_walks(documents: DataFrame, window: int) -> DataFrame:
    """Return, for each text key, its `walks` over paths whose source is an earlier document."""
    signature = apply_row_udf(
        partial(_compute_signature, window=window),
        _SIGNATURE_SCHEMA,
        encode_utf8("text"),
    ).alias("outline")
    signatures = checkpoint_rows(
        documents.select(*_KEY_COLUMNS, signature)
        .dropna()
        .select(*_KEY_COLUMNS, "outline.*")
    )
    exact_duplicates = checkpoint_rows(_find_exact_duplicates(signatures.drop("runs")))
    originals = lookup_join(
        signatures, exact_duplicates.select(_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"
    )
    candidates = _find_candidates(
        documents, _explode_arrays(originals, _KEY_COLUMNS, col("runs"))
    )

    edge_occurrences = checkpoint_rows(walk_edges(candidates, window))
    paths = checkpoint_rows(
        _with_digests(compact_paths(edge_occurrences), candidates, window)
    )
    path_starts = lookup_join(
        edge_occurrences.select("text_no", "position", "edge"), paths, ["edge"], "inner"
    )
    keyed_starts = path_starts.join(
        candidates.select("text_no", *_KEY_COLUMNS), "text_no"
    )
    duplicate_walks = keyed_starts.filter(col("doc_id") > col("source_id")).select(
        exact_duplicates.columns
    )
    walks = collect_list(struct("position", "n_words", "digest")).alias("walks")
    return checkpoint_rows(
        duplicate_walks.union(exact_duplicates).groupBy(_KEY_COLUMNS).agg(walks)
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return one full-length walk for each text with the same words as an earlier document."""
    sources = signatures.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    duplicates = lookup_join(signatures, sources, ["digest"]).filter(
        col("doc_id") > col("source_id")
    )
    return duplicates.select(
        *_KEY_COLUMNS, lit(0).alias("position"), "n_words", "digest"
    ).distinct()


@keeping_last_step()
def _find_candidates(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the texts that share a minimizer with another document, with the matching `runs`.

    Each text appears once, with a `text_no` that follows id order and identifies it in the graph.
    """
    runs = checkpoint_rows(runs)
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    shared_minimizers = checkpoint_rows(minimizers.filter("several").drop("several"))
    candidate_runs = lookup_join(
        runs, shared_minimizers, ["minimizer"], "left_semi"
    ).groupBy(_KEY_COLUMNS)
    candidate_runs = checkpoint_rows(
        candidate_runs.agg(collect_set(array("start", "end")).alias("runs"))
    )
    numbered = with_row_number(candidate_runs, _KEY_COLUMNS, "text_no")
    return checkpoint_rows(
        lookup_join(documents, numbered, _KEY_COLUMNS, "inner").dropDuplicates(
            _KEY_COLUMNS
        )
    )


def _with_digests(paths: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Hash each path's source words, returning `source_id`, `edge`, `n_words` and `digest`."""

    def hash_paths(text: bytes, source_paths: list[dict]) -> list[tuple]:
        words = text.split()
        paths_with_lengths = [
            (path, path["n_edges"] + window - 1) for path in source_paths
        ]
        return [
            (path["edge"], n, _digest(words, path["source_start"], n))
            for path, n in paths_with_lengths
        ]

    path_list = collect_list(struct("edge", "source_start", "n_edges")).alias("paths")
    sources = candidates.selectExpr(
        "text_no AS source_no", "doc_id AS source_id", "text"
    )
    result_schema = "array<struct<edge bigint, n_words int, digest binary>>"
    return (
        paths.groupBy("source_no")
        .agg(path_list)
        .join(sources, "source_no")
        .select(
            "source_id",
            inline(
                apply_row_udf(hash_paths, result_schema, encode_utf8("text"), "paths")
            ),
        )
    )


def _explode_arrays(texts: DataFrame, key: list[str], arrays: Column) -> DataFrame:
    """Explode a struct of equal-length arrays into rows, keeping the `key` columns."""
    expanded = texts.select(*key, arrays.alias("arrays")).select(*key, "arrays.*")
    return expanded.select(*key, inline(arrays_zip(*expanded.columns[len(key) :])))


def _gram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each n-gram of `size` words from its word hashes."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    powers = np.full(size, xxh3_64_intdigest(b"") | 3, np.uint64).cumprod()
    return np.convolve(hashes, powers, "valid").view(np.int64)


def _compute_signature(text: bytes, window: int) -> tuple | None:
    """Return the digest of all words, the word count, and the runs of windows sharing a minimizer.

    A window's minimizer is the minimum hash of the shorter n-grams it contains.
    """
    words = text.split()
    if len(words) < window:
        return None
    size = max(1, int(window * _MINIMIZER_RATIO))
    n_windows = len(words) - window + 1
    minimizers = sliding_window_view(_gram_hashes(words, size), n_windows).min(axis=0)
    bounds = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    )
    bounds = bounds.astype(np.int32)
    return (
        _digest(words, 0, len(words)),
        len(words),
        (minimizers[bounds[:-1]], bounds[:-1], bounds[1:]),
    )


def _walk(text: bytes, runs: list[list[int]], window: int) -> tuple | None:
    words = text.split()
    if len(words) < window:
        return None
    edges = _gram_hashes(words, window)
    successors = np.append(edges[1:], ~edges[-1])
    positions = np.flatnonzero(_build_coverage_mask(len(edges), runs)).astype(np.int32)
    is_first = np.zeros(len(positions), bool)
    is_first[np.unique(edges[positions], return_index=True)[1]] = True
    return positions, edges[positions], successors[positions], is_first


def _remove_verified_spans(text: bytes, walks: list[dict] | None) -> tuple:
    """Return the word count, the verified spans, and the remaining text (None if unchanged)."""
    words = text.split()
    verified_spans = [
        (walk["position"], walk["position"] + walk["n_words"])
        for walk in walks or ()
        if _digest(words, walk["position"], walk["n_words"]) == walk["digest"]
    ]
    if not verified_spans:
        return len(words), [], None
    removal_mask = _build_coverage_mask(len(words), verified_spans)
    bounds = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False)).tolist()
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    remaining_words = [
        word
        for word, is_removed in zip(
            _WORD_WITH_WHITESPACE.findall(text), removal_mask.tolist()
        )
        if not is_removed
    ]
    return (
        len(words),
        list(zip(bounds[::2], bounds[1::2])),
        b"".join([leading_whitespace, *remaining_words]),
    )


def _build_coverage_mask(size: int, spans: list) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start, end in spans:
        mask[start:end] = True
    return mask


def _digest(words: list[bytes], start: int, n_words: int) -> bytes:
    return sha256(b" ".join(words[start : start + n_words])).digest()
