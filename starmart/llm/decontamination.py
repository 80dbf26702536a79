"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by the minimum hash of its k-grams. Identical windows have the
same minimum, so joining on fingerprints finds every shared window, even though adjacent windows
usually share a fingerprint. Each hit is then extended from its k-gram to the surrounding windows,
which are compared word for word, and overlapping matches are merged into maximal spans.
Based on Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).

Only built-in expressions and equi-joins are used. Each fingerprint carries a few words of context,
and a fixed-size Bloom filter drops nearly all fingerprints map-side, so the search never shuffles
the corpus. Frequent k-grams are not joined to individual items, so they cost one row per occurrence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.lake.scratch import keeping_last_step
from starmart.llm.columns import (
    ascii_lower,
    bind,
    map_windows,
    find_matches,
    text_or_empty,
    window_at,
)
from starmart.llm.rows import (
    quote_column_names,
    document_key,
    checkpoint_rows,
    join_findings,
)
from starmart.operators.joins import lookup_join, split_by_bloom_filter
from starmart.sizing import coalesce_if_small

# ASCII letters and digits, and all non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SHORT_SEED_SIZE = 3


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for finding every shared run of `window` words by hashing k-grams of `gram` words."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("A k-gram needs at least one word, and at most a window's")

    def seed_size(self, size: Column) -> Column:
        """Return the number of leading words to fingerprint in a window of the given size.

        Each seed size requires winnowing the corpus again, so short items use only two sizes.
        """
        short_seed_size = when(size >= _SHORT_SEED_SIZE, _SHORT_SEED_SIZE).otherwise(1)
        return when(size == self.window, size).otherwise(short_seed_size)

    def fingerprints(self, words: Column, seed_size: int) -> Column:
        """Return an array of `fingerprint` runs, each with its `first` and `last` seed offset."""
        gram_size = min(self.gram, seed_size)
        grams_per_seed = seed_size - gram_size + 1

        def rolling_min(hashes: Column) -> Column:
            def min_hash_at(start: Column) -> Column:
                return least(*window_at(hashes, start, grams_per_seed))

            return (
                map_windows(hashes, grams_per_seed, min_hash_at)
                if grams_per_seed > 1
                else hashes
            )

        hashes = map_windows(
            words,
            gram_size,
            lambda start: xxhash64(*window_at(words, start, gram_size)),
        )
        return bind(bind(hashes, rolling_min), _run_length_encode)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, the contaminated `spans` and the sorted `item_ids` they match.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    A window is a run of `config.window` words in the `text` of a benchmark item, or the whole
    item if it is shorter. Spans have a `start` and an exclusive `end`, as word offsets.

    Null text has no words in either input, and long text is not truncated. An item with a null
    `item_id` produces spans but is not listed, and duplicate items are listed once. Returns one
    row per row of `documents`, including duplicates and null ids. An empty benchmark produces
    no matches. Other columns are ignored.
    """
    with keeping_last_step():
        item_windows = coalesce_if_small(
            checkpoint_rows(_build_item_windows(benchmark, config))
        )
        windows = checkpoint_rows(_deduplicate_windows(item_windows))
        shared_windows = checkpoint_rows(
            _find_shared_windows(documents, windows, config)
        )
        set_members = lookup_join(item_windows, windows, ["phrase"]).select(
            "item_set", "item_id"
        )
        findings = checkpoint_rows(
            _merge_spans(shared_windows).join(
                _aggregate_item_ids(shared_windows, set_members), "key"
            )
        )
    n_words = (
        regexp_count(text_or_empty("text"), lit(_WORD)).cast("bigint").alias("n_words")
    )
    return lookup_join(
        documents.select(document_key(), n_words), findings, ["key"]
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop documents that share a window with the benchmark, preserving columns and duplicates."""
    with keeping_last_step():
        windows = checkpoint_rows(
            _deduplicate_windows(_build_item_windows(benchmark, config))
        )
        contaminated_keys = checkpoint_rows(
            _find_shared_windows(documents, windows, config).select("key").distinct()
        )
    joined, finding = join_findings(documents, contaminated_keys)
    return joined.filter(finding.isNull()).select(quote_column_names(documents))


def _tokenize(text_col: str) -> Column:
    return find_matches(ascii_lower(text_col), _WORD)


def _extract_phrase(words: Column, start: Column, end: Column) -> Column:
    """Join the words in [`start`, `end`) with spaces, stopping at the end of the array."""
    return concat_ws(
        " ", transform(sequence(start, end - 1), lambda index: get(words, index))
    )


def _count_words(phrase_col: str) -> Column:
    return F.size(split(phrase_col, " "))


def _run_length_encode(values: Column) -> Column:
    """Encode each run of equal values as its `fingerprint` and its `first` and `last` index."""

    def build_runs(run_starts: Column) -> Column:
        def build_run(first: Column, run_index: Column) -> Column:
            last = coalesce(get(run_starts, run_index + 1), F.size(values)) - 1
            fingerprint = get(values, first).alias("fingerprint")
            return struct(fingerprint, first.alias("first"), last.alias("last"))

        return transform(run_starts, build_run)

    def is_run_start(index: Column) -> Column:
        return ~get(values, index).eqNullSafe(get(values, index - 1))

    return bind(
        F.filter(map_windows(values, 1, lambda index: index), is_run_start), build_runs
    )


def _build_item_windows(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return the distinct (`item_id`, `phrase`) pairs for the windows of each benchmark item."""

    def build_phrases(words: Column) -> Column:
        def phrase_at(start: Column) -> Column:
            return _extract_phrase(words, start, start + config.window)

        is_short = F.size(words).between(1, config.window - 1)
        full_windows = map_windows(words, config.window, phrase_at)
        return when(is_short, array(concat_ws(" ", words))).otherwise(full_windows)

    # Shuffling a small benchmark would write one tiny file per corpus partition.
    items = coalesce_if_small(benchmark)
    windows = items.select(
        "item_id", explode(bind(_tokenize("text"), build_phrases)).alias("phrase")
    )
    return windows.distinct()


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Return each distinct `phrase` with `item_set`, a 128-bit hash of the items containing it.

    The hash keeps the row small even for a prompt shared by every item in the benchmark.
    """
    hash_halves = [bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2)]
    return item_windows.groupBy("phrase").agg(array(*hash_halves).alias("item_set"))


def _find_shared_windows(
    documents: DataFrame, windows: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return the document `key`, `start`, `end` and `item_set` of each benchmark window match."""
    sized_windows = coalesce_if_small(windows).select(
        "phrase", _count_words("phrase").alias("size")
    )
    sized_windows = sized_windows.withColumn("seed_size", config.seed_size(col("size")))
    # Safe to collect: there are at most three seed sizes.
    seed_sizes = [
        size for (size,) in sized_windows.select("seed_size").distinct().collect()
    ]
    seed_sizes = seed_sizes or [config.window]

    item_fingerprints = checkpoint_rows(
        _fingerprint_items(sized_windows, seed_sizes, config)
    )
    doc_fingerprints = _fingerprint_documents(documents, seed_sizes, config)
    candidates, _ = split_by_bloom_filter(
        doc_fingerprints, item_fingerprints, col("fingerprint")
    )
    hits = checkpoint_rows(
        lookup_join(
            checkpoint_rows(candidates), item_fingerprints, ["fingerprint"], "inner"
        )
    )
    shared_windows = lookup_join(_extend_hits(hits), windows, ["phrase"], "inner")
    end = col("start") + _count_words("phrase")
    return shared_windows.select("key", "start", end.alias("end"), "item_set")


def _fingerprint_items(
    sized_windows: DataFrame, seed_sizes: list[int], config: WinnowingConfig
) -> DataFrame:
    """Return each benchmark `fingerprint` with the distinct `sizes` of its windows."""

    def fingerprint_first_seed(words: Column) -> Column:
        cases = [
            when(col("seed_size") == size, get(config.fingerprints(words, size), 0))
            for size in seed_sizes
        ]
        return coalesce(*cases).fingerprint

    fingerprint = bind(split("phrase", " "), fingerprint_first_seed).alias(
        "fingerprint"
    )
    sizes = collect_set("size").alias("sizes")
    return sized_windows.select(fingerprint, "size").groupBy("fingerprint").agg(sizes)


def _fingerprint_documents(
    documents: DataFrame, seed_sizes: list[int], config: WinnowingConfig
) -> DataFrame:
    """Return `key`, `fingerprint` and `context`, the words of its windows starting at `first`."""

    def fingerprint_with_context(words: Column) -> Column:
        def add_context(run: Column) -> Column:
            context = _extract_phrase(words, run["first"], run["last"] + config.window)
            return run.withField("context", context)

        runs = concat(*[config.fingerprints(words, size) for size in seed_sizes])
        return transform(runs, add_context)

    keyed_documents = documents.select(document_key(), "text")
    return keyed_documents.select(
        "key", inline(bind(_tokenize("text"), fingerprint_with_context))
    )


def _extend_hits(hits: DataFrame) -> DataFrame:
    """Expand each hit into candidate windows of its `sizes`, as `key`, `start` and `phrase`."""

    def build_windows(words: Column) -> Column:
        def build_window(start: Column) -> Column:
            context_offset = start - col("first")
            phrase = _extract_phrase(
                words, context_offset, context_offset + col("size")
            )
            return struct(start.alias("start"), phrase.alias("phrase"))

        return transform(sequence("first", "last"), build_window)

    sized_hits = hits.withColumn("size", explode("sizes"))
    return sized_hits.select("key", inline(bind(split("context", " "), build_windows)))


def _merge_spans(shared_windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into sorted `spans`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        shared_windows.select("key", "start", "end")
        .distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _aggregate_item_ids(shared_windows: DataFrame, set_members: DataFrame) -> DataFrame:
    """Return each document's sorted `item_ids`; `set_members` maps `item_set` to `item_id`.

    The windows of a passage share an item set, so a document is joined to its items once per set
    rather than once per window. Ids are collected only for sets that some document matches.
    """
    matched_members = lookup_join(
        set_members,
        shared_windows.select("item_set").distinct(),
        ["item_set"],
        "left_semi",
    )
    ids_by_set = checkpoint_rows(
        matched_members.groupBy("item_set").agg(
            collect_set("item_id").alias("item_ids")
        )
    )
    doc_item_sets = shared_windows.select("key", "item_set").distinct()
    return (
        lookup_join(doc_item_sets, ids_by_set, ["item_set"], keys_from=shared_windows)
        .select("key", explode_outer("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
