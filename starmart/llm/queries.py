"""Queries that run each operator with production settings on a full table in a data directory.

The directory holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). Where an operator
returns texts or tokens, these queries report digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.llm.columns import WHITESPACE_TOKEN_PATTERN, find_matches
from starmart.llm.credentials import KINDS, STRONG_KINDS, find_secrets
from starmart.llm.decontamination import find_contamination
from starmart.llm.language import fit_language_model, identify_languages
from starmart.llm.packing import pack_pieces
from starmart.llm.quality import BASE_RULES, evaluate_quality
from starmart.llm.simhash import group_near_duplicates
from starmart.llm.style_tree import extract_main_text
from starmart.llm.substrings import remove_repeated_passages
from starmart.llm.tokens import tokenize_into_pieces
from starmart.llm.toxicity import fit_severity_model, score_toxicity
from starmart.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the grades in `labels`."""
    documents_df = read_table(spark, data_dir, "documents")
    grades_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return score_toxicity(documents_df, fit_severity_model(documents_df, grades_df))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with `benchmark`: the matched word count and matched items."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        _size(col("item_ids")).alias("n_items"),
        _digest(sorted_item_ids, ",").alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong secrets by kind, and list all spans as `kind:start:end`.

    A strong secret's span covers the full match, so an assignment starts at the variable name.
    """
    kind_names = lit([kind.name for kind in KINDS])

    def to_sortable_entry(span: Column) -> Column:
        start = when(span.strong, span.match_start).otherwise(span.start)
        text = concat_ws(":", span.kind, start, span.end).alias("text")
        return struct(start, array_position(kind_names, span.kind), text)

    def format_spans(spans: Column | str) -> Column:
        return transform(
            sort_array(transform(spans, to_sortable_entry)), lambda entry: entry.text
        )

    def count_spans(kind: str) -> Column:
        return _size(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind.name) for kind in STRONG_KINDS],
        _digest(format_spans(F.filter("spans", lambda span: span.strong)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    pieces_df = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)


def tokenize_with_checksums(documents_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with their token `ids` and an `ids_crc32` checksum."""
    pieces_df = tokenize_into_pieces(documents_df, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth is `held_out` of training to measure accuracy."""
    documents_df = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words deduplication removes from each document, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        _digest(find_matches("text", WHITESPACE_TOKEN_PATTERN), " ").alias(
            "kept_sha256"
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, pass/fail result and failed measures."""
    base_measures = lit([rule.measure for rule in BASE_RULES])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_measures).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and report its length."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using `URL_RULES`, falling back to the words in its URL."""
    decisions_df = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return decisions_df.withColumn("host_tokens", array_join("host_tokens", " "))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _size(items: Column) -> Column:
    return size(items).cast("bigint")


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def _digest(texts: Column, separator: str) -> Column:
    return sha2(array_join(texts, separator), 256)
