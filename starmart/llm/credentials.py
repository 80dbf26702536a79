"""Detect secrets in text by linking the parts of multipart credentials.

A credential usually consists of an identifier, a secret and an endpoint that appear close together.
Strong parts are always reported. Weak parts, such as a user name or a high-entropy token, are
common in harmless text, so they are reported only if an interval join finds a complementary part
nearby in the same scope.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.llm.columns import text_or_empty
from starmart.llm.rows import (
    quote_column_names,
    document_key,
    apply_row_udf,
    checkpoint_rows,
    join_findings,
)
from starmart.operators.joins import lookup_join

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A scope ends at a blank line, or before a config section header such as [production].
_SCOPE_END = re.compile(r"\n[ \t\r]*\n|\n(?=\[[\w .-]{1,80}\][ \t\r]*\n)")
_PARTS_SCHEMA = (
    "array<struct<start int, end int, match_start int, kind_no int, scope int>>"
)


@dataclass(frozen=True)
class CredentialKind:
    """Detection rule for one kind of credential part.

    The span is the single capture group of `pattern`, or the whole match if it has no group.
    Matches are leftmost and non-overlapping. Spans below `min_length` code points or
    `min_entropy` bits per character are dropped. `hints` are only a prefilter: every match
    contains one of these substrings, so a text with none of them is skipped.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    min_entropy: float = 0.0
    hints: tuple[str, ...] = ("",)

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start and end of each span, and the start of its full match."""
        if any(hint in text for hint in self.hints):
            for match in re.finditer(self.pattern, text, re.ASCII):
                start, end = match.span(match.re.groups)
                if (
                    end - start >= self.min_length
                    and _entropy(text[start:end]) >= self.min_entropy
                ):
                    yield start, end, match.start()


def _build_assignment_kind(
    name: str, role: str, keys: str, value_pattern: str, **options
) -> CredentialKind:
    pattern = rf"""(?i:{keys})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return CredentialKind(name, role, pattern, hints=(":", "="), **options)


STRONG_KINDS = (
    _build_assignment_kind(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        strong=True,
        min_length=6,
    ),
    CredentialKind("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    CredentialKind("hex", SECRET, "[0-9a-f]{24,}", strong=True),
)
WEAK_KINDS = (
    _build_assignment_kind(
        "account",
        IDENTIFIER,
        "user(?:_?name|_?id)?|login|account(?:_?name|_?s?id)?|(?:client|app|key|tenant)_?id",
        r"[\w@+/.-]{3,}",
    ),
    _build_assignment_kind(
        "passphrase",
        SECRET,
        "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|(?:access|account|private|secret)_?key)",
        r"""[^\s"',;\[][^\s"',;]{3,}""",
    ),
    _build_assignment_kind(
        "host", ENDPOINT, "host(?:name)?|server|endpoint", r"[\w-]+\.[\w.-]*\w(?::\d+)?"
    ),
    CredentialKind(
        "random",
        SECRET,
        r"(?<![\w+/])(?=[A-Za-z+/]*\d)[A-Za-z0-9+/]{32,}=*",
        min_entropy=4.2,
    ),
    CredentialKind("url_user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", hints=("://",)),
    CredentialKind(
        "url_password", SECRET, r"://[^\s:/@]*:([^\s/@\[]+)@", hints=("://",)
    ),
    CredentialKind(
        "url_host", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)", hints=("://",)
    ),
    CredentialKind(
        "address",
        ENDPOINT,
        r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b",
        hints=(":",),
    ),
)
KINDS = (*STRONG_KINDS, *WEAK_KINDS)


def find_secrets(
    documents: DataFrame,
    kinds: Sequence[CredentialKind] = KINDS,
    max_distance: int = 200,
) -> DataFrame:
    """Return `doc_id` and its `spans`, each with `kind`, `start`, `end`, `strong` and `match_start`.

    A span covers only the sensitive value. `match_start` is the start of the full regex match,
    which may include context such as the name that the value is assigned to.

    A weak secret is reported if a non-overlapping identifier or endpoint lies within
    `max_distance` code points in the same scope. A weak identifier or endpoint likewise requires
    a secret. Weak parts contained in a strong part are redundant and are omitted.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, with ties broken
    by the order of `kinds`. Null or empty text has no spans, and long text is not truncated.
    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    candidates = _scan_documents(documents, kinds)
    joined = lookup_join(
        candidates.select("key"),
        _build_findings(candidates, kinds, max_distance),
        ["key"],
    )
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    kinds: Sequence[CredentialKind] = KINDS,
    max_distance: int = 200,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `mask`, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without spans are unchanged.
    """
    findings = _build_findings(_scan_documents(documents, kinds), kinds, max_distance)
    joined, finding = join_findings(documents, findings)
    text_to_redact = when(finding.isNotNull(), text_or_empty("text"))
    redacted = apply_row_udf(
        partial(_mask_spans, mask=mask), "string", text_to_redact, finding.spans
    )
    return joined.withColumn("text", coalesce(redacted, "text")).select(
        quote_column_names(documents)
    )


def _scan_documents(documents: DataFrame, kinds: Sequence[CredentialKind]) -> DataFrame:
    """Return each document's `key` and candidate `parts`. Only this step searches the text."""

    def extract_parts(text: str) -> list[tuple]:
        matches = [
            (*span, kind_no)
            for kind_no, kind in enumerate(kinds)
            for span in kind.spans(text)
        ]
        scope_ends = (
            [match.start() for match in _SCOPE_END.finditer(text)] if matches else []
        )
        return [(*part, bisect_right(scope_ends, part[0])) for part in matches]

    parts = apply_row_udf(extract_parts, _PARTS_SCHEMA, text_or_empty("text")).alias(
        "parts"
    )
    return checkpoint_rows(documents.select(document_key(), parts))


def _build_findings(
    candidates: DataFrame, kinds: Sequence[CredentialKind], max_distance: int
) -> DataFrame:
    """Return `key` and `spans` for each document with at least one reported span."""

    def lookup_by_kind(values: list) -> Column:
        return get(lit(values), col("kind_no"))

    parts = candidates.select("key", inline("parts")).distinct()
    parts = parts.withColumns(
        {
            "strong": lookup_by_kind([kind.strong for kind in kinds]),
            "is_secret": lookup_by_kind([kind.role == SECRET for kind in kinds]),
        }
    )
    reported_parts = parts.filter("strong").unionByName(
        _link_weak_parts(parts, max_distance)
    )
    kind = lookup_by_kind([kind.name for kind in kinds]).alias("kind")
    part = struct("start", "kind_no", "end", kind, "strong", "match_start")
    sorted_parts = sort_array(collect_list(part))
    spans = transform(sorted_parts, lambda span: span.dropFields("kind_no"))
    return checkpoint_rows(reported_parts.groupBy("key").agg(spans.alias("spans")))


def _link_weak_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return weak parts that are near a complementary part and not contained in a strong one.

    A binned interval join compares each part only with its neighbours. Parts of the same kind
    never overlap, which bounds the rows per bin even in a text full of credentials.
    """
    bin_width = max_distance + 1

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = (col("start") - margin) / bin_width
        last_bin = (col("end") + margin) / bin_width
        bins = explode(sequence(floor(first_bin), floor(last_bin)))
        return df.select("key", "scope", bins.alias("bin"), struct("*").alias("part"))

    weak_parts = explode_bins(parts.filter(~col("strong")), 0)
    neighbours = explode_bins(parts, max_distance).withColumnRenamed("part", "other")
    part, other = col("part"), col("other")
    gap = greatest(other.start - part.end, part.start - other.end)
    is_complementary = (part.is_secret != other.is_secret) & gap.between(
        0, max_distance
    )
    is_contained = other.strong & (other.start <= part.start) & (part.end <= other.end)
    return (
        weak_parts.join(neighbours, ["key", "scope", "bin"])
        .groupBy("part")
        .agg((bool_or(is_complementary) & ~bool_or(is_contained)).alias("linked"))
        .filter("linked")
        .select("part.*")
    )


def _mask_spans(text: str | None, spans: list[dict] | None, mask: str) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], mask]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)
