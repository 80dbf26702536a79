"""Text quality rules: a table of thresholds compiled into one projection of built-in expressions.

The measures follow Rae et al., "Scaling language models" (2021), appendix A. Evaluation requires
no shuffle and no Python UDFs.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starmart.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    bind,
    map_windows,
    find_matches,
    text_or_empty,
    window_at,
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have he i in is it not of on or she that the they this
    to was we with you
    als auch auf das dem den der des die ein eine es für ich im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il je la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦·]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*+$"
_UPPERCASE_WORD = r"^\P{L}*+\p{Lu}{2}\P{Ll}*+$"
_SENTENCE_MARKS = ".,;:!?"
_REPEAT_WINDOW = 5
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """Bounds on a `measure`, enforced for texts with at least `from_words` words.

    Bounds are inclusive, and None means unbounded. A ratio with a zero denominator counts as 0.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Baseline filters for any corpus: reject very short or highly repetitive texts.
BASE_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("repeat_word_ratio", high=0.2),
)
# Heuristics for natural prose. Rules that are noisy on short texts have a minimum word count.
PROSE_RULES = (
    QualityRule("mean_word_length", low=2.5, high=14),
    QualityRule("symbol_ratio", high=0.25),
    QualityRule("stop_word_ratio", low=0.04, from_words=40),
    QualityRule("letter_word_ratio", low=0.6),
    QualityRule("shouted_word_ratio", high=0.6),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9, from_words=40),
    QualityRule("ellipsis_line_ratio", high=0.5, from_words=40),
)

# Maps each ratio measure to its (numerator, denominator). Raw counts are also valid measures.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    documents_df: DataFrame,
    rules: Sequence[QualityRule] = (*BASE_RULES, *PROSE_RULES),
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, the measures in `failed_rules`, and `kept`.

    All counts are 0 for a null or empty text, and long texts are not truncated. Bounds are
    inclusive. Returns one row per input row, including duplicates and rows with a null id.
    Columns other than `doc_id` and `text` are ignored.
    """

    def apply_rules(counts: Column) -> Column:
        failed = failed_rules(counts, rules)
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    evaluation = bind(text_counts("text", stop_words), apply_rules)
    return documents_df.select("doc_id", evaluation.alias("judged")).select(
        "doc_id", "judged.*"
    )


def failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Compile the rules into an array column listing the measures that are out of bounds."""

    def check_rule(rule: QualityRule) -> Column:
        if rule.measure in RATIOS:
            value = zeroifnull(
                try_divide(*(counts[name] for name in RATIOS[rule.measure]))
            )
        else:
            value = counts[rule.measure]
        out_of_bounds = (value < lit(rule.low)) | (value > lit(rule.high))
        return when((counts.n_words >= rule.from_words) & out_of_bounds, rule.measure)

    return array_compact(array(*map(check_rule, rules)).cast("array<string>"))


def text_counts(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the text statistics used by the quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. `word_chars` counts the code
    points in words. `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words`
    counts words covered by a repeated 5-gram, including its first occurrence.
    """
    text = text_or_empty(text)

    def is_stop_word(word: Column) -> Column:
        return lower(rtrim(word, lit(_SENTENCE_MARKS))).isin(sorted(stop_words))

    def count_matching(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_letter_words": count_matching(words, r"\p{L}"),
            "n_shouted_words": count_matching(words, _UPPERCASE_WORD),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching(lines, _BULLET_LINE),
            "n_ellipsis_lines": count_matching(lines, _ELLIPSIS_LINE),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    all_words = find_matches(text, WHITESPACE_TOKEN_PATTERN)
    return bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, found by sorting on a cheap hash and then on the text."""

    def pack_hash_and_start(start: Column) -> Column:
        window_hash = F.hash(*window_at(words, start, _REPEAT_WINDOW)).cast("bigint")
        return shiftleft(window_hash, _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        phrase = concat_ws(" ", *window_at(words, start, _REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, n: acc + n
        )

    hashed = map_windows(words, _REPEAT_WINDOW, pack_hash_and_start)
    candidates = _filter_to_duplicates(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_to_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram.phrase
    )
    return bind(sort_array(repeated.start), count_covered_words)


def _filter_to_duplicates(items: Column, key) -> Column:
    """Return the items with a duplicate `key`. The key must be a prefix of their sort order."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            previous_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == previous_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), filter_sorted)
