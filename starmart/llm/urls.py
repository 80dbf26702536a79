"""URL filtering: explicit rules first, then naive Bayes over host and path tokens.

Names such as `bestonlinecasino` have no word delimiters, so each run of letters is segmented into
its most likely words under a unigram model, using the Viterbi algorithm. Based on Baykan et al.,
"Purely URL-based topic classification" (WWW 2009), and Norvig, "Natural language corpus data"
(2009).

Both models are DataFrames applied through joins, so no vocabulary is truncated to fit a broadcast.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_url_decode,
    when,
    zeroifnull,
)

from starmart.llm.columns import ascii_lower, find_matches, text_or_empty
from starmart.llm.markup import parse_blocks
from starmart.llm.rows import apply_row_udf, checkpoint_rows
from starmart.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate a gambling, pornography, pill-selling, piracy, spam or tracking host.
SEED_WORDS = frozenset("""
    bets betting casino gambling jackpot poker roulette slots
    adult erotic escort porn xxx
    cialis pills viagra
    keygen torrent warez
    ads adserver malware phishing spam
    """.split())

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Runs of letters that exceed the maximum DNS label length are split into chunks.
_NAME = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
_SEED_WORD_FREQUENCY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)
_MIN_UNKNOWN_COST_LENGTH = 3
_PAGE_KEY = ["host", "path"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for `host` and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Unigrams:
    """The `cost` (negative log probability) of each `word`, and the base cost of unknown words."""

    costs: DataFrame
    unknown_cost: float


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking: the `prior`, plus a `weight` for every occurrence of each `token`."""

    weights: DataFrame
    prior: float


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`, or empty."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host up to `?` or `#`, or an empty string."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Collection[str] = SEED_WORDS,
) -> DataFrame:
    """Classify the pages of an unlabelled crawl. See `classify_urls` for the output.

    The vocabulary is learned from the title and full text of every page's `html`, excluding tags,
    scripts and comments. Hosts containing one of the `seed_words` are labelled as blocked, so the
    model also learns the words that co-occur with them.
    """
    titles = regexp_extract(text_or_empty("html"), r"(?i)<title[^<>]*>([^<]*)", 1)
    bodies = apply_row_udf(_extract_body_text, "string", text_or_empty("html"))
    texts = pages.select(concat_ws(" ", titles, bodies).alias("text"))
    tokens = url_tokens(pages, fit_unigrams(texts, seed_words))
    has_seed = exists("host_tokens", lambda token: token.isin(sorted(seed_words)))
    model = fit_url_model(tokens.withColumn("blocked", has_seed), seed_words)
    return classify_urls(pages, tokens, model, rules)


def classify_urls(
    pages: DataFrame, tokens: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `block_probability` and `host_tokens`.

    `tokens` is the output of `url_tokens` for these pages. The longest matching rule applies, with
    ties broken by rule order. If none matches, a page is blocked when `block_probability` > 0.5.
    A null URL, or one without `://`, has an empty host and path and gets the prior. Long URLs are
    not truncated. Returns one row per input row, including duplicates and null ids. Other
    columns are ignored.
    """
    all_tokens = explode_outer(concat("host_tokens", "path_tokens")).alias("token")
    weighted_tokens = lookup_join(
        tokens.select(*_PAGE_KEY, "host_tokens", all_tokens), model.weights, ["token"]
    )
    log_odds = model.prior + zeroifnull(F.sum("weight"))
    probability = F.round(1 / (1 + exp(-log_odds)), 9).alias("block_probability")
    scores = checkpoint_rows(
        weighted_tokens.groupBy(*_PAGE_KEY, "host_tokens").agg(probability)
    )

    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    rule = _match_longest_rule(rules)
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return lookup_join(parsed_urls, scores, _PAGE_KEY).select(
        *parsed_urls.columns,
        rule["rule"].alias("rule"),
        coalesce(rule["verdict"], predicted_verdict).alias("verdict"),
        "block_probability",
        "host_tokens",
    )


def fit_unigrams(
    texts: DataFrame, seed_words: Collection[str] = SEED_WORDS
) -> Unigrams:
    """Fit a unigram model on the lowercased `text`, with a minimum frequency for seed words."""
    words = texts.select(explode(find_matches(lower("text"), _NAME)).alias("word"))
    counts = checkpoint_rows(
        words.union(_words_to_dataframe(texts, seed_words)).groupBy("word").count()
    )
    # The lower bound prevents a tiny corpus from inflating the probability of unknown words.
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1 / _SEED_WORD_FREQUENCY)
    min_frequency = when(col("word").isin(sorted(seed_words)), _SEED_WORD_FREQUENCY)
    cost = -log(greatest(col("count") / total, min_frequency))
    return Unigrams(counts.select("word", cost.alias("cost")), math.log(total))


def segment_names(names: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Segment each distinct `name` into its most likely `words`.

    Each name's substrings are joined to the vocabulary to look up their costs.
    """
    name = col("name")

    def extract_substrings(start: Column) -> Column:
        max_length = least(F.length(name) - start + 1, lit(_MAX_WORD_LENGTH))
        return transform(
            sequence(lit(1), max_length), lambda length: name.substr(start, length)
        )

    substrings = flatten(
        transform(sequence(lit(1), F.length(name)), extract_substrings)
    )
    candidates = names.select(name, explode(array_distinct(substrings)).alias("word"))
    known = collect_list(when(col("cost").isNotNull(), struct("word", "cost")))
    names_with_costs = (
        lookup_join(candidates, unigrams.costs, ["word"])
        .groupBy(name)
        .agg(known.alias("known"))
    )
    segment = partial(_segment, unknown_cost=unigrams.unknown_cost)
    return names_with_costs.select(
        name, apply_row_udf(segment, "array<string>", name, "known").alias("words")
    )


def url_tokens(pages: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return each distinct `host` and `path` in `url`, with its `host_tokens` and `path_tokens`."""
    parsed_urls = pages.select(
        extract_host("url").alias("host"), extract_path("url").alias("path")
    ).distinct()
    host_names = find_matches(lower("host"), _NAME)
    path_names = find_matches(lower(coalesce(try_url_decode("path"), "path")), _NAME)
    exploded_names = posexplode_outer(concat(host_names, path_names)).alias(
        "place", "name"
    )
    names = checkpoint_rows(
        parsed_urls.select(
            *_PAGE_KEY, size(host_names).alias("n_host_names"), exploded_names
        )
    )
    distinct_names = checkpoint_rows(names.select("name").dropna().distinct())
    segmented = lookup_join(
        names, checkpoint_rows(segment_names(distinct_names, unigrams)), ["name"]
    )

    def collect_tokens(condition: Column) -> Column:
        sorted_segments = sort_array(
            collect_list(when(condition, struct("place", "words")))
        )
        return flatten(sorted_segments.words)

    in_host = col("place") < col("n_host_names")
    token_columns = [
        collect_tokens(in_host).alias("host_tokens"),
        collect_tokens(~in_host).alias("path_tokens"),
    ]
    return checkpoint_rows(segmented.groupBy(*_PAGE_KEY).agg(*token_columns))


def fit_url_model(
    labelled: DataFrame, seed_words: Collection[str] = (), smoothing: float = 0.1
) -> UrlModel:
    """Fit multinomial naive Bayes on the `url_tokens` rows with a non-null `blocked` label.

    Each seed word adds one pseudocount to the blocked class. `smoothing` is split between the
    classes in proportion to their size, so rare tokens are not biased towards the minority class.
    """
    labelled = labelled.filter(col("blocked").isNotNull())
    tokens = labelled.select(
        explode(concat("host_tokens", "path_tokens")).alias("token"), "blocked"
    )
    seeds = _words_to_dataframe(labelled, seed_words).withColumn("blocked", lit(True))
    class_counts = [
        count_if("blocked").alias(BLOCK),
        count_if(~col("blocked")).alias(ALLOW),
    ]
    token_counts = checkpoint_rows(
        tokens.union(seeds).groupBy("token").agg(*class_counts)
    )

    url_counts = labelled.agg(*class_counts).first()
    totals = token_counts.agg(
        *[(zeroifnull(F.sum(label)) + 1).alias(label) for label in (BLOCK, ALLOW)]
    )
    totals = totals.first()

    def log_likelihood(label: str) -> Column:
        return log(col(label) / totals[label] + smoothing / sum(totals))

    weights = token_counts.select(
        "token", (log_likelihood(BLOCK) - log_likelihood(ALLOW)).alias("weight")
    )
    return UrlModel(
        weights, math.log((url_counts[BLOCK] + 1) / (url_counts[ALLOW] + 1))
    )


def viterbi_segment(
    name: str, costs: dict[str, float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of `name`, using the Viterbi algorithm.

    An unknown word's cost grows with its length, counted as at least three letters. Without that
    minimum, single letters would be split off just to match a short known word.
    """

    def get_word_cost(word: str) -> float:
        n_letters = max(len(word), _MIN_UNKNOWN_COST_LENGTH)
        return costs.get(word, unknown_cost + _UNKNOWN_LETTER_COST * n_letters)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + get_word_cost(name[start:end]), start)
                for start in range(end)
            )
        )

    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _extract_body_text(html: str) -> str:
    # Block text does not depend on depth, so skip building the container tree.
    return " ".join(block.text for block in parse_blocks(html, site="", max_depth=0))


def _segment(name: str, known: list[dict], unknown_cost: float) -> list[str]:
    return viterbi_segment(
        name, {entry["word"]: entry["cost"] for entry in known}, unknown_cost
    )


def _words_to_dataframe(df: DataFrame, words: Collection[str]) -> DataFrame:
    word_array = lit(sorted(words)).cast("array<string>")
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(word_array).alias("word")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest rule matching `host` and `path` as a `rule`, `verdict` struct, or null."""

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = lit(None).cast("struct<rule string, verdict string>")
    return coalesce(*map(match_rule, longest_first), no_match)
