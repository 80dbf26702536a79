"""Independent DuckDB SQL reference implementations of this package's exact queries."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_SPACED_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"
_FOLDED_WORDS = rf"""regexp_extract_all(
    translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_FOLDED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, words[start:start + size - 1] AS phrase
    FROM items, generate_series(1, len(words) - size + 1) AS starts(start) WHERE size > 0
),
text_windows AS (
    SELECT doc_id, range(start, start + size) AS places, words[start:start + size - 1] AS phrase
    FROM texts, (SELECT DISTINCT size FROM items),
         generate_series(1, len(words) - size + 1) AS starts(start)
),
hits AS (
    SELECT doc_id, list_distinct(flatten(list(places))) AS places,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM text_windows JOIN item_windows USING (phrase) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

TEXTS_WITHOUT_REPEATS = f"""
WITH texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
repeats AS (
    SELECT doc_id, start FROM texts, generate_series(1, len(words) - 49) AS starts(start)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[start:start + 49], ' '))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats)
    USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256({_TEXT}) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
