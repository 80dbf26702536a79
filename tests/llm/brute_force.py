"""Brute-force reference implementations of the exact operators over `(doc_id, text)` lists."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

from xxhash import xxh64_intdigest


def digest(parts, separator):
    return sha256(separator.join(parts).encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def contamination(documents, benchmark, size=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = {}
    for item_id, text in benchmark:
        if words := tokenize(text):
            for ngram in ngrams(words, min(size, len(words))):
                items_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram] - {None}
        items_digest = digest(sorted(map(str, item_ids)), ",")
        yield doc_id, len(words), len(hit_positions), len(item_ids), items_digest, bool(
            hit_positions
        )


def strong_secrets(documents):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for doc_id, text in documents:
        spans = sorted(
            (match.start(), rule_index, f"{name}:{match.start()}:{match.end()}")
            for rule_index, (name, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in spans)
        yield doc_id, counts[0], counts[1], counts[2], digest(
            [span for *_, span in spans], ","
        )


def repeated_passages(documents, size=50):
    min_id_by_ngram = {}
    for doc_id, text in documents:
        for ngram in ngrams(split_words(text), size) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in documents:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, size)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + size))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), digest(remaining_words, " ")


def quality_counts(documents):
    for doc_id, text in documents:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngram_counts = Counter(ngrams(words, 5))
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, 5))
            if ngram_counts[ngram] > 1
        ]
        n_repeated = len({start + offset for start in starts for offset in range(5)})
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        counts = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        yield doc_id, *counts, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def fingerprint(text, size=3):
    words = split_words(ascii_lower(text))
    shingles = ngrams(words, min(size, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def connected_components(fingerprints, radius):
    """Map each fingerprint to its component, linking pairs within Hamming distance `radius`."""
    components = {simhash: {simhash} for simhash in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicates(documents, radius=2):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    components = connected_components({simhash for _, simhash in fingerprints}, radius)
    min_ids = {}
    for doc_id, simhash in fingerprints:
        if doc_id is not None:
            min_ids[min(components[simhash])] = min(
                doc_id, min_ids.get(min(components[simhash]), doc_id)
            )
    for doc_id, simhash in fingerprints:
        yield doc_id, f"{simhash:016x}", min_ids.get(min(components[simhash]))
