"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 values. One linear classifier over hashed byte n-grams
predicts each bit, and the language whose codeword has the lowest weighted loss against those
predictions is selected. Based on Dietterich and Bakiri (1995), with the loss-weighted decoding of
Escalera, Pujol and Radeva (2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, signum

from starmart.lake.scratch import discarding_steps
from starmart.llm.columns import text_or_empty
from starmart.llm.learning import sample_texts
from starmart.llm.rows import apply_row_udf

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_SIZE = 4
_NGRAM_BATCH_SIZE = 2**18
# 2^32 divided by the golden ratio, the standard factor for multiplicative hashing.
_HASH_FACTOR = np.uint32(2654435761)
# Maps every non-letter ASCII character to a space.
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RIDGE = 1e-3
_SCORE_SHARPNESS = 4.0
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, ambiguous boolean>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: `languages`, their output `code` and a column of n-gram `weights` per bit.

    `trust[language, bit]` weights the loss by that bit's accuracy on that language. A text is
    ambiguous if the second-lowest loss is within `min_gap` of the lowest.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    min_gap: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag."""
        return apply_row_udf(self._predict, _PREDICTION_SCHEMA, text_or_empty(text))

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's margin, near +1 or -1 for typical text in a known language."""
        ngram_buckets = _hash_ngrams(text)
        weight_sums = np.zeros(self.code.shape[1])
        for start in range(0, len(ngram_buckets), _NGRAM_BATCH_SIZE):
            batch_weights = self.weights.take(
                ngram_buckets[start : start + _NGRAM_BATCH_SIZE], axis=0
            )
            weight_sums += np.einsum("ij->j", batch_weights)
        return weight_sums / len(ngram_buckets)

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """Return the language of the nearest codeword, its score, and whether it is ambiguous."""
        losses = np.sum(self.trust * np.exp(-self.code * margins.clip(-2, 2)), axis=1)
        gaps = losses - losses.min()
        score = 1 / np.exp(-_SCORE_SHARPNESS * gaps).sum()
        return (
            self.languages[losses.argmin()],
            score,
            bool(np.sum(gaps <= self.min_gap) > 1),
        )

    def _predict(self, text: str) -> tuple[str, float, bool]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        return self.decode(self.margins(text))


def build_output_code(n_languages: int) -> np.ndarray:
    """Build one codeword per language, such that any two differ in more than half of their bits.

    For a few languages, the code is exhaustive, with one bit per binary split. For more, the
    codewords are rows of a Hadamard matrix, so the number of classifiers grows only linearly.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = [
            (1, *other_bits) for other_bits in product((-1, 1), repeat=n_languages - 1)
        ]
        return np.array(splits[:-1], float).T
    bits = np.arange(1, 2 ** (n_languages - 1).bit_length())
    return (-1.0) ** np.bitwise_count(np.arange(n_languages)[:, None] & bits)


@discarding_steps()
def fit_language_model(
    documents: DataFrame,
    *,
    max_rows_per_language: int = 5000,
    max_languages: int = 256,
    min_gap: float = 0.05,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of a sample bounded by `max_rows_per_language`.

    `doc_id` is used only for sampling. Rows with no id, no language or no letters are ignored.
    N-grams are counted on the executors, and fitting holds one megabyte per language, so more than
    `max_languages` distinct values of `lang` raise a ValueError before any text is read.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    raw_sample = sample_texts(documents, labels, max_rows_per_language, max_languages)
    sample = raw_sample.filter(col("text").rlike(r"\p{L}")).select("label", "text")
    languages, counts = _count_ngrams(sample)
    code = build_output_code(len(languages))
    model = LanguageModel(
        languages, code, _fit_bit_weights(counts, code), np.ones_like(code), min_gap
    )
    return replace(model, trust=_compute_loss_weights(model, sample))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `ambiguous`, predicted from the full text only.

    Null text and text without letters are `und` and ambiguous, with score 0, as is all text if
    the model has no languages. Ties resolve to the alphabetically first language and are marked
    ambiguous. Returns one row per input row, including duplicates and null ids, without a
    shuffle. Columns other than `doc_id` and `text` are ignored.
    """
    predictions = documents.select("doc_id", model.predict("text").alias("language"))
    return predictions.select("doc_id", "language.*")


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language is `und` or ambiguous, preserving columns and duplicates."""
    return documents.filter(~model.predict("text").ambiguous)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every 2- to 4-byte n-gram in the lowercased, space-padded words."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split()
    ngrams = text_bytes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(
        np.uint32
    )
    ngrams_by_size = []
    for offset in range(1, _MAX_NGRAM_SIZE):
        ngrams = ngrams[:-1] << 8 | text_bytes[offset:]
        ngrams_by_size.append(ngrams)
    return np.concatenate(ngrams_by_size) * _HASH_FACTOR >> (32 - _BUCKET_BITS)


def _count_ngrams(sample: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the sorted languages and a matrix of n-gram counts by language and bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for batch in batches:
            for label, text in zip(*batch.columns):
                np.add.at(counts_by_label[label.as_py()], _hash_ngrams(text.as_py()), 1)
        for label, bucket_counts in counts_by_label.items():
            (buckets,) = bucket_counts.nonzero()
            columns = [pa.repeat(label, len(buckets)), buckets, bucket_counts[buckets]]
            yield pa.record_batch(columns, ["label", "bucket", "found"])

    partial_counts = sample.mapInArrow(
        count_partition, "label string, bucket bigint, found bigint"
    )
    table = (
        partial_counts.groupBy("label", "bucket")
        .agg(F.sum("found").alias("found"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        table["label"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts[language_indices, table["bucket"].to_numpy()] = table["found"].to_numpy()
    return tuple(languages), counts


def _fit_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit one linear discriminant per bit, mapping each language's n-gram profile to its bit value.

    Chooses the solution with the lowest margin variance, assuming n-grams occur independently.
    N-grams unseen in training get zero weight.
    """
    totals = counts.sum(axis=1, keepdims=True)
    profiles = counts / totals
    scaled_profiles = profiles / (profiles.sum(axis=0) + 1 / totals.max(initial=1))
    gram_matrix = scaled_profiles @ profiles.T + _RIDGE * np.eye(len(code))
    return (scaled_profiles.T @ np.linalg.solve(gram_matrix, code)).astype(np.float32)


def _compute_loss_weights(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalised to sum to 1 per language."""
    margins = apply_row_udf(model.margins, "array<double>", "text")
    bit_margins = sample.select("label", posexplode(margins).alias("bit", "margin"))
    mean_signs = bit_margins.groupBy("label", "bit").agg(
        F.sum(signum("margin")) / (count("*") + 1)
    )
    accuracy = np.ones_like(model.code)
    for label, bit, mean_sign in mean_signs.collect():
        language_index = model.languages.index(label)
        accuracy[language_index, bit] = (
            1 + mean_sign * model.code[language_index, bit]
        ) / 2
    return accuracy / accuracy.sum(axis=1, keepdims=True)
