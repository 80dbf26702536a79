"""Toxicity severity scoring, using cumulative-link ordinal regression on bag-of-words features.

A text's score is the sum of the weights of its distinct words and word stems. All grades share the
weights and differ only in ordered thresholds: P(grade above k-th) = sigmoid(score - threshold k).
Based on McCullagh, "Regression models for ordinal data" (1980).
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    size,
    xxhash64,
    zeroifnull,
)

from starmart.lake.scratch import discarding_steps
from starmart.llm.columns import text_or_empty
from starmart.llm.learning import Objective, minimise, sample_texts
from starmart.llm.rows import apply_row_udf, checkpoint_rows

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (3, 5, 7)
_LENGTH_FEATURES = tuple(f"{2**power} or more words" for power in range(20))
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.8
_FITTING_STEPS = 400
# Fitting on the driver takes about 32 bytes per (text, feature) entry.
_ENTRIES_IN_MEMORY = 10_000_000
_PREDICTION_SCHEMA = (
    "struct<expected_severity double, grade int, probabilities array<double>>"
)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: ascending `grades`, thresholds between them, and feature weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `expected_severity`, the median `grade` and grade `probabilities`."""
        return apply_row_udf(self._predict, _PREDICTION_SCHEMA, text_or_empty(text))

    def _predict(self, text: str) -> tuple:
        score = sum(
            self.weights[feature]
            for feature in sorted(_extract_features(text) & self.weights.keys())
        )
        exceedance_probs = _sigmoid(score - np.array(self.thresholds))
        probabilities = -np.diff([1.0, *exceedance_probs, 0.0])
        return (
            probabilities @ self.grades,
            self.grades[np.sum(exceedance_probs > 0.5)],
            probabilities,
        )


@discarding_steps()
def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    *,
    max_rows_per_grade: int = 10_000,
    max_grades: int = 32,
    ridge: float = 0.35,
) -> SeverityModel:
    """Fit a model on the documents whose `doc_id` has a `grade`, an integer on a small scale.

    Trains on the full texts of a stratified sample capped by `max_rows_per_grade` and reweighted
    to the true grade distribution; duplicate texts count once. Every feature significantly
    associated with the grade gets a weight. If the feature matrix is too large for the driver,
    each step of the same fit is aggregated on the executors, which is slower. `ridge` is the L2
    penalty at the significance threshold, and decreases for more significant features.

    Null ids and grades are ignored, null text is treated as empty, and an id counts once for each
    of its grades. With a single grade the model always predicts it, and with none it predicts 0.
    Raises ValueError before reading any text if there are more than `max_grades` distinct grades.
    """
    labels = grades.select("doc_id", col("grade").cast("int").alias("label"))
    sample = sample_texts(documents, labels, max_rows_per_grade, max_grades)
    grade_counts = dict(sorted(sample.groupBy("label").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel(tuple(grade_counts) or (0,), (), {})

    g_statistics = _select_significant_features(sample, grade_counts)
    feature_to_index = {feature: index for index, feature in enumerate(g_statistics)}

    def encode_features(text: str) -> list[int]:
        return sorted(
            feature_to_index[feature]
            for feature in _extract_features(text) & feature_to_index.keys()
        )

    features = apply_row_udf(
        encode_features, "array<int>", text_or_empty("text")
    ).alias("features")
    rank = (array_position(lit(list(grade_counts)), col("label")) - 1).alias("rank")
    examples = checkpoint_rows(
        sample.select(rank, "weight", xxhash64("text").alias("order"), features)
    )
    n_entries, mean_weight = examples.agg(
        F.sum(size("features")), avg("weight")
    ).first()
    l2_penalties = (
        ridge * (_MIN_G_STATISTIC / np.array(list(g_statistics.values()))) ** 2
    )
    if n_entries <= _ENTRIES_IN_MEMORY:
        weights, thresholds = _fit_in_memory(examples, l2_penalties)
    else:
        examples = examples.withColumn("weight", col("weight") / mean_weight)
        weights, thresholds = _fit_on_executors(
            examples, len(grade_counts), l2_penalties
        )
    feature_weights = dict(zip(g_statistics, weights.tolist(), strict=True))
    return SeverityModel(
        tuple(grade_counts), tuple(thresholds.tolist()), feature_weights
    )


def score_toxicity(
    documents: DataFrame, model: SeverityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Return `doc_id`, `toxic`, `expected_severity`, `grade` and `probabilities`.

    A document is toxic if its median grade is at least `min_toxic_grade`; ties resolve to the
    lower grade. Returns one row per input row, including duplicates and null ids, with no shuffle.
    Null or empty text scores like any text without a known word, long texts are not truncated,
    and columns other than `doc_id` and `text` are ignored.
    """
    scored = documents.select("doc_id", model.predict("text").alias("severity"))
    is_toxic = (col("severity.grade") >= min_toxic_grade).alias("toxic")
    return scored.select("doc_id", is_toxic, "severity.*")


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    ranks: np.ndarray,
    row_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weights and ascending thresholds that maximise the penalised likelihood.

    Row `row_indices[i]` has feature `feature_indices[i]`. `ranks` encodes the rows' grades as
    consecutive integers from 0. `l2_penalties` holds the regularisation strength for each feature.
    """
    objective = _negative_log_likelihood(
        row_indices, feature_indices, len(l2_penalties), ranks, row_weights
    )
    support = np.bincount(feature_indices, row_weights[row_indices], len(l2_penalties))
    return _fit(objective, np.bincount(ranks, row_weights), support, l2_penalties)


def _fit_in_memory(
    examples: DataFrame, l2_penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    table = examples.toArrow().sort_by([("rank", "ascending"), ("order", "ascending")])
    (batch,) = table.combine_chunks().to_batches()
    row_indices, feature_indices, ranks, row_weights = _as_arrays(batch)
    return fit_cumulative_link(
        row_indices,
        feature_indices,
        ranks,
        row_weights / row_weights.mean(),
        l2_penalties,
    )


def _fit_on_executors(
    examples: DataFrame, n_grades: int, l2_penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a distributed `fit_cumulative_link`, with at most one batch of examples per process."""
    n_features = len(l2_penalties)

    def sum_weights(batch: pa.RecordBatch) -> np.ndarray:
        row_indices, feature_indices, ranks, row_weights = _as_arrays(batch)
        support = np.bincount(feature_indices, row_weights[row_indices], n_features)
        return np.append(np.bincount(ranks, row_weights, n_grades), support)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_loss_and_gradient(batch: pa.RecordBatch) -> np.ndarray:
            row_indices, feature_indices, ranks, row_weights = _as_arrays(batch)
            batch_objective = _negative_log_likelihood(
                row_indices, feature_indices, n_features, ranks, row_weights
            )
            return np.append(*batch_objective(parameters))

        total = _sum_batches(examples, compute_loss_and_gradient)
        return total[0], total[1:]

    return _fit(
        objective,
        *np.split(_sum_batches(examples, sum_weights), [n_grades]),
        l2_penalties,
    )


def _sum_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the vectors from `batch_fn` over all batches. Each task returns a single partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(float)]})

    partition_totals = df.mapInArrow(sum_partition, "total array<double>").toArrow()
    return sum(total.values.to_numpy() for total in partition_totals["total"])


def _as_arrays(examples: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row indices, feature indices, ranks and row weights for `fit_cumulative_link`."""
    feature_lists = examples["features"]
    return (
        feature_lists.value_parent_indices().to_numpy().astype(np.intp),
        feature_lists.flatten().to_numpy().astype(np.intp),
        examples["rank"].to_numpy(),
        examples["weight"].to_numpy(),
    )


def _fit(
    objective: Objective,
    grade_totals: np.ndarray,
    support: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model, given total row weights per grade (`grade_totals`) and feature (`support`)."""
    n_features = len(l2_penalties)
    cumulative_probs = np.cumsum(grade_totals)[:-1] / grade_totals.sum()
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_parameters = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    curvature = (
        np.concatenate(
            [support + 1, np.full(len(initial_thresholds), grade_totals.sum())]
        )
        / 4
    )
    penalty = np.append(l2_penalties, np.zeros(len(initial_thresholds)))

    def apply_l2_shrinkage(values: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
        return values / (1 + step_sizes * penalty)

    solution = minimise(
        objective, initial_parameters, curvature, apply_l2_shrinkage, _FITTING_STEPS
    )
    return solution[:n_features], _decode_thresholds(solution[n_features:])


def _negative_log_likelihood(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    n_features: int,
    ranks: np.ndarray,
    row_weights: np.ndarray,
) -> Objective:
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        spacing = parameters[n_features:]
        cutpoints = np.array([-np.inf, *_decode_thresholds(spacing), np.inf])
        scores = np.bincount(row_indices, weights[feature_indices], len(ranks))
        lower_cdf = _sigmoid(cutpoints[ranks] - scores)
        upper_cdf = _sigmoid(cutpoints[ranks + 1] - scores)
        likelihood = np.maximum(upper_cdf - lower_cdf, np.finfo(float).tiny)

        grad_lower = row_weights * lower_cdf * (1 - lower_cdf) / likelihood
        grad_upper = -row_weights * upper_cdf * (1 - upper_cdf) / likelihood
        grad_weights = np.bincount(
            feature_indices, -(grad_lower + grad_upper)[row_indices], n_features
        )
        lower_sums, upper_sums = (
            np.bincount(ranks, grad, len(spacing) + 1)
            for grad in (grad_lower, grad_upper)
        )
        grad_thresholds = lower_sums[1:] + upper_sums[:-1]
        grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        return -np.sum(row_weights * np.log(likelihood)), np.concatenate(
            [grad_weights, grad_spacing]
        )

    return objective


def _decode_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first value and the log gaps, which guarantees ascending order."""
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _select_significant_features(
    sample: DataFrame, grade_counts: dict[int, int]
) -> dict[str, float]:
    """Return the features significantly associated with the grade, with their G statistics."""
    total = sum(grade_counts.values())

    def compute_g_term(grade: int) -> Column:
        observed = count_if(col("label") == grade)
        expected = count("*") * grade_counts[grade] / total
        return zeroifnull(observed * log(observed / expected))

    features = apply_row_udf(
        lambda text: list(_extract_features(text)),
        "array<string>",
        text_or_empty("text"),
    )
    significant_features = (
        sample.select("label", explode(features).alias("feature"))
        .groupBy("feature")
        .agg((2 * sum(map(compute_g_term, grade_counts))).alias("evidence"))
        .filter(col("evidence") >= _MIN_G_STATISTIC)
    )
    # Length is not predictive by itself, but it offsets chance feature matches in long texts.
    return dict.fromkeys(_LENGTH_FEATURES, 2 * _MIN_G_STATISTIC) | dict(
        sorted(significant_features.collect())
    )


def _extract_features(text: str) -> set[str]:
    """Return lowercase words, word-count features, and stems to cover unseen inflections."""
    words = set(_WORD.findall(text.lower()))
    stems = {f"{word[:n]}-" for n in _STEM_LENGTHS for word in words if len(word) > n}
    return words.union(stems, _LENGTH_FEATURES[: len(words).bit_length()])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
