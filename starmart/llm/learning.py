"""Shared training utilities for the small models: bounded sampling and a numerical minimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, pmod, xxhash64

from starmart.llm.columns import text_or_empty
from starmart.llm.rows import checkpoint_rows
from starmart.operators.joins import lookup_join

_SAMPLING_BUCKETS = 2**40
_CONVERGENCE_TOLERANCE = 1e-9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_texts(
    documents: DataFrame, labels: DataFrame, max_rows_per_label: int, max_labels: int
) -> DataFrame:
    """Return a checkpointed, stratified sample of `label`, `weight` and full `text`.

    `labels` maps `doc_id` to `label`. Frequent labels are downsampled to about
    `max_rows_per_label` rows, and the total is capped at that times the number of labels.
    Sampling hashes the id, so it is deterministic regardless of partitioning. `weight` is the
    number of labelled rows that each sampled row represents. Null ids and labels are dropped,
    and texts are deduplicated within each label.

    Raises ValueError if there are more than `max_labels` distinct labels, as in a free-text column.
    """
    labels = labels.select("doc_id", "label").dropna()
    weight = greatest(lit(1.0), count("*") / max_rows_per_label).alias("weight")
    label_weights = checkpoint_rows(labels.groupBy("label").agg(weight))
    n_labels = label_weights.count()
    if n_labels > max_labels:
        raise ValueError(
            f"There are {n_labels} different labels; at most {max_labels} are allowed"
        )
    sampling_key = pmod(xxhash64("doc_id"), _SAMPLING_BUCKETS) * col("weight")
    sampled_labels = (
        lookup_join(labels, label_weights, ["label"])
        .filter(sampling_key < _SAMPLING_BUCKETS)
        .distinct()
    )
    # Capping the sample also bounds the broadcast, which avoids shuffling the corpus.
    capped_labels = sampled_labels.orderBy(sampling_key, "doc_id", "label").limit(
        max_rows_per_label * n_labels
    )
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    labelled_texts = texts.join(broadcast(capped_labels), "doc_id")
    deduplicated = labelled_texts.groupBy("doc_id", "label", "weight").agg(
        F.max("text").alias("text")
    )
    return checkpoint_rows(deduplicated.drop("doc_id").distinct())


def minimise(
    objective: Objective,
    initial: np.ndarray,
    curvature: np.ndarray,
    prox: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_iterations: int,
) -> np.ndarray:
    """Minimise a smooth objective plus a penalty using accelerated proximal gradient descent.

    `objective(x)` returns its value and gradient. `curvature` is a rough, positive estimate of the
    Hessian diagonal. `prox(x, step_sizes)` is the proximal operator of the penalty or constraint.
    Based on Beck and Teboulle (2009), with the adaptive restarts of O'Donoghue and Candes (2015).
    """
    current = lookahead = initial
    learning_rate, steps_since_restart = 1.0, 0
    for _ in range(max_iterations):
        value, gradient = objective(lookahead)
        while True:
            step_sizes = learning_rate / curvature
            candidate = prox(lookahead - step_sizes * gradient, step_sizes)
            delta = candidate - lookahead
            upper_bound = value + np.sum(delta * (gradient + delta / (2 * step_sizes)))
            if (
                objective(candidate)[0]
                <= upper_bound + _CONVERGENCE_TOLERANCE * abs(value)
                or learning_rate < _CONVERGENCE_TOLERANCE
            ):
                break
            learning_rate /= 2
        if np.abs(delta).max(initial=0) < _CONVERGENCE_TOLERANCE:
            return candidate
        steps_since_restart = (
            0
            if np.sum(delta * curvature * (candidate - current)) < 0
            else steps_since_restart + 1
        )
        lookahead = candidate + steps_since_restart / (steps_since_restart + 3) * (
            candidate - current
        )
        current = candidate
        learning_rate = learning_rate * 1.05
    return current
