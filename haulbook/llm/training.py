"""Bounded sampling of labelled texts and logistic regression for training the classifiers."""

from collections import defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.sources.workspace import Scratch

MAX_LABELS = 1000
# Oversample by this factor so that random variation rarely leaves a sample with too few rows.
OVERSAMPLING_FACTOR = 2
_SAMPLE_KEY_RANGE = 1 << 62


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limit on training data, which also bounds how much is collected to the driver."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Distinct, untruncated texts in a reproducible random order, and the size of the sampled population."""

    texts: tuple[str, ...] = ()
    population: int = 0


def sample_texts(
    docs: DataFrame, label_col: str, limit: SampleLimit, labels: DataFrame | None = None
) -> dict[Hashable, Sample]:
    """Return a sample for each value of ``label_col``, read from ``labels`` (joined on ``doc_id``) or else ``docs``.

    Null labels, null or empty texts, and texts that would exceed the limit are skipped. Texts are deduplicated
    within each label. Selection uses only their hash and size, so only the selected texts are shuffled and the
    result does not depend on partitioning.
    """
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_KEY_RANGE)).alias("draw")
    size = F.octet_length("text").alias("size")
    if labels is None:
        labelled = docs.select(label_col, sample_key, size)
    else:
        labelled = docs.select("doc_id", sample_key, size).join(
            labels.select("doc_id", label_col), "doc_id"
        )
    labelled = labelled.select(F.col(label_col).alias("label"), "draw", "size")
    with Scratch(docs.sparkSession, "sample") as scratch:
        candidates = scratch.store(labelled.dropna().filter("size > 0").distinct())
        label_counts = dict(
            candidates.groupBy("label").count().limit(MAX_LABELS + 1).collect()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
        if not label_counts:
            return {}
        keys_by_label = _select_sample_keys(candidates, label_counts, limit)

    keys_sql = (
        ",".join(str(key) for keys in keys_by_label.values() for key in keys) or "NULL"
    )
    sampled = (
        docs.select(sample_key, "text")
        .filter(f"draw IN ({keys_sql})")
        .dropDuplicates(["draw"])
    )
    texts = dict(sampled.collect())
    return {
        label: Sample(tuple(map(texts.get, keys_by_label[label])), count)
        for label, count in sorted(label_counts.items())
    }


def _select_sample_keys(
    candidates: DataFrame, label_counts: dict[Hashable, int], limit: SampleLimit
) -> dict[Hashable, list[int]]:
    """Return, for each label, the lowest sample keys whose texts fit within the limit."""
    fractions = [
        F.lit(item)
        for label, count in label_counts.items()
        for item in (label, OVERSAMPLING_FACTOR * limit.rows / count)
    ]
    oversampled = candidates.filter(
        F.col("draw") / _SAMPLE_KEY_RANGE < F.create_map(*fractions)[F.col("label")]
    )
    keys_by_label = defaultdict(list)
    bytes_by_label = defaultdict(int)
    for label, key, size in sorted(oversampled.collect()):
        if (
            len(keys_by_label[label]) < limit.rows
            and bytes_by_label[label] + size <= limit.text_bytes
        ):
            keys_by_label[label].append(key)
            bytes_by_label[label] += size
    return keys_by_label


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseMatrix":
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def log_odds(num_positive: int, num_negative: int) -> float:
    """Return the log odds with add-one smoothing, so the result is defined when a class is missing."""
    return float(np.log((num_positive + 1) / (num_negative + 1)))


def sampling_offset(
    positive: Sample, negative: Sample, num_train_positive: int, num_train_negative: int
) -> float:
    """Return the bias correction from the training class proportions to those of the population."""
    return log_odds(positive.population, negative.population) - log_odds(
        num_train_positive, num_train_negative
    )


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the log loss plus ``penalty / 2`` times the squared weights.

    Uses the truncated Newton method. ``targets`` must contain both 0 and 1.
    """
    l2_penalty = np.append(np.full(features.shape[1], penalty), 1e-6)

    def forward(vector: np.ndarray) -> np.ndarray:
        return features.times(vector[:-1]) + vector[-1]

    def backward(logit_grads: np.ndarray) -> np.ndarray:
        return np.append(features.transposed_times(logit_grads), logit_grads.sum())

    def loss(vector: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * forward(vector)).sum()
            + l2_penalty @ vector**2 / 2
        )

    params = np.zeros(len(l2_penalty))
    for _ in range(30):
        probabilities = sigmoid(forward(params))
        gradient = backward(probabilities - targets) + l2_penalty * params
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: backward(curvature * forward(v)) + l2_penalty * v, gradient
        )
        if gradient @ step < 1e-3:
            break
        current_loss = loss(params)
        while loss(params - step) > current_loss:
            step /= 2
        params -= step
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(25):
        squared_error = residual @ residual
        if squared_error <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return solution
