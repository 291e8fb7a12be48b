"""A support vector machine with naive Bayes features (NBSVM).

The model follows Wang and Manning, "Baselines and bigrams", 2012: each binary feature is scaled by
its log-count ratio between the two classes. The solver follows Hsieh et al., "A dual coordinate
descent method for large-scale linear SVM", 2008.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_SMOOTHING = 1.0
_FOLDS = 3
_MOST_EPOCHS, _TOLERANCE = 40, 0.05
_MAX_NEWTON_ITERATIONS = 50
_BATCH_SIZE = 256


class Indicators(NamedTuple):
    """Sparse binary matrix: the first `sizes[0]` indices in `features` are row 0, and so on."""

    sizes: np.ndarray
    features: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each entry in `features`."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def chunks(self) -> Iterator[tuple[slice, "Indicators"]]:
        """Yield batches of rows with their slice of `features`, to keep temporary arrays small."""
        start = 0
        for first_row in range(0, len(self.sizes), _BATCH_SIZE):
            sizes = self.sizes[first_row : first_row + _BATCH_SIZE]
            span = slice(start, start := start + sizes.sum())
            yield span, Indicators(sizes, self.features[span])

    def where(self, mask: np.ndarray) -> "Indicators":
        """Return the rows selected by the boolean `mask`."""
        return Indicators(self.sizes[mask], self.features[np.repeat(mask, self.sizes)])


@dataclass(frozen=True)
class Model:
    """Log-count `ratios`, a separating hyperplane, and a sigmoid mapping margins to probabilities.

    The feature space is split into `families` equal ranges. Each range is L2-normalized per row, so
    that a long text's thousands of word features do not dominate its few shape features.
    """

    families: int
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, examples: Indicators) -> np.ndarray:
        """Return the signed margin of each row. Positive values favor class 1."""
        dot_products = [np.empty(0)]
        for _, chunk in examples.chunks():
            terms = (
                scale_features(chunk, self.ratios, self.families)
                * self.weights[chunk.features]
            )
            dot_products.append(np.bincount(chunk.rows(), terms, len(chunk.sizes)))
        return np.concatenate(dot_products) + self.bias

    def probabilities(self, examples: Indicators) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.slope * self.margins(examples) + self.intercept)


def fit(
    examples: Indicators,
    labels: np.ndarray,
    num_features: int,
    num_families: int,
    cost: float,
) -> Model:
    """Fit a model to boolean `labels`. `cost` trades off hinge loss against L2 regularization.

    Margins on the training data are overconfident, so the sigmoid is calibrated on out-of-fold
    margins from cross-validation.
    """
    fold_ids = np.arange(len(labels)) % _FOLDS
    cv_margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        is_train = fold_ids != fold
        model = _fit_linear_svm(
            examples.where(is_train), labels[is_train], num_features, num_families, cost
        )
        cv_margins[~is_train] = model.margins(examples.where(~is_train))
    slope, intercept = fit_sigmoid(cv_margins, labels)
    model = _fit_linear_svm(examples, labels, num_features, num_families, cost)
    return replace(model, slope=slope, intercept=intercept)


def log_count_ratios(
    examples: Indicators, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0.

    Unseen features carry no information and get 0.
    """
    counts = np.zeros((2, num_features), np.int64)
    for class_counts, class_mask in zip(counts, (labels, ~labels)):
        for _, chunk in examples.where(class_mask).chunks():
            class_counts += np.bincount(chunk.features, minlength=num_features)
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + _SMOOTHING
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(num_features, np.float32)
    ratios[seen] = np.log(frequencies[0] / frequencies[1])
    return ratios


def scale_features(
    examples: Indicators, ratios: np.ndarray, num_families: int
) -> np.ndarray:
    """Return each indicator's log-count ratio, L2-normalized per row and feature family."""
    values = ratios[examples.features]
    group_ids = examples.rows() * num_families + examples.features // (
        len(ratios) // num_families
    )
    norms = np.sqrt(np.bincount(group_ids, values * values)).astype(np.float32)
    return values / np.maximum(norms, np.finfo(np.float32).tiny)[group_ids]


def dual_coordinate_descent(
    examples: Indicators,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimize half their squared L2 norm plus `cost` * hinge loss.

    Each step solves exactly for one row's dual variable, clipped to [0, `cost`].
    """
    spans = [slice(*span) for span in pairwise(np.cumsum([0, *examples.sizes]))]
    rows = [(examples.features[span], values[span]) for span in spans]
    hessian_diag = [float(row @ row) + 1 for _, row in rows]
    signs = np.where(labels, 1.0, -1.0).tolist()
    duals = [0.0] * len(rows)
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, row = rows[i]
            gradient = signs[i] * (float(weights.take(indices) @ row) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices] += step * signs[i] * row
                bias += step * signs[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed labels (Platt scaling).

    The slope is kept non-negative, so a higher margin never gives a lower probability.
    """
    num_pos, num_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = np.diag([0.1, 0.001])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + ridge
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge @ coefs)
    if coefs[0] <= 0 or not num_pos or not num_neg:
        return 0.0, float(np.log((num_pos + 1) / (num_neg + 1)))
    return float(coefs[0]), float(coefs[1])


def _fit_linear_svm(
    examples: Indicators,
    labels: np.ndarray,
    num_features: int,
    num_families: int,
    cost: float,
) -> Model:
    ratios = log_count_ratios(examples, labels, num_features)
    values = np.empty(len(examples.features), np.float32)
    for span, chunk in examples.chunks():
        values[span] = scale_features(chunk, ratios, num_families)
    weights, bias = dual_coordinate_descent(
        examples, values, labels, num_features, cost
    )
    return Model(num_families, ratios, weights, bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
