"""Distributed training of one class-balanced linear model per label.

Spark ML supports neither the modified Huber loss nor multi-label training. Each pass here is a
single Spark job that aggregates the gradients for all labels and datasets over the cached blocks.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from threatlens.ml.blocks import Features, FeatureView, sum_over_blocks
from threatlens.ml.lbfgs import LbfgsOptimizer

logger = logging.getLogger(__name__)

# Features such as overlapping n-grams are correlated, so the loss curvature exceeds the estimate
# from per-feature variances by about this factor. It affects convergence speed, not the result.
_REDUNDANCY = 50


def modified_huber(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at ``y * margin``.

    The loss is a squared hinge that becomes linear below -1 (Zhang, 2004).
    """
    hinge = np.clip(1 - agreement, 0, 2)
    return np.where(agreement >= -1, hinge**2, -4 * agreement), -2 * hinge


def logistic(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at ``y * margin``, for models with a sigmoid output."""
    return np.logaddexp(0, -agreement), -np.exp(-np.logaddexp(0, agreement))


@dataclass(frozen=True)
class Objective:
    """The class-balanced mean ``loss`` plus ``l2 / 2`` times the squared norm of the weights.

    The intercept is not regularized. Training stops once the objective is within ``tolerance`` of
    the minimum, or after ``max_passes``.
    """

    loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] = modified_huber
    l2: float = 1e-4
    tolerance: float = 0.015
    max_passes: int = 1_000

    def __post_init__(self) -> None:
        if self.l2 <= 0:
            raise ValueError("The L2 penalty must be positive.")


class _DatasetStats:
    """Class counts and feature statistics of a dataset, computed in a single pass."""

    def __init__(self, sums: np.ndarray, width: int, l2: float):
        self.n_examples = sums[0]
        feature_sums, squared_sums, self.n_positive = np.split(
            sums[1:], [width, 2 * width]
        )
        self.mean = feature_sums / max(self.n_examples, 1)
        variance = squared_sums / max(self.n_examples, 1) - self.mean**2
        self.curvature = _REDUNDANCY * (2 * variance + l2)

    @staticmethod
    def measure(_: int, features: Features, targets: np.ndarray) -> np.ndarray:
        ones = np.ones(len(targets))
        return np.concatenate(
            [[len(ones)], ones @ features, ones @ features**2, ones @ targets]
        )

    def precondition(self, gradient: np.ndarray) -> np.ndarray:
        """Rescale the gradient as if features were standardized, halving the number of passes."""
        weights = (gradient[:-1] - self.mean * gradient[-1]) / self.curvature
        return np.append(weights, gradient[-1] / 2 - np.sum(self.mean * weights))

    def class_weights(self, label: int) -> tuple[float, float]:
        """Return the positive and negative sample weights, such that each class sums to 0.5."""
        n_positive = self.n_positive[label]
        return 0.5 / n_positive, 0.5 / (self.n_examples - n_positive)


def fit_linear_models(
    blocks: DataFrame,
    widths: Sequence[int],
    n_labels: int,
    objective: Objective = Objective(),
    views: Sequence[FeatureView] | None = None,
) -> list[np.ndarray]:
    """Fit one model per label for each dataset in the cached ``blocks``.

    ``widths`` holds the feature count of each dataset. Returns one coefficient matrix per dataset,
    with one row per label: the weights, then the intercept. A label with no positive examples gets
    a constant margin of -1, and a label with only positive examples gets 1.
    """
    shapes = [(1 + 2 * width + n_labels,) for width in widths]
    sums = sum_over_blocks(blocks, _DatasetStats.measure, shapes, views=views)
    dataset_stats = [
        _DatasetStats(total, width, objective.l2) for total, width in zip(sums, widths)
    ]
    models = [np.zeros((n_labels, width + 1)) for width in widths]
    optimizers: list[dict[int, LbfgsOptimizer]] = []
    for model, stats in zip(models, dataset_stats):
        model[:, -1] = np.where(stats.n_positive > 0, 1, -1)
        trainable = np.flatnonzero(
            (stats.n_positive > 0) & (stats.n_positive < stats.n_examples)
        )
        optimizers.append(
            {
                label: LbfgsOptimizer(model.shape[1], objective.l2, stats.precondition)
                for label in trainable
            }
        )

    n_passes = 0
    while any(optimizers) and n_passes < objective.max_passes:
        n_passes += 1
        evaluations = _compute_gradients_and_losses(
            blocks, optimizers, dataset_stats, objective, views
        )
        for model, active, results in zip(models, optimizers, evaluations):
            for (label, optimizer), result in zip(list(active.items()), results):
                penalized = np.append(optimizer.trial[:-1], 0)
                penalty = objective.l2 / 2 * np.sum(penalized**2)
                optimizer.update(
                    result[-1] + penalty, result[:-1] + objective.l2 * penalized
                )
                model[label] = optimizer.best
                if optimizer.gap <= objective.tolerance:
                    del active[label]
    if any(optimizers):
        logger.warning(
            "%d labels did not converge in %d passes",
            sum(map(len, optimizers)),
            n_passes,
        )
    else:
        logger.info("All labels converged within %d passes", n_passes)
    return models


def _compute_gradients_and_losses(
    blocks: DataFrame,
    optimizers: list[dict[int, LbfgsOptimizer]],
    dataset_stats: list[_DatasetStats],
    objective: Objective,
    views: Sequence[FeatureView] | None,
) -> list[np.ndarray]:
    """Compute ``[*gradient, loss]`` for each dataset and unconverged label in a single pass."""
    trials_broadcast = blocks.sparkSession.sparkContext.broadcast(
        [
            [
                (label, active[label].trial, stats.class_weights(label))
                for label in active
            ]
            for active, stats in zip(optimizers, dataset_stats)
        ]
    )
    loss_fn = objective.loss

    def evaluate_block(
        dataset_index: int, features: Features, targets: np.ndarray
    ) -> np.ndarray:
        results = []
        for label, trial, class_weights in trials_broadcast.value[dataset_index]:
            sign = np.where(targets[:, label], 1.0, -1.0)
            sample_weight = np.where(targets[:, label], *class_weights)
            loss, derivative = loss_fn(sign * (features @ trial[:-1] + trial[-1]))
            margin_grad = sample_weight * sign * derivative
            results.append(
                np.append(
                    margin_grad @ features, [margin_grad.sum(), sample_weight @ loss]
                )
            )
        return np.array(results)

    shapes = [
        (len(active), len(stats.mean) + 2)
        for active, stats in zip(optimizers, dataset_stats)
    ]
    try:
        return sum_over_blocks(blocks, evaluate_block, shapes, views=views)
    finally:
        trials_broadcast.destroy()
