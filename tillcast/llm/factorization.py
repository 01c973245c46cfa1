"""A second-order factorization machine (Rendle, 2010) for sparse binary features."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillcast.errors import require_count
from tillcast.llm.arrays import counts_to_offsets, owners, concat_ranges


@dataclass(frozen=True)
class FactorizationSettings:
    """Hyperparameters for mini-batch AdaGrad on log loss, with an L1 penalty on weights and an L2 penalty on factors."""

    factors: int = 4
    steps: int = 300
    batch_size: int = 1024
    weight_rate: float = 5.0
    factor_rate: float = 0.2
    weight_penalty: float = 0.3
    factor_penalty: float = 10.0
    seed: int = 0

    def __post_init__(self) -> None:
        require_count(self.factors, "number of factors", minimum=0)
        require_count(self.steps, "number of steps")
        require_count(self.batch_size, "batch size")


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with linear and pairwise interaction terms.

    The log odds are the sum of the bias, the active features' weights and the pairwise dot products of their factors.
    Examples are passed in CSR layout: a flat array of feature indices and an array of per-example offsets.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        importance: np.ndarray,
        settings: FactorizationSettings,
    ) -> Self:
        """Fit the model to binary (0/1) labels.

        ``importance`` holds a positive value per feature. As in the adaptive lasso, each weight's penalty is divided by
        it, and a value below 1 also lowers that weight's learning rate. A feature may matter only in interactions, so
        importance does not apply to the factors, and both penalties decrease as a feature's factors grow.
        """
        rng = np.random.default_rng(settings.seed)
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = cls(
            bias,
            np.zeros(len(importance)),
            rng.normal(0, 0.02, (settings.factors, len(importance))),
        )
        grad_sq_sums = [1.0, 1.0, 1.0]
        for _ in range(settings.steps if len(labels) else 0):
            batch = rng.permutation(len(labels))[: settings.batch_size]
            counts = np.diff(offsets)[batch]
            batch_fraction = len(batch) / len(labels)
            grads = model._slopes(
                features[concat_ranges(offsets[batch], counts)],
                counts_to_offsets(counts),
                labels[batch],
            )
            grad_sq_sums = [
                total + grad**2 for total, grad in zip(grad_sq_sums, grads, strict=True)
            ]
            factor_sq_norms = (model.factors**2).sum(axis=0)
            adjusted_importance = importance + factor_sq_norms
            factor_penalty = settings.factor_penalty / (1 + factor_sq_norms)
            learning_rates = (
                settings.weight_rate,
                settings.weight_rate * np.minimum(adjusted_importance, 1),
                settings.factor_rate,
            )
            step_sizes = [
                rate / np.sqrt(total)
                for rate, total in zip(learning_rates, grad_sq_sums, strict=True)
            ]
            model = cls(
                model.bias - step_sizes[0] * grads[0],
                _soft_threshold(
                    model.weights - step_sizes[1] * grads[1],
                    step_sizes[1]
                    * batch_fraction
                    * settings.weight_penalty
                    / adjusted_importance,
                ),
                (model.factors - step_sizes[2] * grads[2])
                / (1 + step_sizes[2] * batch_fraction * factor_penalty),
            )
        return model

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return self._forward(features, offsets)[0]

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and per-example factor sums. The pairwise term is (sum^2 - sum of squares) / 2."""
        example_indices = owners(offsets)
        n_examples = len(offsets) - 1
        factor_sums = _sum_by_group(
            example_indices, self.factors[:, features], n_examples
        )
        feature_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = (
            self.bias
            + np.bincount(example_indices, feature_terms[features], n_examples)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    def _slopes(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias, the weights and the factors."""
        probabilities, factor_sums = self._forward(features, offsets)
        errors = probabilities - labels
        example_indices = owners(offsets)
        weight_grad = np.bincount(features, errors[example_indices], len(self.weights))
        factor_grad = (
            _sum_by_group(
                features, (errors * factor_sums)[:, example_indices], len(self.weights)
            )
            - weight_grad * self.factors
        )
        return [errors.sum(), weight_grad, factor_grad]


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in rows]).reshape(
        len(rows), n_groups
    )


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - thresholds, 0)
