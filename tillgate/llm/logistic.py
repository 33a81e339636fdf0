"""Logistic regression on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_TOLERANCE = 1e-6
# Prevents a feature that is nearly constant in training from dominating the score on new data.
_MIN_FEATURE_SCALE = 0.05


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return features @ self.weights + self.bias

    def then(self, calibrator: "Logistic") -> "Logistic":
        """Compose this model with a single-feature model that takes its margin as input."""
        slope = calibrator.weights[0]
        return Logistic(self.weights * slope, self.bias * slope + calibrator.bias)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit by Newton's method with an L2 penalty on standardised features.

        With no training rows, the model always predicts a probability of 0.5.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0, dtype=np.float64)
        scale = np.maximum(features.std(axis=0, dtype=np.float64), _MIN_FEATURE_SCALE)
        # Leave binary features unscaled, as scaling up a rare one would weaken its regularisation.
        scale[np.isin(features, (0, 1)).all(axis=0)] = 1
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

        def loss(candidate: np.ndarray) -> float:
            signed_margins = (design @ candidate) * (1 - 2 * labels)
            return (
                np.logaddexp(0, signed_margins).sum()
                + penalty * candidate @ candidate / 2
            )

        coefficients = np.zeros(design.shape[1])
        ridge = penalty * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coefficients)
            gradient = design.T @ (probs - labels) + penalty * coefficients
            step = np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design + ridge, gradient
            )
            if gradient @ step < _TOLERANCE:
                break
            while loss(coefficients - step) > loss(coefficients):
                step /= 2
            coefficients -= step
        weights = coefficients[:-1] / scale
        return cls(weights, float(coefficients[-1] - mean @ weights))
