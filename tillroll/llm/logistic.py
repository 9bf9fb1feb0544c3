"""Small logistic regression models, fitted on a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_FOLDS = 3


class LinearModel(NamedTuple):
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearModel:
    """Fit ridge logistic regression by damped Newton steps. Labels are in [0, 1]; empty input gives zero log-odds."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], l2_penalty), 1e-2)

    def loss(candidate: np.ndarray) -> float:
        margins = design_matrix @ candidate
        return (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + ridge @ candidate**2 / 2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    while True:
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (sample_weights * (probabilities - labels))
            + ridge * coefficients
        )
        scaled = (
            design_matrix
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        current_loss = loss(coefficients)
        if not gradient @ step > 1e-4:
            return LinearModel(coefficients[:-1], float(coefficients[-1]))
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_calibration: int,
) -> tuple[LinearModel, np.ndarray]:
    """Fit on all rows, and calibrate by Platt scaling on cross-validated scores of the first ``n_calibration`` rows.

    Returns the calibrated model and its out-of-fold log-odds for those rows.
    """
    oof_scores = np.zeros(n_calibration)
    row_indices = np.arange(len(features))
    for fold in range(_N_FOLDS):
        holdout_mask = (row_indices < n_calibration) & (row_indices % _N_FOLDS == fold)
        model = fit_logistic(
            features[~holdout_mask],
            labels[~holdout_mask],
            sample_weights[~holdout_mask],
        )
        oof_scores[holdout_mask[:n_calibration]] = model.log_odds(
            features[holdout_mask]
        )
    platt = fit_logistic(
        oof_scores[:, None],
        platt_targets(labels[:n_calibration]),
        np.ones(n_calibration),
    )
    # Cross-validation on a tiny sample can produce a negative slope, which would invert the scores.
    slope = max(platt.weights[0], 0.0)
    model = fit_logistic(features, labels, sample_weights)
    return (
        LinearModel(slope * model.weights, slope * model.bias + platt.bias),
        slope * oof_scores + platt.bias,
    )


def platt_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence on small or separable samples."""
    n_positive = labels.sum()
    return np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
