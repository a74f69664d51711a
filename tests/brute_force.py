"""In-memory reference implementations of the statistics and models, based on their definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

CREDIT_FEATURES = [f"x{number:02}" for number in range(1, 25)]
PROPERTY_FEATURES = ["floor_area", "lot_area", "rooms", "age_years", "distance_km"]


def replace_inf_with_nan[T: (pd.DataFrame, pd.Series)](values: T) -> T:
    return values.astype(float).replace([np.inf, -np.inf], np.nan)


def labelled(df: pd.DataFrame, target: str, features: Sequence[str]) -> tuple:
    """Return the rows with a finite target, their median-imputed features and their labels."""
    rows = df[replace_inf_with_nan(df[target]).notna()].reset_index(drop=True)
    x = replace_inf_with_nan(rows[list(features)])
    return rows, x.fillna(x.median()).fillna(0).to_numpy(), rows[target].to_numpy(float)


def standardise(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_linear_regression(
    x: np.ndarray, y: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Return the intercept and minimum-norm coefficients of a ridge or OLS fit."""
    centred = x - x.mean(axis=0)
    n_features = x.shape[1]
    design = np.vstack([centred, math.sqrt(penalty) * np.eye(n_features)])
    coefficients = np.linalg.lstsq(
        design, np.r_[y - y.mean(), np.zeros(n_features)], rcond=1e-12
    )[0]
    return np.r_[y.mean() - x.mean(axis=0) @ coefficients, coefficients]


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def predict_logistic_probabilities(
    x: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -add_intercept(x) @ coefficients))


def logistic(x: np.ndarray, y: np.ndarray, l2: float = 1.0) -> np.ndarray:
    """Fit the intercept and coefficients with a fixed, ample number of damped Newton steps."""
    centred = x - x.mean(axis=0)
    penalty = np.r_[0, np.full(x.shape[1], l2)]
    design = add_intercept(centred)
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(100):
        p = predict_logistic_probabilities(centred, weights)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(penalty)
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty * weights) / 2
    return np.r_[weights[0] - x.mean(axis=0) @ weights[1:], weights[1:]]


def fit_lasso_logistic(x: np.ndarray, y: np.ndarray, l1: float) -> np.ndarray:
    """Fit the intercept and coefficients on standardised features by proximal gradient descent."""
    design = add_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    step_size = 4 / np.linalg.norm(design, 2) ** 2
    for _ in range(1500):
        weights -= step_size * design.T @ (1 / (1 + np.exp(-design @ weights)) - y)
        weights[1:] = np.sign(weights[1:]) * np.maximum(
            np.abs(weights[1:]) - step_size * l1, 0
        )
    return weights


def fit_softmax_coefficients(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-penalised coefficients, one column per class, by Nesterov accelerated gradient."""
    design = add_intercept(x - x.mean(axis=0))
    one_hot = labels[:, None] == np.unique(labels)
    weights = previous = np.zeros((design.shape[1], one_hot.shape[1]))
    lipschitz = np.linalg.norm(design, 2) ** 2 / 2 + 1
    momentum = (math.sqrt(lipschitz) - 1) / (math.sqrt(lipschitz) + 1)
    for _ in range(1500):
        lookahead = weights + momentum * (weights - previous)
        exp_logits = np.exp(design @ lookahead)
        gradient = design.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - one_hot
        )
        gradient[1:] += lookahead[1:]
        weights, previous = lookahead - gradient / lipschitz, weights
    return weights[1:]


def fit_softmax_probabilities(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the fitted probabilities of an L2-penalised softmax model, using Newton's method with
    the Hessian summed over rows."""
    design = add_intercept(x)
    one_hot = labels[:, None] == np.unique(labels)
    penalty_mask = np.tile(np.arange(design.shape[1]) > 0, one_hot.shape[1])
    weights = np.zeros(len(penalty_mask))
    for _ in range(15):
        exp_logits = np.exp(design @ weights.reshape(one_hot.shape[1], -1).T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        covariances = probs[:, :, None] * (np.eye(one_hot.shape[1]) - probs[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", covariances, design, design).reshape(
            len(weights), -1
        )
        gradient = ((probs - one_hot).T @ design).ravel() + penalty_mask * weights
        weights -= np.linalg.lstsq(hessian + np.diag(penalty_mask), gradient, 1e-14)[0]
    return probs


def log_loss(y: np.ndarray, p: np.ndarray) -> float:
    return float(-np.log(np.where(y == 1, p, 1 - p)).mean())


def roc_auc(is_positive: Sequence, scores: Sequence) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    is_positive, scores = np.asarray(is_positive, bool), np.asarray(scores, float)
    negatives = scores[~is_positive]
    return (
        float(np.mean([np.sign(s - negatives).mean() for s in scores[is_positive]]) + 1)
        / 2
    )


def kendall_tau(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Return the number of complete rows and Kendall's tau-b over all pairs of them."""
    is_complete = np.isfinite(x) & np.isfinite(y)
    x, y, totals = x[is_complete], y[is_complete], np.zeros(3)
    for start in range(0, len(x), 200):
        dx, dy = (v[start : start + 200, None] for v in (x, y))
        dx = (dx > x).astype(np.int8) - (dx < x)
        dy = (dy > y).astype(np.int8) - (dy < y)
        totals += (dx * dy).sum(), np.count_nonzero(dx), np.count_nonzero(dy)
    denominator = math.sqrt(totals[1] * totals[2])
    return len(x), float(totals[0] / denominator) if denominator else None


def durbin_watson(residuals: np.ndarray) -> float:
    return float((np.diff(residuals) ** 2).sum() / (residuals**2).sum())


def f_test_p_value(statistic: float, dof: int) -> float:
    """Compute the upper tail of F(1, dof) by integrating Student's t density in angular form."""
    angles = np.linspace(math.atan(math.sqrt(statistic / dof)), math.pi / 2, 2_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    p = 2 * scale * float(np.trapezoid(np.cos(angles) ** (dof - 1), angles))
    return p if p >= 1e-12 else 0.0


def variance_inflation_factors(
    x: np.ndarray, centred: bool = True
) -> list[float | None]:
    """Compute each column's VIF by regressing it on the others; None for constant columns."""
    is_nonconstant, vifs = np.ptp(x, axis=0) > 0, []
    design = x - x.mean(axis=0) if centred else x
    for index, target in enumerate(design.T):
        predictors = design[
            :, is_nonconstant & (np.arange(len(is_nonconstant)) != index)
        ]
        predictors = predictors / np.linalg.norm(predictors, axis=0)
        residuals = (
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-11)[0]
        )
        vif = float(target @ target / max(residuals @ residuals, 1e-200))
        vifs.append(
            (vif if vif <= 1e9 else math.inf) if is_nonconstant[index] else None
        )
    return vifs
