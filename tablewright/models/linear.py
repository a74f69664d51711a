"""Linear model scoring and least-squares fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    array_of,
    split_for_codegen,
    with_sql_columns,
    literal,
    sum_of,
)
from tablewright.functions.fitted import FittedStage
from tablewright.functions.schema import (
    FEATURES,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RESIDUAL,
)
from tablewright.functions.vectors import as_arrays, as_vectors
from tablewright.operators.scatter import ScatterMatrix, compute_scatter

IDENTITY = "identity"
LOGIT = "logit"
SOFTMAX = "softmax"

# Longer sums use higher-order functions, which are slower per row but keep the query plan small.
_MAX_INLINE_TERMS = 256

# Values below this tolerance, relative to the column norm, are treated as rounding error.
_NOISE_TOLERANCE = 1e-10


def _margin_sql(intercept: float, *slopes: float) -> str:
    if len(slopes) > _MAX_INLINE_TERMS:
        products = f"zip_with({FEATURES}, {array_of(slopes, 'DOUBLE')}, (x, slope) -> x * slope)"
        return f"aggregate({products}, {literal(intercept)}, (so_far, term) -> so_far + term)"
    terms = (
        f"{literal(slope)} * get({FEATURES}, {i})"
        for i, slope in enumerate(slopes)
        if slope
    )
    return sum_of(split_for_codegen([*terms, literal(intercept)]))


def with_probabilities(df: DataFrame, probabilities_sql: str) -> DataFrame:
    """Add ``PROBABILITY`` from a SQL array expression, and its argmax as ``PREDICTION``."""
    argmax_sql = f"double(array_position({PROBABILITY}, array_max({PROBABILITY})) - 1)"
    return with_sql_columns(
        with_sql_columns(df, **{PROBABILITY: probabilities_sql}),
        **{PREDICTION: argmax_sql},
    )


def with_predictions(df: DataFrame, margins: str, link: str) -> DataFrame:
    """Add ``PREDICTION`` and, for classifiers, ``PROBABILITY`` from a SQL array of margins."""
    if link == IDENTITY:
        return with_sql_columns(df, **{PREDICTION: f"{margins}[0]"})
    if link == LOGIT:
        df = with_sql_columns(df, __margin=f"{margins}[0]")
        probabilities_sql = "array(1 / (1 + exp(__margin)), 1 / (1 + exp(-__margin)))"
    else:
        df = with_sql_columns(df, __margin=margins)
        # Bind the maximum and the sum as lambda arguments so Spark doesn't recompute them per class.
        exp_lambda = "largest -> transform(__margin, m -> exp(m - largest))"
        df = with_sql_columns(
            df, __odds=f"transform(array(array_max(__margin)), {exp_lambda})[0]"
        )
        normalise_lambda = "total -> transform(__odds, odds -> odds / total)"
        probabilities_sql = (
            f"aggregate(__odds, 0D, (a, b) -> a + b, {normalise_lambda})"
        )
    return with_probabilities(df, probabilities_sql).drop("__margin", "__odds")


class LinearModel(FittedStage):
    """Scores ``FEATURES`` with plain SQL expressions, for both batch and streaming DataFrames."""

    @staticmethod
    def of(coefficients: np.ndarray, link: str) -> LinearModel:
        return LinearModel(
            {"coefficients": np.atleast_2d(coefficients).tolist(), "link": link}
        )

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficient matrix, with one row per output: the intercept, then the slopes."""
        return np.array(self._values["coefficients"])

    @property
    def importances(self) -> np.ndarray:
        """Each feature's absolute slopes, summed over the outputs."""
        return np.abs(self.coefficients[:, 1:]).sum(axis=0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins = ", ".join(_margin_sql(*row) for row in self._values["coefficients"])
        return with_predictions(
            as_arrays(dataset), f"array({margins})", self._values["link"]
        )


def least_squares(moments: ScatterMatrix, penalty: float = 0.0) -> np.ndarray:
    """Regress the last column of ``moments`` on the others and return the intercept and slopes.

    ``penalty`` is the L2 regularisation strength. If columns are collinear, the minimum-norm
    solution is returned.
    """
    features = moments.centred[:, :-1]
    target = moments.centred[:, -1]
    width = features.shape[1]
    design = np.vstack([features, math.sqrt(penalty) * np.eye(width)])
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1.0
    u, singular_values, vh = np.linalg.svd(design / norms, full_matrices=False)
    is_nonzero = singular_values > _NOISE_TOLERANCE
    directions = (vh / norms).T
    slopes = directions[:, is_nonzero] @ (
        target @ u[: len(target), is_nonzero] / singular_values[is_nonzero]
    )
    null_space = np.linalg.qr(directions[:, ~is_nonzero]).Q
    slopes = np.where(
        moments.is_constant[:-1], 0.0, slopes - null_space @ (null_space.T @ slopes)
    )
    return np.r_[moments.mean[-1] - moments.mean[:-1] @ slopes, slopes]


def squared_error(moments: ScatterMatrix, coefficients: np.ndarray) -> float:
    """Return the residual sum of squares from ``moments``, or 0 if within rounding error."""
    weights = np.r_[-coefficients[1:], 1.0]
    bias = moments.mean @ weights - coefficients[0]
    error = float(((moments.centred @ weights) ** 2).sum() + moments.n * bias**2)
    return error if error > _NOISE_TOLERANCE**2 * moments.squares[-1] else 0.0


def r_squared(moments: ScatterMatrix, coefficients: np.ndarray) -> float | None:
    """Return the R-squared of a linear fit from ``moments``, or None for a constant target."""
    total = float(moments.squares[-1])
    return 1 - squared_error(moments, coefficients) / total if total else None


@dataclass(frozen=True)
class LeastSquaresFit:
    """An ordinary least-squares fit of ``LABEL`` on ``FEATURES``, with its training data."""

    rows: DataFrame
    moments: ScatterMatrix
    coefficients: np.ndarray

    @property
    def n(self) -> int:
        return self.moments.n

    @property
    def r2(self) -> float | None:
        return r_squared(self.moments, self.coefficients)

    @property
    def rmse(self) -> float | None:
        error = squared_error(self.moments, self.coefficients)
        return math.sqrt(error / self.n) if self.n else None

    def residuals(self) -> DataFrame:
        """Return the rows with ``PREDICTION`` and ``RESIDUAL`` (exactly 0 for a perfect fit)."""
        scored_df = LinearModel.of(self.coefficients, IDENTITY).transform(self.rows)
        return with_sql_columns(
            scored_df, **{RESIDUAL: f"{LABEL} - {PREDICTION}" if self.rmse else "0D"}
        )


def fit_least_squares(df: DataFrame, width: int) -> LeastSquaresFit:
    """Fit ordinary least squares to labelled rows with ``width`` features in one pass."""
    moments = compute_scatter(as_arrays(df), [FEATURES, LABEL], width + 1)
    return LeastSquaresFit(df, moments, least_squares(moments))


def fit_wide_ridge(df: DataFrame, alpha: float) -> LinearModel:
    """Fit ridge regression with Spark ML, for data too wide or sparse for a dense scatter matrix."""
    n, label_stddev = df.selectExpr("count(*)", f"stddev_samp({LABEL})").first()
    # Rescale the penalty because Spark ML averages the errors and standardises the label.
    model = LinearRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        regParam=alpha * (label_stddev or 0.0) / n,
        standardization=False,
        solver="l-bfgs",
        tol=1e-12,
        maxIter=1000,
    ).fit(as_vectors(df))
    return LinearModel.of(
        np.r_[model.intercept, model.coefficients.toArray()], IDENTITY
    )


def rank_features(
    names: Sequence[str], importances: Sequence[float]
) -> list[tuple[str, float, int]]:
    """Return ``(feature, importance, rank)`` by descending importance; ties keep the input order."""
    order = sorted(range(len(names)), key=lambda index: -importances[index])
    return [(names[i], float(importances[i]), rank) for rank, i in enumerate(order, 1)]
