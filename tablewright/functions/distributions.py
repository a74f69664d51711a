"""Tail probabilities and small-sample statistics used by the hypothesis tests."""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import Chebyshev
from numpy.polynomial.legendre import leggauss
from numpy.polynomial.polynomial import polyval

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-12

_QUADRATURE_NODES, _QUADRATURE_WEIGHTS = leggauss(96)

# Polynomials from Royston (1995), "Remark AS R94", lowest power first: corrections to the two
# outermost Shapiro-Wilk weights, then the moments that normalize W for small and large samples.
_OUTER_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_BOUND = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)

# Rational approximations from Wichura (1988), "Algorithm AS 241", for the central region, tails and
# far tails. Each is stored as (numerator, denominator) coefficient pairs, lowest power first.
_CENTRAL_QUANTILE_COEFFS = (
    (3.387132872796366608, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.1870074920579083),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.89580009271061),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.495278852854561),
)
_TAIL_QUANTILE_COEFFS = (
    (1.42343711074968357734, 1.0),
    (4.6303378461565452959, 2.05319162663775882187),
    (5.7694972214606914055, 1.6763848301838038494),
    (3.64784832476320460504, 0.68976733498510000455),
    (1.27045825245236838258, 0.14810397642748007459),
    (0.24178072517745061177, 0.0151986665636164571966),
    (0.0227238449892691845833, 5.475938084995344946e-4),
    (7.7454501427834140764e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_QUANTILE_COEFFS = (
    (6.6579046435011037772, 1.0),
    (5.4637849111641143699, 0.59983220655588793769),
    (1.7848265399172913358, 0.13692988092273580531),
    (0.29656057182850489123, 0.0148753612908506148525),
    (0.026532189526576123093, 7.868691311456132591e-4),
    (0.0012426609473880784386, 1.8463183175100546818e-5),
    (2.71155556874348757815e-5, 1.4215117583164458887e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _scaled_tail(t: float) -> float:
    """Return Phi(-x) exp(x^2 / 2) / t at t = 4 / (4 + x), smooth enough to fit one polynomial."""
    scaled = (4 / t - 4) / math.sqrt(2)
    return math.erfc(scaled) / 2 * math.exp(scaled * scaled) / t


_ASYMPTOTIC_THRESHOLD = 30.0
_SCALED_TAIL = Chebyshev.interpolate(
    np.vectorize(_scaled_tail), 22, (4 / (4 + _ASYMPTOTIC_THRESHOLD), 1)
)


def _clamp_p_value(p: float) -> float:
    return 0.0 if p < MIN_P_VALUE else min(p, 1.0)


def chi_squared_1_tail(statistic: float) -> float:
    """Return the upper-tail probability of chi-squared with one degree of freedom."""
    return _clamp_p_value(math.erfc(math.sqrt(statistic / 2)))


def f_1_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability of F(1, dof), i.e. the two-sided p-value of t = sqrt(F).

    With t = sqrt(dof) * sinh(u), the density is proportional to cosh(u) ** -dof. This is smooth
    enough for Gauss-Legendre quadrature and, unlike a ratio of gamma functions, loses no
    precision with billions of degrees of freedom.
    """
    if dof * math.log1p(statistic / dof) > 200:
        return 0.0

    def integrate_tail(f: float) -> float:
        start = math.asinh(math.sqrt(f / dof))
        end = math.asinh(math.sqrt(math.expm1(math.log1p(f / dof) + 80 / dof)))
        u = start + (end - start) * (_QUADRATURE_NODES + 1) / 2
        density = np.exp(-dof / 2 * np.log1p(np.sinh(u) ** 2))
        return (end - start) * float(_QUADRATURE_WEIGHTS @ density)

    return _clamp_p_value(integrate_tail(statistic) / integrate_tail(0.0))


def correlation_p_value(r: float | None, n: int) -> float | None:
    """Return the two-sided p-value of a Pearson correlation over ``n`` rows."""
    if r is None or n < 3:
        return None
    return f_1_tail((n - 2) * r * r / (1 - r * r), n - 2) if abs(r) < 1 else 0.0


def _evaluate_rational(
    x: np.ndarray, coefficients: tuple[tuple[float, float], ...]
) -> np.ndarray:
    return np.divide(*polyval(x, coefficients))


def normal_quantiles(probabilities: np.ndarray) -> np.ndarray:
    """Return the standard normal quantile (inverse CDF) of each probability."""
    offset = probabilities - 0.5
    r = np.sqrt(-np.log(np.minimum(probabilities, 1 - probabilities)))
    tail = _evaluate_rational(r - 1.6, _TAIL_QUANTILE_COEFFS)
    far_tail = _evaluate_rational(r - 5, _FAR_TAIL_QUANTILE_COEFFS)
    central = offset * _evaluate_rational(
        0.180625 - offset**2, _CENTRAL_QUANTILE_COEFFS
    )
    return np.where(
        abs(offset) <= 0.425,
        central,
        np.sign(offset) * np.where(r <= 5, tail, far_tail),
    )


def log_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Return the standard normal log CDF, using an asymptotic series to avoid underflow."""
    t = 4 / (4 + np.minimum(abs(z), _ASYMPTOTIC_THRESHOLD))
    tail_z = np.maximum(abs(z), _ASYMPTOTIC_THRESHOLD)
    series = polyval(tail_z**-2, (1, -1, 3, -15, 105)) / (
        tail_z * math.sqrt(2 * math.pi)
    )
    log_tail = (
        np.log(np.where(abs(z) < _ASYMPTOTIC_THRESHOLD, t * _SCALED_TAIL(t), series))
        - z**2 / 2
    )
    return np.where(z < 0, log_tail, np.log1p(-np.exp(log_tail)))


def anderson_darling_p_value(statistic: float, n: int) -> float:
    """Return the p-value of A^2 against a fitted normal, per D'Agostino and Stephens (1986)."""
    a = statistic * (1 + 0.75 / n + 2.25 / n**2)
    if a < 0.2:
        return -math.expm1(-13.436 + 101.14 * a - 223.73 * a * a)
    if a < 0.34:
        return -math.expm1(-8.318 + 42.796 * a - 59.938 * a * a)
    if a < 0.6:
        return math.exp(0.9177 - 4.279 * a - 1.38 * a * a)
    return math.exp(1.2937 - 5.709 * a + 0.0186 * a * a) if a <= 13 else 0.0


def shapiro_wilk(sample: np.ndarray) -> tuple[float, float] | tuple[None, None]:
    """Return W and its p-value for up to 5,000 values, or (None, None) if constant or n < 3."""
    sorted_values = np.sort(sample)
    n = len(sorted_values)
    if n < 3 or sorted_values[0] == sorted_values[-1]:
        return None, None
    sorted_values = (sorted_values - sorted_values[n // 2]) / (
        sorted_values[-1] - sorted_values[0]
    )
    pair_diffs = (sorted_values[::-1] - sorted_values)[: n // 2]
    w = min(
        float((_shapiro_weights(n) @ pair_diffs) ** 2 / (n * sorted_values.var())), 1.0
    )
    return w, _shapiro_p_value(w, n)


def _shapiro_weights(n: int) -> np.ndarray:
    """Return the weights for the upper half of the order statistics, outermost first."""
    if n == 3:
        return np.array([math.sqrt(0.5)])
    scores = -normal_quantiles((np.arange(1, n // 2 + 1) - 0.375) / (n + 0.25))
    corrections = [
        polyval(n**-0.5, c) for c in _OUTER_WEIGHT_CORRECTIONS[: 2 if n > 5 else 1]
    ]
    outer = scores[: len(corrections)] / math.sqrt(2 * scores @ scores) + corrections
    inner = scores[len(corrections) :]
    return np.concatenate(
        [outer, inner * math.sqrt((0.5 - outer @ outer) / (inner @ inner))]
    )


def _shapiro_p_value(w: float, n: int) -> float:
    if w == 1.0:
        return 1.0
    if n == 3:
        return max(6 / math.pi * math.asin(math.sqrt(w)) - 2, 0.0)
    transformed_w = math.log1p(-w)
    if n > 11:
        mean = polyval(math.log(n), _LARGE_SAMPLE_MEAN)
        log_std = polyval(math.log(n), _LARGE_SAMPLE_LOG_STD)
    else:
        margin = polyval(n, _SMALL_SAMPLE_BOUND) - transformed_w
        transformed_w = -math.log(margin) if margin > 0 else math.inf
        mean = polyval(n, _SMALL_SAMPLE_MEAN)
        log_std = polyval(n, _SMALL_SAMPLE_LOG_STD)
    return math.erfc((transformed_w - mean) / math.exp(log_std) / math.sqrt(2)) / 2
