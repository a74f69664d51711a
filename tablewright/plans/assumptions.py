"""Fit a linear baseline, test its assumptions and recommend a model family."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.distributions import SIGNIFICANCE_LEVEL
from tablewright.functions.schema import LABEL, PREDICTION
from tablewright.models.logistic import (
    CLASS,
    LogisticFit,
    fit_logistic,
    with_pearson_residuals,
)
from tablewright.models.preparation import (
    LINEAR_MODEL_CONFIG,
    TREE_MODEL_CONFIG,
    PreprocessingConfig,
)
from tablewright.operators.correlation import spearman
from tablewright.operators.metrics import get_primary_metric, compute_metrics
from tablewright.operators.residuals import (
    BreuschPaganResult,
    breusch_pagan,
    durbin_watson,
    durbin_watson_by_group,
    levene,
    shapiro_p,
    checkpoint_residuals,
)
from tablewright.operators.target import Target
from tablewright.runtime import run_concurrently

PARAMETRIC = "parametric"
NON_PARAMETRIC = "non-parametric"
LINEAR, NON_LINEAR = "linear", "non-linear"

DURBIN_WATSON_BOUNDS = (1.5, 2.5)
RANK_CORRELATION_THRESHOLD = 0.8

WORST_DURBIN_WATSON = "max_by(durbin_watson, abs(durbin_watson - 2))"


def get_preprocessing_config(recommendation: str) -> PreprocessingConfig:
    """Return the preprocessing config for a diagnosis or inspection recommendation."""
    return (
        TREE_MODEL_CONFIG
        if recommendation in (NON_PARAMETRIC, NON_LINEAR)
        else LINEAR_MODEL_CONFIG
    )


def is_significant(p_value: float | None) -> bool:
    return p_value is not None and p_value < SIGNIFICANCE_LEVEL


def is_autocorrelated(dw_statistic: float | None) -> bool:
    """Check whether a Durbin-Watson statistic is outside the bounds for independent residuals."""
    return (
        dw_statistic is not None
        and not DURBIN_WATSON_BOUNDS[0] <= dw_statistic <= DURBIN_WATSON_BOUNDS[1]
    )


class ResidualTests(NamedTuple):
    """Normality, homoscedasticity and independence test results for regression residuals."""

    shapiro_p: float | None
    equal_variance: BreuschPaganResult
    durbin_watson: float | None

    @property
    def recommendation(self) -> str:
        rejected = is_significant(self.shapiro_p) or is_significant(
            self.equal_variance.f_p
        )
        return (
            NON_PARAMETRIC
            if rejected or is_autocorrelated(self.durbin_watson)
            else PARAMETRIC
        )


def run_residual_tests(
    residuals_df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> ResidualTests:
    """Run the Shapiro-Wilk, Breusch-Pagan and Durbin-Watson tests concurrently."""
    return ResidualTests(
        *run_concurrently(
            lambda: shapiro_p(residuals_df, key_columns),
            lambda: breusch_pagan(residuals_df),
            lambda: durbin_watson(residuals_df, order_by),
        )
    )


def logistic_durbin_watson(
    fit: LogisticFit, df: DataFrame, order_by: Sequence[str]
) -> float | None:
    """Compute the Durbin-Watson statistic of a logistic model's Pearson residuals.

    For multiclass models, return the per-class statistic furthest from 2.
    """
    if fit.model is None or not order_by:
        return None
    scored_df = with_pearson_residuals(fit.model.transform(df))
    class_stats_df = durbin_watson_by_group(
        checkpoint_residuals(scored_df, [CLASS], order_by), [CLASS], order_by
    )
    return class_stats_df.selectExpr(WORST_DURBIN_WATSON).first()[0]


def recommend_classifier(n_collinear: int, dw_statistic: float | None) -> str:
    """Recommend a parametric classifier unless there is collinearity or autocorrelation."""
    return (
        NON_PARAMETRIC if n_collinear or is_autocorrelated(dw_statistic) else PARAMETRIC
    )


class LinearityVote(NamedTuple):
    """Majority vote on linearity from residual normality, rank correlation and equal variance."""

    shapiro_p: float | None
    spearman: float | None
    levene_statistic: float | None
    levene_p: float | None

    @property
    def votes(self) -> int:
        tests_passed = [
            (p or 0) > SIGNIFICANCE_LEVEL for p in (self.shapiro_p, self.levene_p)
        ]
        return sum(tests_passed) + ((self.spearman or 0) > RANK_CORRELATION_THRESHOLD)

    @property
    def recommendation(self) -> str:
        return LINEAR if self.votes >= 2 else NON_LINEAR


def vote_on_linearity(
    residuals_df: DataFrame, key_columns: Sequence[str]
) -> LinearityVote:
    """Run the Shapiro-Wilk, Spearman and Levene checks for a fitted regression."""
    normality_p, rho, levene_result = run_concurrently(
        lambda: shapiro_p(residuals_df, key_columns),
        lambda: spearman(residuals_df, PREDICTION, LABEL),
        lambda: levene(residuals_df),
    )
    return LinearityVote(normality_p, rho and abs(rho), *levene_result)


class SeparabilityVote(NamedTuple):
    """Linear separability, measured by a logistic model's ROC AUC on its ``n`` training rows."""

    n: int
    roc_auc: float | None

    @property
    def recommendation(self) -> str:
        return (
            LINEAR if (self.roc_auc or 0) > RANK_CORRELATION_THRESHOLD else NON_LINEAR
        )


def vote_on_separability(
    labelled_df: DataFrame, n_features: int, target: Target
) -> SeparabilityVote:
    """Fit a logistic regression and score class separability on the training data."""
    fit = fit_logistic(labelled_df, n_features, target.n_classes)
    if fit.model is None:
        return SeparabilityVote(fit.n, None)
    (metrics,) = compute_metrics(target, fit.model.transform(labelled_df)).collect()
    return SeparabilityVote(fit.n, metrics[get_primary_metric(target)])
