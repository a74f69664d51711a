"""Ordinary least squares (OLS) baselines for sale price and rent, with residual diagnostics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import literal, select
from tablewright.functions.schema import PREDICTION, RESIDUAL
from tablewright.models.linear import LeastSquaresFit, fit_least_squares
from tablewright.operators import residuals
from tablewright.operators.normality import anderson_darling
from tablewright.operators.target import Target
from tablewright.plans import assumptions
from tablewright.queries.tables import (
    APPRAISAL_KEY,
    MONTHLY_RENT,
    PROPERTY_FEATURES,
    SALE_ORDER_COLUMNS,
    SALE_PRICE,
    build_design_matrix,
    read,
)
from tablewright.runtime import run_concurrently, create_small_df, union_all

_TARGETS = (SALE_PRICE, MONTHLY_RENT)


def _fit_baseline(appraisals: DataFrame, target: Target) -> LeastSquaresFit:
    design_df = build_design_matrix(appraisals, target, PROPERTY_FEATURES)
    return fit_least_squares(design_df, len(PROPERTY_FEATURES))


def _analyse_baselines(
    spark: SparkSession, data_dir: str, analyse: Callable[[LeastSquaresFit], DataFrame]
) -> DataFrame:
    """Fit and analyse both baselines concurrently and union the results, tagged by ``target``."""
    appraisals = read(spark, data_dir, "appraisals")

    def analyse_target(target: Target) -> DataFrame:
        result = analyse(_fit_baseline(appraisals, target))
        return result.selectExpr(f"{literal(target.column)} AS target", "*")

    return union_all(
        run_concurrently(*(partial(analyse_target, target) for target in _TARGETS))
    )


def _run_residual_test_per_target(
    spark: SparkSession,
    data_dir: str,
    run_test: Callable[[DataFrame], Sequence],
    schema: str,
) -> DataFrame:
    """Return one row per baseline with its sample size ``n`` and residual test results."""

    def analyse(fit: LeastSquaresFit) -> DataFrame:
        return create_small_df(
            spark, [(fit.n, *run_test(fit.residuals()))], f"n BIGINT, {schema}"
        )

    return _analyse_baselines(spark, data_dir, analyse)


def ols_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, R-squared and RMSE of each baseline."""

    def build_coefficients_df(fit: LeastSquaresFit) -> DataFrame:
        terms = zip(["intercept", *PROPERTY_FEATURES], fit.coefficients)
        rows = [(*term, fit.n, fit.r2, fit.rmse) for term in terms]
        schema = "term STRING, coefficient DOUBLE, n BIGINT, r2 DOUBLE, rmse DOUBLE"
        return create_small_df(spark, rows, schema)

    return _analyse_baselines(spark, data_dir, build_coefficients_df)


def residuals_and_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted price, residual and leverage per sale to find outliers and influential rows."""
    fit = _fit_baseline(read(spark, data_dir, "appraisals"), SALE_PRICE)
    df = residuals.with_leverage(fit.residuals())
    return select(
        df, APPRAISAL_KEY, fitted=PREDICTION, residual=RESIDUAL, leverage="leverage"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each baseline's residuals."""
    return _analyse_baselines(
        spark, data_dir, lambda fit: residuals.histogram(fit.residuals())
    )


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sorted residual with its theoretical normal quantile for a Q-Q plot."""
    return _analyse_baselines(
        spark, data_dir, lambda fit: residuals.compute_qq_points(fit.residuals())
    )


def residual_anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Anderson-Darling normality test on all residuals of each baseline."""
    run_test = partial(anderson_darling, column=RESIDUAL)
    return _run_residual_test_per_target(
        spark, data_dir, run_test, "statistic DOUBLE, p_value DOUBLE"
    )


def breusch_pagan_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for heteroscedasticity: residual variance that depends on the fitted value."""

    def run_test(df: DataFrame) -> tuple:
        result = residuals.breusch_pagan(df)
        return *result, assumptions.is_significant(result.f_p)

    schema = "lm_statistic DOUBLE, lm_p DOUBLE, f_statistic DOUBLE, f_p DOUBLE"
    return _run_residual_test_per_target(
        spark, data_dir, run_test, f"{schema}, unequal_variance BOOLEAN"
    )


def durbin_watson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for autocorrelation in the residuals, ordered by time of sale."""

    def run_test(df: DataFrame) -> tuple:
        statistic = residuals.durbin_watson(df, SALE_ORDER_COLUMNS)
        return statistic, assumptions.is_autocorrelated(statistic)

    return _run_residual_test_per_target(
        spark, data_dir, run_test, "statistic DOUBLE, autocorrelated BOOLEAN"
    )


def regression_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test normality, equal variance and independence to decide if a parametric model is valid."""

    def run_test(df: DataFrame) -> tuple:
        result = assumptions.run_residual_tests(df, APPRAISAL_KEY, SALE_ORDER_COLUMNS)
        return (
            result.shapiro_p,
            result.equal_variance.f_p,
            result.durbin_watson,
            result.recommendation,
        )

    schema = "shapiro_p DOUBLE, variance_p DOUBLE, durbin_watson DOUBLE, recommendation STRING"
    return _run_residual_test_per_target(spark, data_dir, run_test, schema)


def linearity_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote on using a linear regressor, based on normality, rank correlation and equal variance."""

    def run_test(df: DataFrame) -> tuple:
        vote = assumptions.vote_on_linearity(df, APPRAISAL_KEY)
        return *vote, vote.votes, vote.recommendation

    schema = (
        "shapiro_p DOUBLE, spearman DOUBLE, levene_statistic DOUBLE, levene_p DOUBLE"
    )
    return _run_residual_test_per_target(
        spark, data_dir, run_test, f"{schema}, votes INT, recommendation STRING"
    )
