"""Logistic regression baselines and collinearity diagnostics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import literal, select
from tablewright.functions.schema import FEATURES, LABEL, PROBABILITY, RESIDUAL
from tablewright.models.logistic import (
    fit_logistic,
    fit_logistic_models,
    with_pearson_residuals,
)
from tablewright.models.newton import Problem
from tablewright.operators import collinearity
from tablewright.operators.collinearity import COLLINEAR, CONSTANT, HIGH_INFLATION, KEPT
from tablewright.operators.residuals import histogram
from tablewright.operators.scatter import ScatterMatrix, compute_scatter
from tablewright.plans import assumptions
from tablewright.queries.tables import (
    CREDIT_FEATURES,
    CORE_CREDIT_FEATURES,
    CREDIT_FILE_KEY,
    DEFAULTED_TARGET,
    DELINQUENT_TARGET,
    LOAN_ORDER_COLUMNS,
    build_credit_design_matrix,
    build_design_matrix,
    read,
)
from tablewright.runtime import create_small_df
from tablewright.sources.outputs import OutputWriter


def _attribute_moments(spark: SparkSession, data_dir: str) -> ScatterMatrix:
    return compute_scatter(
        build_credit_design_matrix(spark, data_dir, CREDIT_FEATURES),
        [FEATURES],
        len(CREDIT_FEATURES),
    )


def _check_collinearity(design_df: DataFrame, n_features: int) -> list[str]:
    vifs = collinearity.variance_inflation(
        compute_scatter(design_df, [FEATURES], n_features)
    )
    return collinearity.collinearity_verdicts(vifs)


def _retained_feature_indices(verdicts: Sequence[str]) -> list[int]:
    return [index for index, verdict in enumerate(verdicts) if verdict == KEPT]


def logistic_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the predicted delinquency probability and residuals for each credit file.

    Also writes the coefficients and a histogram of the signed square roots of the residuals.
    """
    design_df = build_credit_design_matrix(spark, data_dir, CORE_CREDIT_FEATURES)
    fit = fit_logistic(design_df, len(CORE_CREDIT_FEATURES)).checked()
    output_exprs = {
        "probability": f"{PROBABILITY}[1]",
        "pearson_residual": RESIDUAL,
        "root_residual": f"sign({RESIDUAL}) * sqrt(abs({RESIDUAL}))",
        "log_loss": literal(fit.log_loss),
    }
    if fit.model is None:
        return select(
            design_df.limit(0),
            CREDIT_FILE_KEY,
            **dict.fromkeys(output_exprs, "double(NULL)"),
        )
    scored_df = select(
        with_pearson_residuals(fit.model.transform(design_df)),
        CREDIT_FILE_KEY,
        **output_exprs,
    )
    writer = OutputWriter(spark, "logistic_baseline", output)
    (coefficients,) = fit.model.coefficients
    writer.json(
        "coefficients", dict(zip(["intercept", *CORE_CREDIT_FEATURES], coefficients))
    )
    writer.table("root_residual_histogram", histogram(scored_df, "root_residual"))
    return scored_df


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credit feature's variance inflation factor, with and without an intercept."""
    moments = _attribute_moments(spark, data_dir)
    centred_vifs = collinearity.variance_inflation(moments).tolist()
    uncentred_vifs = collinearity.variance_inflation(moments, centred=False).tolist()
    rows = [
        (
            name,
            *(vif if math.isfinite(vif) else None for vif in vifs),
            vifs[0] > HIGH_INFLATION,
        )
        for name, *vifs in zip(CREDIT_FEATURES, centred_vifs, uncentred_vifs)
    ]
    schema = "feature STRING, vif DOUBLE, vif_uncentred DOUBLE, high BOOLEAN"
    return create_small_df(spark, rows, schema)


def perfect_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-perfectly correlated credit feature pairs and choose one of each pair to drop."""
    design_df = build_credit_design_matrix(spark, data_dir, CREDIT_FEATURES)
    moments = compute_scatter(design_df, [FEATURES, LABEL], len(CREDIT_FEATURES) + 1)
    schema = (
        "feature_a STRING, feature_b STRING, r DOUBLE,"
        " target_corr_a DOUBLE, target_corr_b DOUBLE, dropped STRING"
    )
    return create_small_df(
        spark, collinearity.perfect_pairs(moments, CREDIT_FEATURES), schema
    )


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constant and exactly duplicated credit features, which make a fit singular."""
    verdicts = collinearity.redundant_columns(
        read(spark, data_dir, "credit_files"), CREDIT_FEATURES
    )
    return create_small_df(
        spark, verdicts, "feature STRING, verdict STRING, duplicate_of STRING"
    )


def design_condition_number(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the design matrix condition number for the first 8, 16 and 24 credit features.

    Also writes the columns involved in each exact linear dependency.
    """
    moments = _attribute_moments(spark, data_dir)
    diagnostics = {
        n_features: collinearity.conditioning(
            moments.select(range(n_features)), CREDIT_FEATURES[:n_features]
        )
        for n_features in (8, 16, 24)
    }
    writer = OutputWriter(spark, "design_condition_number", output)
    writer.json(
        "dependencies",
        {n_features: result.dependencies for n_features, result in diagnostics.items()},
    )
    rows = [
        (n_features, *stats, len(dependencies))
        for n_features, (*stats, dependencies) in diagnostics.items()
    ]
    schema = (
        "n_features INT, largest_eigenvalue DOUBLE, condition_number DOUBLE,"
        " near_singular BOOLEAN, n_dependencies INT"
    )
    return create_small_df(spark, rows, schema)


def prune_collinear_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the baseline without constant or collinear features and compare the log loss."""
    design_df = build_credit_design_matrix(spark, data_dir, CREDIT_FEATURES)
    n_features = len(CREDIT_FEATURES)
    verdicts = _check_collinearity(design_df, n_features)
    problems = [
        Problem(range(n_features)),
        Problem(_retained_feature_indices(verdicts)),
    ]
    full_fit, pruned_fit = (
        fit.checked() for fit in fit_logistic_models(design_df, n_features, problems)
    )
    coefficients = (
        pruned_fit.model.coefficients[0, 1:] if pruned_fit.model else [0.0] * n_features
    )
    results = [
        (
            name,
            verdict,
            coefficient if verdict == KEPT else None,
            full_fit.log_loss,
            pruned_fit.log_loss,
        )
        for name, verdict, coefficient in zip(CREDIT_FEATURES, verdicts, coefficients)
    ]
    schema = (
        "feature STRING, verdict STRING, coefficient DOUBLE,"
        " log_loss_before DOUBLE, log_loss_after DOUBLE"
    )
    return create_small_df(spark, results, schema)


def classification_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a parametric or non-parametric classifier for loan defaults.

    The recommendation is based on collinearity and residual autocorrelation (Durbin-Watson).
    """
    features = ["amount", "funded_amount", "credit_score", "months_since_arrears"]
    features += ["fee_share", "policy_code"]
    design_df = build_design_matrix(
        read(spark, data_dir, "loans"), DEFAULTED_TARGET, features
    )
    verdicts = _check_collinearity(design_df, len(features))
    (fit,) = fit_logistic_models(
        design_df, len(features), [Problem(_retained_feature_indices(verdicts), l2=0.0)]
    )
    durbin_watson = assumptions.logistic_durbin_watson(
        fit, design_df, LOAN_ORDER_COLUMNS
    )
    n_constant = verdicts.count(CONSTANT)
    n_collinear = verdicts.count(COLLINEAR)
    recommendation = assumptions.recommend_classifier(n_collinear, durbin_watson)
    schema = (
        "n BIGINT, n_constant INT, n_high_vif INT,"
        " log_loss DOUBLE, durbin_watson DOUBLE, recommendation STRING"
    )
    result = (
        fit.n,
        n_constant,
        n_collinear,
        fit.log_loss,
        durbin_watson,
        recommendation,
    )
    return create_small_df(spark, [result], schema)


def separability_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a linear or non-linear delinquency model from the ROC AUC of a logistic fit."""
    design_df = build_credit_design_matrix(spark, data_dir, CREDIT_FEATURES)
    result = assumptions.vote_on_separability(
        design_df, len(CREDIT_FEATURES), DELINQUENT_TARGET
    )
    schema = "n BIGINT, roc_auc DOUBLE, recommendation STRING"
    return create_small_df(spark, [(*result, result.recommendation)], schema)
